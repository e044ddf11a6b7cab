"""Jobs over the delivered feeds: cleaning, keys, matching and the ledger.

Each function takes a session and the folder holding the feed tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import (
    PRICE,
    clean_amount,
    clean_date,
    clean_description,
    clean_quantity,
    price_value,
    transfer_value,
    text,
)
from ledger_recon.functions.keys import (
    composite_key,
    match_keys,
    normalize_depot,
    normalize_moveorder,
    normalize_sku,
    short_moveorder,
)
from ledger_recon.operators import filters, ledger, lookups, matching
from ledger_recon.plans.settings import STANDING, ReportSettings
from ledger_recon.sources.feeds import (
    ALL_FEEDS,
    DISPATCHES,
    INVOICES,
    LEDGER_FEEDS,
    RECEIPTS_FRESH,
    RECEIPTS_FROZEN,
    SALES_ORDERS,
    read_feeds,
    read_table,
    read_with_position,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch value text read as amounts by the accounting scrub."""
    d = read_table(spark, tables_dir, "dispatches")
    return d.select("move_order", "value", clean_amount("value").cast("double").alias("amount"))


def clean_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch quantity text read as whole numbers."""
    d = read_table(spark, tables_dir, "dispatches")
    return d.select("move_order", "qty", clean_quantity("qty").alias("quantity"))


def clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch move dates parsed day-first; unreadable ones become the sentinel date."""
    d = read_table(spark, tables_dir, "dispatches")
    return d.select("move_order", "move_date", clean_date("move_date").alias("record_date"))


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-list descriptions without quotes or trailing white space."""
    p = read_table(spark, tables_dir, "price_list")
    return p.select("fb_ref", "description", clean_description("description").alias("long_desc"))


def normalize_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt and invoice item codes brought to the 8-digit SKU form."""
    parts = []
    for spec in (RECEIPTS_FRESH, RECEIPTS_FROZEN, INVOICES):
        df = read_table(spark, tables_dir, spec.table)
        parts.append(df.select(F.lit(spec.source_type).alias("source_data_type"),
                               text(spec.sku).alias("code"), normalize_sku(spec).alias("sku")))
    return _union(parts)


def normalize_moveorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move orders shortened for dispatch and sales rows; MISSING_MO where a feed has none."""
    parts = []
    for spec in (DISPATCHES, SALES_ORDERS, INVOICES, RECEIPTS_FRESH, RECEIPTS_FROZEN):
        df = read_table(spark, tables_dir, spec.table)
        raw = text(spec.moveorder) if spec.moveorder else F.lit("")
        parts.append(df.select(F.lit(spec.source_type).alias("source_data_type"),
                               raw.alias("move_order"),
                               normalize_moveorder(spec).alias("moveorder_short")))
    return _union(parts)


def normalize_depots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt depot codes cut to the 3-character depot id; other feeds unchanged."""
    parts = []
    for spec in (RECEIPTS_FRESH, RECEIPTS_FROZEN, DISPATCHES, INVOICES):
        df = read_table(spark, tables_dir, spec.table)
        parts.append(df.select(F.lit(spec.source_type).alias("source_data_type"),
                               text(spec.depot).alias("depot"),
                               normalize_depot(spec).alias("depot_id")))
    return _union(parts)


def derive_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's depot, move-order, order and SKU keys and the two composites."""
    parts = []
    for spec in ALL_FEEDS:
        df = read_table(spark, tables_dir, spec.table)
        keys = match_keys(spec)
        parts.append(df.select(F.lit(spec.source_type).alias("source_data_type"),
                               *[c.alias(n) for n, c in keys.items()]))
    return _union(parts)


def lookup_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The depot table reduced to one row per id, the later listing winning."""
    return matching.depot_lookup(read_with_position(spark, tables_dir, "depots")).select(
        "depot_id", "depot_name", "depot_category")


def enrich_depots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depot name and category of every dispatch, receipt and invoice row."""
    depots = read_with_position(spark, tables_dir, "depots")
    parts = []
    for spec in LEDGER_FEEDS:
        df = read_table(spark, tables_dir, spec.table)
        parts.append(df.select(F.lit(spec.source_type).alias("source_data_type"),
                               normalize_depot(spec).alias("depot_id")))
    return matching.enrich_depots(_union(parts), depots).select(
        "source_data_type", "depot_id", "depot_name", "depot_category")


def enrich_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dispatch's unit and case transfer price text from the price list."""
    d = read_table(spark, tables_dir, "dispatches").select("move_order", "item_no")
    p = read_table(spark, tables_dir, "price_list")
    return matching.enrich_prices(d, p).select("move_order", "item_no", "unit_price", "case_price")


def transfer_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatches valued at transfer price: quantity times case price, rounded to 5 places."""
    d = read_table(spark, tables_dir, "dispatches").select("move_order", "item_no", "qty")
    p = read_table(spark, tables_dir, "price_list")
    priced = matching.enrich_prices(d, p)
    unit = F.coalesce(price_value("unit_price"), F.lit(0).cast(PRICE))
    case = F.coalesce(price_value("case_price"), F.lit(0).cast(PRICE))
    qty = clean_quantity("qty")
    return priced.select(
        "move_order", "item_no",
        unit.cast("double").alias("pkrd_unit_price"),
        case.cast("double").alias("pkrd_case_price"),
        qty.alias("pkrd_quantity"),
        transfer_value(qty, case).cast("double").alias("pkrd_value_tp"),
    )


def line_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed row's sides and signed line variances."""
    feeds = read_feeds(spark, tables_dir)
    return ledger.ledger_rows(feeds).select(
        "source_data_type", "pkrd_quantity", "pkrd_value", "pkrd_value_tp", "nfsi_quantity",
        "nfsi_value", "quantity_variance", "value_variance", "value_variance_tp")


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every ledger row with the fields it is computed from."""
    led = ledger.reconciliation_ledger(read_feeds(spark, tables_dir))
    return led.select("record_date", "source_data_type", "sku_moveorder", "sku_and_order",
                      "depot_id", "lot_number", "pkrd_quantity", "nfsi_quantity", "fingerprint")


def ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dispatch, receipt and invoice row as a ledger row, before any exclusion."""
    return ledger.ledger_rows(read_feeds(spark, tables_dir))


def reconciliation_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reconciliation ledger of the seven feeds."""
    return ledger.reconciliation_ledger(read_feeds(spark, tables_dir))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the ledger job holds back because their depot is unknown, with feed, file and raw text."""
    return ledger.build_ledger(read_feeds(spark, tables_dir)).quarantine


def first_match_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices joined to one sales row per order number, never multiplying rows."""
    inv = read_table(spark, tables_dir, "invoices")
    sales = read_table(spark, tables_dir, "sales_orders")
    return lookups.first_match_left_join(inv, sales, "po_no", "sms_order_number",
                                         ["sordno_itm1", "textbox268"])


def dispatch_sales_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dispatch's order number from the sales row with the same SKU and move order."""
    d = read_table(spark, tables_dir, "dispatches").select("move_order", "item_no")
    keyed = d.withColumn("sku_moveorder",
                         composite_key(text("item_no"), short_moveorder(text("move_order"))))
    sales = read_table(spark, tables_dir, "sales_orders")
    return matching.dispatch_sales_match(keyed, sales).select(
        "move_order", "item_no", "sku_moveorder", "order_id", "join_match")


def receipt_sales_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Fresh or Frozen receipt's move order from a sales row with its order number."""
    parts = []
    for spec in (RECEIPTS_FRESH, RECEIPTS_FROZEN):
        df = read_table(spark, tables_dir, spec.table)
        parts.append(df.select(F.lit(spec.source_type).alias("source_data_type"),
                               "order_no", "lpc"))
    sales = read_table(spark, tables_dir, "sales_orders")
    return matching.receipt_sales_match(_union(parts), sales).select(
        "source_data_type", "order_no", "lpc", "moveorder_short", "join_match")


def exclude_moveorder_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatches without SS move orders."""
    return filters.exclude_moveorder_prefix(read_table(spark, tables_dir, "dispatches"))


def exclude_depot_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatches without CSL stores."""
    return filters.exclude_depot_prefix(read_table(spark, tables_dir, "dispatches"))


def filter_source_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ledger rows of dispatches and Fresh receipts at Fresh depots."""
    store = read_table(spark, tables_dir, "ledger_store")
    return filters.filter_source_category(store, ["PKRD", "NFSI Fresh"], "NFSI Fresh")


def filter_category_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ledger rows at depots whose category starts with Non-NFSI."""
    store = read_table(spark, tables_dir, "ledger_store")
    return filters.filter_category_prefix(store, "Non-NFSI")


def filter_report_window(spark: SparkSession, tables_dir: str,
                         settings: ReportSettings = STANDING) -> DataFrame:
    """Stored ledger rows inside the resolved reporting window."""
    store = read_table(spark, tables_dir, "ledger_store")
    return filters.filter_report_window(store, settings.window_start, settings.window_end,
                                        settings.today)
