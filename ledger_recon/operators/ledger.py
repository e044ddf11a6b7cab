"""The signed reconciliation ledger.

Dispatches arrive negative and receipts positive, so both become rows of
one ledger and a variance is a plain sum.  ``build_ledger`` returns a lazy
plan: each feed is projected to ledger fields with its own rules, enriched
(sales match, prices), and the feeds are unioned before a single broadcast
depot join.  Row filters that depend only on raw columns run before any
join, so excluded rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import (
    PRICE,
    clean_amount,
    clean_date,
    clean_quantity,
    price_value,
    text,
    transfer_value,
)
from ledger_recon.functions.keys import composite_key, normalize_depot, normalize_moveorder, normalize_sku
from ledger_recon.operators.filters import exclude_prefix
from ledger_recon.operators.matching import (
    dispatch_sales_match,
    enrich_depots,
    enrich_prices,
    receipt_sales_match,
)
from ledger_recon.sources.feeds import (
    DISPATCHES,
    INVOICES,
    NON_NFSI,
    PKRD,
    RECEIPTS_FRESH,
    RECEIPTS_FROZEN,
    FeedSpec,
    Feeds,
)

LEDGER_COLUMNS = (
    "record_date", "source_data_type", "sku", "moveorder_short", "lot_number", "depot_id",
    "depot_name", "depot_category", "sku_moveorder", "order_id", "sku_and_order",
    "pkrd_unit_price", "pkrd_case_price", "pkrd_quantity", "pkrd_value", "pkrd_value_tp",
    "nfsi_quantity", "nfsi_value", "quantity_variance", "value_variance", "value_variance_tp",
    "fingerprint",
)

QUARANTINE_COLUMNS = (
    "source_data_type", "source_file", "record_date", "sku", "moveorder_short", "lot_number",
    "depot_id", "order_id", "quantity_text", "value_text",
)


@dataclass(frozen=True)
class LedgerOptions:
    """Exclusion rules of the ledger job (``None`` switches a rule off)."""

    exclude_moveorder_prefix: str | None = "SS"
    exclude_depot_prefix: str | None = "CSL"
    invoice_category_prefix: str | None = "Non-NFSI"
    drop_unknown_depots: bool = True
    # Quarantine invoices of unknown customers too, so that they can be released later.
    # Otherwise they are left out like invoices of another category.
    hold_unknown_invoices: bool = False


ALL_ROWS = LedgerOptions(None, None, None, drop_unknown_depots=False)


def _staged(df: DataFrame, spec: FeedSpec, *, source_type: Column | None = None,
            moveorder: Column | None = None,
            order: Column | None = None, unit: Column | None = None,
            case: Column | None = None) -> DataFrame:
    """Project a feed (already enriched) to the common staged fields."""
    none = F.lit(None).cast("string")
    lot = text(spec.lot) if spec.lot else F.lit("")
    return df.select(
        (F.lit(spec.source_type) if source_type is None else source_type).alias("source_data_type"),
        clean_date(spec.date).alias("record_date"),
        normalize_sku(spec).alias("sku"),
        (normalize_moveorder(spec) if moveorder is None else moveorder).alias("moveorder_short"),
        lot.alias("lot_number"),
        normalize_depot(spec).alias("depot_id"),
        ((F.col(spec.order) if spec.order else none) if order is None else order).alias("order_id"),
        (none if unit is None else unit).alias("unit_price"),
        (none if case is None else case).alias("case_price"),
        F.col(spec.quantity).alias("quantity_text"),
        F.col(spec.value).alias("value_text"),
        F.col(spec.date).alias("date_text"),
        F.col(spec.sku).alias("item_text"),
        F.col(spec.depot).alias("depot_text"),
        (F.col("source_file") if "source_file" in df.columns else none).alias("source_file"),
    )


def dispatch_stage(dispatches: DataFrame, sales_orders: DataFrame, price_list: DataFrame,
                   options: LedgerOptions) -> DataFrame:
    """Dispatch rows after the exclusions, the sales match and the price look-up."""
    spec = DISPATCHES
    d = dispatches
    if options.exclude_moveorder_prefix:
        d = exclude_prefix(d, spec.moveorder, options.exclude_moveorder_prefix)
    if options.exclude_depot_prefix:
        d = exclude_prefix(d, spec.depot, options.exclude_depot_prefix)
    keyed = d.withColumn("sku_moveorder",
                         composite_key(normalize_sku(spec), normalize_moveorder(spec)))
    matched = dispatch_sales_match(keyed, sales_orders)
    priced = enrich_prices(matched, price_list, sku_col=spec.sku)
    return _staged(priced, spec, order=F.col("order_id"), unit=F.col("unit_price"),
                   case=F.col("case_price"))


def receipt_stage(fresh: DataFrame, frozen: DataFrame, sales_orders: DataFrame,
                  options: LedgerOptions = LedgerOptions()) -> DataFrame:
    """Fresh and Frozen receipts, unioned, with their move order from one sales match.

    Both receipt feeds follow the same rules, so they are unioned first and
    matched to sales orders in a single join.
    """
    cols = ["actual_tran_date", "lpc", "depot", "order_no", "packs_received", "total_cost",
            "source_file"]
    both = (fresh.select(*cols, F.lit(RECEIPTS_FRESH.source_type).alias("_type"))
            .unionByName(frozen.select(*cols, F.lit(RECEIPTS_FROZEN.source_type).alias("_type"))))
    matched = receipt_sales_match(both, sales_orders)
    return _staged(matched, RECEIPTS_FRESH, source_type=F.col("_type"),
                   moveorder=F.col("moveorder_short"))


def invoice_stage(invoices: DataFrame) -> DataFrame:
    """Invoice rows; they take no sales row."""
    return _staged(invoices, INVOICES)


def _parsed(staged: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Each text cell parsed once: quantity, amount and (dispatches only) the two prices."""
    is_dispatch = F.col("source_data_type") == PKRD
    zero_price = F.lit(0).cast(PRICE)
    return staged.select(
        *carry, "record_date", "source_data_type", "sku", "moveorder_short", "lot_number", "depot_id",
        "depot_name", "depot_category", "order_id",
        is_dispatch.alias("_dispatch"),
        clean_quantity("quantity_text").alias("_qty"),
        clean_amount("value_text").alias("_val"),
        F.when(is_dispatch, F.coalesce(price_value("unit_price"), zero_price))
        .otherwise(zero_price).alias("_unit"),
        F.when(is_dispatch, F.coalesce(price_value("case_price"), zero_price))
        .otherwise(zero_price).alias("_case"),
    )


def _sides(parsed: DataFrame) -> DataFrame:
    """Quantity and value on the row's own side, zero on the other, and the transfer value."""
    d = F.col("_dispatch")
    zero_amount = F.lit(0).cast("decimal(28,5)")
    zero_qty = F.lit(0).cast("long")
    tp = transfer_value(F.col("_qty"), F.col("_case"))
    keep = [c for c in parsed.columns if not c.startswith("_")]
    return parsed.select(
        *keep, "_unit", "_case",
        F.when(d, F.col("_qty")).otherwise(zero_qty).alias("pkrd_quantity"),
        F.when(d, F.col("_val")).otherwise(zero_amount).alias("_pkrd_value"),
        F.when(d, tp).otherwise(zero_amount).alias("_pkrd_value_tp"),
        F.when(d, zero_qty).otherwise(F.col("_qty")).alias("nfsi_quantity"),
        F.when(d, zero_amount).otherwise(F.col("_val")).alias("_nfsi_value"),
    )


def fingerprint(record_date: Column, source_type: Column, sku_moveorder: Column,
                sku_and_order: Column, depot_id: Column, lot_number: Column,
                pkrd_quantity: Column, nfsi_quantity: Column) -> Column:
    """SHA-256 hex of the line's date, type, match keys, depot, lot and both quantities, unseparated."""
    return F.sha2(F.concat(
        F.date_format(record_date, "yyyy-MM-dd"), source_type, sku_moveorder, sku_and_order,
        depot_id, lot_number, pkrd_quantity.cast("string"), nfsi_quantity.cast("string"),
    ), 256)


def finish_ledger(staged: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Turn staged, depot-enriched rows into the 22 ledger columns, after the staged columns ``carry``."""
    valued = _sides(_parsed(staged, carry))
    pv, nv, tp = F.col("_pkrd_value"), F.col("_nfsi_value"), F.col("_pkrd_value_tp")
    sku_mo = composite_key(F.col("sku"), F.col("moveorder_short"))
    sku_order = composite_key(F.col("sku"), F.col("order_id"))
    return valued.select(
        *carry, "record_date", "source_data_type", "sku", "moveorder_short", "lot_number", "depot_id",
        "depot_name", "depot_category",
        sku_mo.alias("sku_moveorder"),
        "order_id",
        sku_order.alias("sku_and_order"),
        F.col("_unit").cast("double").alias("pkrd_unit_price"),
        F.col("_case").cast("double").alias("pkrd_case_price"),
        "pkrd_quantity",
        pv.cast("double").alias("pkrd_value"),
        tp.cast("double").alias("pkrd_value_tp"),
        "nfsi_quantity",
        nv.cast("double").alias("nfsi_value"),
        (F.col("pkrd_quantity") + F.col("nfsi_quantity")).alias("quantity_variance"),
        F.round(pv + nv, 4).cast("double").alias("value_variance"),
        F.round(tp + nv, 4).cast("double").alias("value_variance_tp"),
        fingerprint(F.col("record_date"), F.col("source_data_type"), sku_mo, sku_order,
                    F.col("depot_id"), F.col("lot_number"), F.col("pkrd_quantity"),
                    F.col("nfsi_quantity")).alias("fingerprint"),
    )


@dataclass(frozen=True)
class LedgerBuild:
    """A built ledger and the rows held back because their depot is unknown."""

    ledger: DataFrame
    quarantine: DataFrame


def stage_feeds(feeds: Feeds, options: LedgerOptions = LedgerOptions()) -> DataFrame:
    """All feed rows projected, enriched and depot-joined, with a ``depot_known`` flag."""
    staged = (dispatch_stage(feeds.dispatches, feeds.sales_orders, feeds.price_list, options)
              .unionByName(receipt_stage(feeds.receipts_fresh, feeds.receipts_frozen,
                                         feeds.sales_orders, options))
              .unionByName(invoice_stage(feeds.invoices)))
    with_depots = enrich_depots(staged, feeds.depots)
    with_depots = with_depots.withColumn("depot_known", F.col("depot_category").isNotNull()
                                         | F.col("depot_name").isNotNull())
    if options.invoice_category_prefix:
        keep = ((F.col("source_data_type") != NON_NFSI)
                | (F.lit(options.hold_unknown_invoices) & ~F.col("depot_known"))
                | F.coalesce(F.col("depot_category").startswith(options.invoice_category_prefix),
                             F.lit(False)))
        with_depots = with_depots.where(keep)
    return with_depots


def build_ledger(feeds: Feeds, options: LedgerOptions = LedgerOptions()) -> LedgerBuild:
    """The reconciliation ledger of the seven feeds, and the quarantined unknown-depot rows."""
    staged = stage_feeds(feeds, options)
    if options.drop_unknown_depots:
        ledger = finish_ledger(staged.where(F.col("depot_known")))
    else:
        ledger = finish_ledger(staged)
    quarantine = staged.where(~F.col("depot_known")).select(*QUARANTINE_COLUMNS)
    return LedgerBuild(ledger=ledger, quarantine=quarantine)


def reconciliation_ledger(feeds: Feeds, options: LedgerOptions = LedgerOptions()) -> DataFrame:
    """The ledger alone: one signed row per surviving dispatch, receipt and invoice row."""
    return build_ledger(feeds, options).ledger


def ledger_rows(feeds: Feeds) -> DataFrame:
    """Every feed row mapped to the 22 ledger columns, nothing excluded."""
    return build_ledger(feeds, ALL_ROWS).ledger
