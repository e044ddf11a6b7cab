"""Controls over the ledger: every feed row accounted for, sales against dispatches, and what makes up a variance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import clean_amount, clean_quantity, text
from ledger_recon.functions.keys import normalize_depot, short_moveorder
from ledger_recon.functions.money import exact_sum, from_units, units
from ledger_recon.operators.ledger import LedgerOptions
from ledger_recon.operators.matching import enrich_depots
from ledger_recon.sources.feeds import DISPATCHES, INVOICES, LEDGER_FEEDS, NON_NFSI, PKRD, Feeds


def ledger_control_totals(feeds: Feeds, options: LedgerOptions = LedgerOptions()) -> DataFrame:
    """Per feed, delivered file and outcome: rows, quantity and value.

    The outcome of a row is what the ledger job does with it: leave it out for
    its move order, depot or category, quarantine it for an unknown depot, or
    load it.  Row counts add up to the feeds, loaded totals to the ledger.
    """
    def prefixed(column: Column, prefix: str | None) -> Column:
        return column.startswith(prefix) if prefix else F.lit(False)

    rows = None
    for spec in LEDGER_FEEDS:
        left_out = F.lit(None).cast("string")
        if spec is DISPATCHES:
            left_out = (F.when(prefixed(text(spec.moveorder), options.exclude_moveorder_prefix), "excluded_moveorder")
                        .when(prefixed(text(spec.depot), options.exclude_depot_prefix), "excluded_depot"))
        part = feeds.of(spec).select(
            F.lit(spec.source_type).alias("source_data_type"), "source_file", normalize_depot(spec).alias("depot_id"),
            left_out.alias("left_out"), clean_quantity(spec.quantity).alias("quantity"), clean_amount(spec.value).alias("value"))
        rows = part if rows is None else rows.unionByName(part)
    known = F.col("depot_category").isNotNull() | F.col("depot_name").isNotNull()
    other_category = (F.col("source_data_type") == INVOICES.source_type) & ~F.coalesce(
        prefixed(F.col("depot_category"), options.invoice_category_prefix or ""), F.lit(False))
    outcome = (F.when(F.col("left_out").isNotNull(), F.col("left_out")).when(~known, "quarantined")
               .when(other_category if options.invoice_category_prefix else F.lit(False), "excluded_category").otherwise("ledger"))
    return (enrich_depots(rows, feeds.depots).groupBy("source_data_type", "source_file", outcome.alias("outcome"))
            .agg(F.count("*").alias("row_count"), F.sum("quantity").alias("quantity"), exact_sum("value").alias("value")))


def sales_dispatch_reconciliation(sales_orders: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Per product and shipment: what sales orders say was ordered and despatched, and what the dispatch feed says.

    Sales rows delivered twice count once, every dispatch row counts.  Both
    tables meet in one grouping, so a key that only one of them has is kept.
    """
    cells = [text(c) for c in sales_orders.columns]
    sales = sales_orders.select(
        text("partno").alias("sku"), short_moveorder(text("sordno_itm1")).alias("moveorder_short"),
        text("sms_order_number").alias("order_number"), clean_quantity("sordqty").alias("ordered"),
        clean_quantity("so_despatched_quantity").alias("despatched"),
        # 128 bits stand for the whole row.
        F.xxhash64(*cells).alias("row"), F.xxhash64(F.lit("row"), *cells).alias("row_too")).distinct()
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("string")
    both = (sales.select("sku", "moveorder_short", "order_number", "ordered", "despatched", zero.alias("dispatched"),
                         F.lit(1).alias("in_sales"), F.lit(0).alias("in_feed"))
            .unionByName(dispatches.select(
                text("item_no").alias("sku"), short_moveorder(text("move_order")).alias("moveorder_short"),
                none.alias("order_number"), zero.alias("ordered"), zero.alias("despatched"),
                clean_quantity("qty").alias("dispatched"), F.lit(0).alias("in_sales"), F.lit(1).alias("in_feed"))))
    sums = both.groupBy("sku", "moveorder_short", "order_number").agg(
        *[F.sum(c).alias(c) for c in ("ordered", "despatched", "dispatched")], F.max("in_sales").alias("in_sales"), F.max("in_feed").alias("in_feed"))
    sums = sums.groupBy("sku", "moveorder_short").agg(
        F.count("order_number").alias("order_numbers"), F.sum("ordered").alias("ordered_quantity"),
        F.sum("despatched").alias("despatched_quantity"), F.sum("dispatched").alias("dispatched_quantity"),
        F.max("in_sales").alias("in_sales"), F.max("in_feed").alias("in_feed"))
    status = (F.when(F.col("in_sales") == 0, "dispatch_only").when(F.col("in_feed") == 0, "sales_only")
              .when(F.col("despatched_quantity") + F.col("dispatched_quantity") == 0, "agree").otherwise("differ"))
    return sums.select("sku", "moveorder_short", "order_numbers", "ordered_quantity", "despatched_quantity",
                       "dispatched_quantity", status.alias("status"))


def divided(numerator: Column, divisor: Column) -> Column:
    """Whole ``numerator`` / ``divisor``, rounded half up once: no digit is lost before."""
    size = F.abs(divisor)
    doubled = F.try_add(F.abs(numerator) * 2, size)
    whole = F.floor(F.try_divide(doubled - F.try_mod(doubled, size * 2), size * 2))
    return F.when((numerator < 0) != (divisor < 0), -whole).otherwise(whole)


def variance_attribution(ledger: DataFrame) -> DataFrame:
    """Per product and order number: the value variance split into a quantity effect and a price effect.

    The quantity effect is the gap in cases at transfer price; what remains is
    price.  Both are rounded once, to pence, from the exact quotient.
    """
    sums = (ledger.groupBy("sku", F.coalesce("order_id", F.lit("")).alias("order_id")).agg(
        F.sum("pkrd_quantity").alias("dispatched_quantity"), F.sum(units("pkrd_value_tp")).alias("sent"),
        F.sum("nfsi_quantity").alias("received_quantity"), F.sum(units("nfsi_value")).alias("got"),
        F.max(F.col("source_data_type") == PKRD).alias("dispatched"), F.max(F.col("source_data_type") != PKRD).alias("received")))
    total = (F.col("sent") + F.col("got")).cast("decimal(20,0)")
    gap = F.col("dispatched_quantity") + F.col("received_quantity")
    # As fractions of pence (1,000 units) over the dispatched quantity.
    none_sent = F.col("dispatched_quantity") == 0
    cases = F.when(none_sent, 1).otherwise(F.col("dispatched_quantity")).cast("decimal(14,0)")
    by_quantity = F.when(none_sent, total).otherwise(gap.cast("decimal(14,0)") * F.col("sent").cast("decimal(20,0)"))
    by_price = F.when(none_sent, 0).otherwise(total * cases - by_quantity)
    cause = (F.when(F.col("order_id") == "", "no_order").when(~F.col("received"), "not_received")
             .when(~F.col("dispatched"), "not_dispatched").when(gap < 0, "short").when(gap > 0, "over").otherwise("quantity_agrees"))
    return sums.select(
        "sku", "order_id", "dispatched_quantity", from_units("sent").alias("dispatched_value"), "received_quantity",
        from_units("got").alias("received_value"), from_units(total).alias("value_variance"),
        *[(divided(part, cases * 1000).cast("double") / 100).alias(name)
          for part, name in ((by_quantity, "quantity_effect"), (by_price, "price_effect"))],
        cause.alias("cause"))
