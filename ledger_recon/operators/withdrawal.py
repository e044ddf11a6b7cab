"""What the ledger would lose without one delivered file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import text
from ledger_recon.functions.keys import MISSING_MO, composite_key, short_moveorder
from ledger_recon.functions.money import from_units, units
from ledger_recon.operators.ledger import LedgerOptions, finish_ledger, stage_feeds
from ledger_recon.sources.feeds import ALL_FEEDS, LEDGER_FEEDS, PKRD, RECEIPT_TYPES, SALES_ORDERS, Feeds

IMPACTS = ("feed_rows", "lines_lost", "quantity_lost", "value_units", "lines_changed")


def decisive_files(sales_orders: DataFrame, key: Column, order: list[Column], taken: Column, without: Column) -> DataFrame:
    """Keys whose looked-up value would change without one sales file: ``key`` and that ``source_file``.

    A key takes the value ``taken`` of its smallest row by ``order``, or
    ``without`` when no row is left.  Only the file that alone delivers the
    smallest row can change it, and the value then comes from the smallest row
    of the other files.  So each key needs its two best files, not all pairs.
    """
    per_file = (sales_orders.select(key.alias("key"), "source_file", F.struct(*order).alias("row"))
                .groupBy("key", "source_file").agg(F.min("row").alias("row")))
    place = Window.partitionBy("key").orderBy("row", "source_file")
    best = (per_file.withColumn("value", F.struct(taken.alias("taken"))).withColumn("place", F.row_number().over(place))
            .where("place <= 2").groupBy("key").agg(
        F.max(F.when(F.col("place") == 1, F.struct("source_file", "value"))).alias("first"),
        F.max(F.when(F.col("place") == 2, F.col("value"))).alias("second")))
    left = F.when(F.col("second").isNull(), without).otherwise(F.col("second.taken"))
    return best.where(~F.col("first.value.taken").eqNullSafe(left)).select("key", "first.source_file")


def file_withdrawal_impact(feeds: Feeds, options: LedgerOptions = LedgerOptions()) -> DataFrame:
    """Per delivered file: its rows, the ledger lines made from them, and the lines of other files that would change.

    Without a sales file, dispatches may lose or change their order number and
    receipts their move order, unless another file delivers the same sales row.
    """
    lines = finish_ledger(stage_feeds(feeds, options).where("depot_known"), carry=["source_file"])
    table_of = F.create_map(*[F.lit(x) for spec in LEDGER_FEEDS for x in (spec.source_type, spec.table)])
    lost = lines.groupBy(table_of[F.col("source_data_type")].alias("feed"), "source_file").agg(
        F.count("*").alias("lines_lost"), F.sum("quantity_variance").alias("quantity_lost"),
        F.sum(units("value_variance_tp")).alias("value_units"))

    sales = feeds.sales_orders
    sku_moveorder = composite_key(text("partno"), short_moveorder(text("sordno_itm1")))
    by_moveorder = decisive_files(sales, sku_moveorder, [F.col("sms_order_number"), F.col("sordno_itm1")],
                                  F.col("row.sms_order_number"), F.lit(None).cast("string"))
    by_order = decisive_files(sales, text("sms_order_number"), [sku_moveorder.alias("sku_moveorder"), F.col("sordno_itm1")],
                              text(F.col("row.sordno_itm1")), F.lit(MISSING_MO))
    # Lines are counted per key first, so that a key shared by many lines is one row of the join.
    changed = [lines.where(F.col("source_data_type").isin(*types)).groupBy(key.alias("key")).agg(F.count("*").alias("lines_changed"))
               .join(files, "key").select(F.lit(SALES_ORDERS.table).alias("feed"), "source_file", "lines_changed")
               for types, key, files in (([PKRD], F.col("sku_moveorder"), by_moveorder),
                                         (RECEIPT_TYPES, text("order_id"), by_order))]
    delivered = [feeds.of(spec).groupBy(F.lit(spec.table).alias("feed"), "source_file").agg(F.count("*").alias("feed_rows"))
                 for spec in ALL_FEEDS]
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*delivered, lost, *changed])
    sums = parts.groupBy("feed", "source_file").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in IMPACTS])
    return sums.select("feed", "source_file", "feed_rows", "lines_lost", "quantity_lost",
                       from_units("value_units").alias("value_lost"), "lines_changed")
