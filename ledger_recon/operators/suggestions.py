"""Suggests, for receipts without a move order, the dispatch they most likely belong to.

A busy product and depot has many open dispatches and many open receipts, and
comparing each with each would grow with their product.  Instead a receipt asks
each of the days it could have been dispatched on for the nearest quantity, and
one sorted pass per product, depot and day answers all receipts that ask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import SENTINEL_DATE
from ledger_recon.functions.keys import MISSING_MO
from ledger_recon.sources.feeds import PKRD, RECEIPT_TYPES

_PLACE = ["sku", "depot_id", "day"]


def open_dispatches(ledger: DataFrame) -> DataFrame:
    """Dated dispatches whose product and order number no receipt has; those without an order number too."""
    dispatches = ledger.where((F.col("source_data_type") == PKRD) & (F.col("record_date") != F.lit(SENTINEL_DATE)))
    blank = F.coalesce("order_id", F.lit("")) == ""
    received = (ledger.where(F.col("source_data_type").isin(*RECEIPT_TYPES) & ~blank)
                .select("sku", "order_id").distinct())
    return dispatches.where(blank).unionByName(dispatches.where(~blank).join(received, ["sku", "order_id"], "left_anti")
                                               .select(*dispatches.columns))


def receipt_match_suggestions(ledger: DataFrame, days: int = 14) -> DataFrame:
    """One row per receipt without a move order, with the best open dispatch and the number of candidates.

    Candidates have the receipt's product and depot and were dispatched up to
    ``days`` before it.  The best has the smallest quantity gap, then the latest
    date, then the smallest move order.  Give a stored ledger: it is read four times.
    """
    receipts = ledger.where(F.col("source_data_type").isin(*RECEIPT_TYPES) & (F.col("moveorder_short") == MISSING_MO)).select(
        "fingerprint", "source_data_type", "record_date", "sku", "depot_id", "nfsi_quantity")
    offered = (open_dispatches(ledger)
               .groupBy("sku", "depot_id", F.col("record_date").alias("day"), F.col("pkrd_quantity").alias("quantity"))
               .agg(F.count("*").alias("rows"), F.min("moveorder_short").alias("moveorder")))
    asked = (receipts.where(F.col("record_date") != F.lit(SENTINEL_DATE))
             .select("sku", "depot_id", "record_date", "nfsi_quantity").distinct()
             .withColumn("day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days)),
                                                      lambda back: F.date_sub("record_date", back)))))
    offer = F.struct("quantity", "moveorder")
    both = (offered.select(*_PLACE, "quantity", "rows", offer.alias("offer"))
            .unionByName(asked.select(*_PLACE, (-F.col("nfsi_quantity")).alias("quantity"), "record_date",
                                      "nfsi_quantity"), allowMissingColumns=True))
    # Nearest from below and from above; rows of an equal quantity see each other.
    up, down = (Window.partitionBy(*_PLACE).orderBy(o) for o in (F.asc("quantity"), F.desc("quantity")))
    answered = (both.withColumns({"below": F.last("offer", ignorenulls=True).over(up),
                                  "above": F.last("offer", ignorenulls=True).over(down),
                                  "on_day": F.sum("rows").over(Window.partitionBy(*_PLACE))})
                .where(F.col("record_date").isNotNull() & F.col("on_day").isNotNull()))

    def ranked(name: str):
        gap = F.col("nfsi_quantity") + F.col(f"{name}.quantity")
        return F.when(F.col(name).isNotNull(), F.struct(
            F.abs(gap).alias("size"), (-F.unix_date("day")).alias("earlier"), F.col(f"{name}.moveorder").alias("moveorder"),
            gap.alias("gap"), F.col("day").alias("day")))

    best = (answered.groupBy("sku", "depot_id", "record_date", "nfsi_quantity")
            .agg(F.sum("on_day").alias("candidates"), F.min(F.least(ranked("below"), ranked("above"))).alias("best")))
    keys = ["sku", "depot_id", "record_date", "nfsi_quantity"]
    return receipts.join(best, keys, "left").select(
        *receipts.columns, F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.col("best.moveorder").alias("suggested_moveorder"), F.col("best.day").alias("dispatch_date"),
        F.col("best.gap").alias("quantity_gap"))
