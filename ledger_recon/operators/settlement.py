"""Where goods are between dispatch and receipt: settled first in, first out, or in transit at a month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import SENTINEL_DATE
from ledger_recon.functions.money import from_units, units
from ledger_recon.sources.feeds import PKRD


def fifo_settlement(ledger: DataFrame) -> DataFrame:
    """Cases by depot, product, dispatch date and receipt date, the first received settling the first dispatched.

    On both sides cases are numbered in order of date, so each day holds a range
    of numbers.  Cut at the end of every range, the numbers fall into pieces of
    one dispatch day and one receipt day, without comparing the days with each
    other.  Cases left over have no date on the other side.
    """
    sent = F.col("source_data_type") == PKRD
    daily = (ledger.where(F.col("record_date") != F.lit(SENTINEL_DATE))
             .select("depot_id", "sku", sent.alias("sent"), F.col("record_date").alias("day"),
                     F.when(sent, -F.col("pkrd_quantity")).otherwise(F.col("nfsi_quantity")).alias("cases"))
             .where("cases > 0").groupBy("depot_id", "sku", "sent", "day").agg(F.sum("cases").alias("cases")))
    numbered = daily.withColumn("last", F.sum("cases").over(Window.partitionBy("depot_id", "sku", "sent").orderBy("day")))
    ends = numbered.groupBy("depot_id", "sku", "last").agg(
        F.max(F.when(F.col("sent"), F.col("day"))).alias("dispatched"), F.max(F.when(~F.col("sent"), F.col("day"))).alias("received"))
    product = Window.partitionBy("depot_id", "sku")
    later = product.orderBy(F.desc("last"))
    return ends.select(
        "depot_id", "sku", F.last("dispatched", ignorenulls=True).over(later).alias("dispatch_date"),
        F.last("received", ignorenulls=True).over(later).alias("receipt_date"),
        (F.col("last") - F.coalesce(F.lag("last").over(product.orderBy("last")), F.lit(0))).alias("cases"))


def month_end_transit(ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Dispatches in transit at each month end from ``first`` to ``last``, and what became of them.

    A dispatch is in transit from its date until the first receipt of its
    product and order number.  Give a stored ledger: it is read three times.
    """
    blank = F.coalesce("order_id", F.lit("")) == ""
    sent = (ledger.where(F.col("source_data_type") == PKRD)
            .groupBy("sku", "order_id", "depot_id", F.last_day("record_date").alias("since"))
            .agg(F.count("*").alias("rows"), F.sum("pkrd_quantity").alias("quantity"), F.sum(units("pkrd_value_tp")).alias("value")))
    received = (ledger.where((F.col("source_data_type") != PKRD) & ~blank)
                .groupBy("sku", "order_id").agg(F.min("record_date").alias("received")))
    known = (sent.where(~blank).join(received, ["sku", "order_id"], "left")
             .withColumn("outcome", F.when(F.col("received").isNull(), "not_received").otherwise("received_later")))
    known = known.unionByName(sent.where(blank).withColumn("outcome", F.lit("no_order")), allowMissingColumns=True)
    # The last month end before the receipt; goods received in their month of dispatch are never in transit at one.
    until = F.coalesce(F.date_sub(F.trunc("received", "month"), 1), F.lit(last))
    spans = (known.withColumns({"since": F.greatest("since", F.lit(first)), "until": F.least(until, F.lit(last))})
             .where("since <= until").groupBy("depot_id", "outcome", "since", "until")
             .agg(*[F.sum(c).alias(c) for c in ("rows", "quantity", "value")]))
    months = F.transform(F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("interval 1 month")), F.last_day)
    return (spans.withColumn("month_end", F.explode(months)).groupBy("month_end", "depot_id", "outcome")
            .agg(F.sum("rows").alias("dispatch_rows"), F.sum("quantity").alias("quantity"), from_units(F.sum("value")).alias("value")))
