"""Two learned checks over the stored ledger.

``variance_anomaly_model`` learns, per depot, the usual spread of its daily
transfer-value variance (median and median absolute deviation, both robust
to the very outliers it looks for) from a training period and flags the
depot-days of a scoring period that fall outside it.

``transit_clearance_model`` estimates how often a shipment that has already
been in transit for some days arrives within the next two weeks, from the move
orders of past history.  Rates are smoothed: a depot with little history leans
on its category, a category on all shipments of that age.  Accuracy on held-out
move orders is reported beside that of always guessing the commoner outcome.

Both are aggregations and joins over Spark DataFrames; the per-depot
statistics use ``percentile_approx``, so no depot's history is gathered in
one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import SENTINEL_DATE
from ledger_recon.functions.keys import short_moveorder
from ledger_recon.functions.money import from_units, units
from ledger_recon.sources.feeds import PKRD

# Normal-consistent scale of the median absolute deviation.
MAD_SCALE = 1.4826
# Shipments are compared by the days they have been in transit, from each of these on.
TRANSIT_AGES = (0, 3, 7, 14, 28, 56)


def daily_depot_variance(ledger_range: DataFrame) -> DataFrame:
    """Net transfer-value variance per depot and day."""
    rows = ledger_range.where(F.col("record_date") != F.lit(SENTINEL_DATE))
    return (rows.groupBy("depot_id", "record_date")
            .agg(F.sum(units("value_variance_tp")).alias("_u"))
            .select("depot_id", "record_date", from_units("_u").alias("daily_variance")))


def variance_anomaly_model(ledger_range: DataFrame, train_end: dt.date,
                           threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """Flag depot-days whose daily variance lies far from the depot's learned normal.

    Days up to ``train_end`` train the model; later days are scored.  The
    robust z-score is ``(x - median) / (1.4826 * MAD)``; a day is an anomaly
    when its magnitude exceeds ``threshold``.  A depot with no spread (MAD 0)
    flags any day that differs from its median.  A depot without training
    days can't be judged: training_days is 0, and is_anomaly is null.
    """
    daily = daily_depot_variance(ledger_range)
    train = daily.where(F.col("record_date") <= F.lit(train_end))
    med = train.groupBy("depot_id").agg(
        F.percentile_approx("daily_variance", 0.5, accuracy).alias("median"),
        F.count(F.lit(1)).alias("training_days"))
    dev = (train.join(med, "depot_id")
           .groupBy("depot_id")
           .agg(F.percentile_approx(F.abs(F.col("daily_variance") - F.col("median")), 0.5,
                                    accuracy).alias("mad")))
    model = med.join(dev, "depot_id")
    scored = daily.where(F.col("record_date") > F.lit(train_end)).join(model, "depot_id", "left")
    spread = F.col("mad") * F.lit(MAD_SCALE)
    z = F.when(spread > 0, (F.col("daily_variance") - F.col("median")) / spread)
    is_anomaly = F.when(spread > 0, F.abs(z) > F.lit(threshold)).otherwise(
        F.col("daily_variance") != F.col("median"))
    return scored.select("depot_id", "record_date", "daily_variance", "median", "mad",
                         F.coalesce("training_days", F.lit(0)).alias("training_days"), F.round(z, 6).alias("robust_z"),
                         is_anomaly.alias("is_anomaly"))


def moveorder_timeline(ledger_range: DataFrame) -> DataFrame:
    """Per move order: depot, category, first dispatch and first receipt dates, quantities."""
    rows = ledger_range.where(F.col("record_date") != F.lit(SENTINEL_DATE))
    is_dispatch = F.col("source_data_type") == PKRD
    # Receipts may carry a line number after the move order.
    return rows.groupBy(short_moveorder(F.col("moveorder_short")).alias("moveorder_short")).agg(
        F.min(F.when(is_dispatch, F.struct("record_date", "depot_id", "depot_category")))
        .alias("_d"),
        F.min(F.when(~is_dispatch, F.col("record_date"))).alias("first_receipt_date"),
        F.sum("pkrd_quantity").alias("dispatched_quantity"),
    ).where(F.col("_d").isNotNull()).select(
        "moveorder_short", F.col("_d.depot_id").alias("depot_id"),
        F.col("_d.depot_category").alias("depot_category"),
        F.col("_d.record_date").alias("first_dispatch_date"), "first_receipt_date",
        "dispatched_quantity")


def _transit_age(days: Column) -> Column:
    """The age in ``TRANSIT_AGES`` that ``days`` in transit have reached."""
    return F.greatest(*(F.when(days >= a, a).otherwise(0) for a in TRANSIT_AGES))


def clearance_examples(history: DataFrame, as_of: dt.date, horizon_days: int) -> DataFrame:
    """Each past move order at every age at which it was still in transit, and whether it then ``cleared``.

    Only ages whose following ``horizon_days`` lie within the history count.
    """
    last = history.where(F.col("record_date") < F.lit(SENTINEL_DATE)).agg(F.max("record_date")).first()[0]
    known_to = min(as_of, last or as_of)
    seen = moveorder_timeline(history).withColumn(
        "age", F.explode(F.array(*map(F.lit, TRANSIT_AGES))))
    lag = F.datediff("first_receipt_date", "first_dispatch_date")
    return seen.where((F.datediff(F.lit(known_to), "first_dispatch_date") >= F.col("age") + horizon_days)
                      & (lag.isNull() | (lag > F.col("age")))).select(
        "moveorder_short", "depot_id", "depot_category", "age",
        F.coalesce(lag <= F.col("age") + horizon_days, F.lit(False)).cast("double").alias("cleared"))


def with_clearance(rows: DataFrame, examples: DataFrame, prior_weight: float) -> DataFrame:
    """``rows`` with ``p_clear``, the smoothed share of ``examples`` of their depot and age that cleared."""
    p, keys = F.lit(0.5), ["age"]
    for key in (None, "depot_category", "depot_id"):
        keys = keys + [key] if key else keys
        counted = examples.groupBy(*keys).agg(F.sum("cleared").alias("_hits"), F.count("*").alias("_n"))
        rows = rows.join(counted, keys, "left").withColumn(
            "p_clear", (F.coalesce("_hits", F.lit(0.0)) + prior_weight * p)
            / (F.coalesce("_n", F.lit(0)) + prior_weight)).drop("_hits", "_n")
        p = F.col("p_clear")
    return rows


def transit_clearance_model(history: DataFrame, current: DataFrame, as_of: dt.date,
                            horizon_days: int = 14, prior_weight: float = 5.0,
                            holdout_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Predict for each move order in transit whether its receipt arrives within the next ``horizon_days``.

    It learns from ``history`` how shipments that had been in transit as long
    went on.  A fixed ``holdout_fraction`` of the move orders is kept out of
    a first fit; every row carries the accuracy on those and, beside it, the
    accuracy of always guessing their commoner outcome (both null without any).
    """
    examples = clearance_examples(history, as_of, horizon_days)
    held_out = F.pmod(F.xxhash64(F.lit(seed), "moveorder_short"), F.lit(1000)) < int(holdout_fraction * 1000)
    tried = with_clearance(examples.where(held_out), examples.where(~held_out), prior_weight)
    right = ((F.col("p_clear") >= 0.5).cast("double") == F.col("cleared")).cast("double")
    accuracy, share = tried.agg(F.avg(right), F.avg("cleared")).first()
    commoner = None if share is None else max(share, 1 - share)

    days = F.datediff(F.lit(as_of), "first_dispatch_date")
    in_transit = moveorder_timeline(current).where(F.col("first_receipt_date").isNull()).select(
        "moveorder_short", "depot_id", "depot_category", "first_dispatch_date",
        days.alias("days_in_transit"), _transit_age(days).alias("age"))
    return with_clearance(in_transit, examples, prior_weight).select(
        "moveorder_short", "depot_id", "depot_category", "first_dispatch_date", "days_in_transit",
        F.round("p_clear", 6).alias("p_clear_within_horizon"),
        (F.col("p_clear") >= 0.5).alias("predicted_clear"),
        F.lit(accuracy).cast("double").alias("holdout_accuracy"),
        F.lit(commoner).cast("double").alias("commoner_outcome_accuracy"))
