"""How later runs restated each month's variance.

Each stored version of a line adds its values on its run date and takes them back
on the date of the version that replaces it.  Running totals of these changes give
the variance as known after every run, so a later run never changes an earlier row
and no line is read once per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions.money import from_units, units
from ledger_recon.operators.versions import ACTIVE

_GROUP = ["month", "depot_category"]


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def variance_restatement(store: DataFrame) -> DataFrame:
    """Per run date, month and depot category: the variance then known, and its change since the run date before.

    A line counts with its rows of the latest run up to the end of the date.
    The run dates are collected to the driver: one for each day with a run.
    """
    rows = store.where(F.col("record_status") == ACTIVE).select(
        "record_date", "fingerprint", "created_ts", "depot_category", "quantity_variance",
        units("value_variance_tp").alias("value"), utc_date(F.col("created_ts")).alias("run_date"))
    run_dates = sorted(r[0] for r in rows.select("run_date").distinct().collect())
    if not run_dates:
        return store.sparkSession.createDataFrame([], "run_date date, month date, depot_category string, "
                                                      "quantity_variance bigint, value_variance double, value_change double")
    per_category = (rows.groupBy("record_date", "fingerprint", "run_date", "created_ts", "depot_category")
                    .agg(F.count("*").alias("rows"), F.sum("quantity_variance").alias("quantity"), F.sum("value").alias("value")))
    versions = (per_category.groupBy("record_date", "fingerprint", "run_date", "created_ts")
                .agg(F.collect_list(F.struct("depot_category", "rows", "quantity", "value")).alias("parts")))
    replaced = F.lead("run_date").over(Window.partitionBy("record_date", "fingerprint").orderBy("created_ts"))
    versions = versions.withColumn("replaced", replaced).where("replaced is null or replaced > run_date")
    steps = F.filter(F.array(F.struct("run_date", F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("run_date"), F.lit(-1).alias("sign"))),
                     lambda step: step["run_date"].isNotNull())
    changes = (versions.select(F.trunc("record_date", "month").alias("month"), F.explode(steps).alias("step"), "parts")
               .select("month", "step.*", F.inline("parts"))
               .groupBy("run_date", *_GROUP).agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("rows", "quantity", "value")]))

    # A month's totals hold from one change up to the next.
    by_date = Window.partitionBy(*_GROUP).orderBy("run_date")
    dates = F.array(*[F.lit(d) for d in run_dates])
    upcoming = F.lead("run_date").over(by_date)
    known = changes.select(*_GROUP, "run_date", upcoming.alias("upcoming"),
                           *[F.sum(c).over(by_date).alias(c) for c in ("rows", "quantity", "value")]).where("rows > 0")
    holds = F.filter(dates, lambda d: (d >= F.col("run_date")) & (F.col("upcoming").isNull() | (d < F.col("upcoming"))))
    daily = known.withColumn("run_date", F.explode(holds)).withColumn("number", F.array_position(dates, F.col("run_date")))
    earlier = F.when(F.lag("number").over(by_date) == F.col("number") - 1, F.lag("value").over(by_date))
    return daily.select("run_date", *_GROUP, F.col("quantity").alias("quantity_variance"), from_units("value").alias("value_variance"),
                        F.round((F.col("value") - earlier) / 100_000, 4).cast("double").alias("value_change"))
