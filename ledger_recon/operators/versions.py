"""Stored runs: the latest version of each ledger line or price, and history.

Runs are appended, never updated.  "Latest" is therefore computed at read
time: per line key, the greatest eligible ``created_ts`` is found with a
partial aggregate, and the stored rows at that timestamp are kept with a
left-semi join.  The aggregate combines a hot key before the shuffle and the
semi join is split by AQE if a key is skewed, so no single line's rows ever
have to sit in one task; every tie (identical lines of one run) survives.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledger_recon.operators.filters import months_before
from ledger_recon.operators.ledger import LEDGER_COLUMNS

ACTIVE = "ACTIVE"

CURRENT_LEDGER_COLUMNS = ("created_ts", "correlation_id", "record_status") + LEDGER_COLUMNS
STORED_LEDGER_COLUMNS = ("created_ts", "correlation_id", "record_status", "valid_from") + LEDGER_COLUMNS

PRICE_COLUMNS = (
    "pricing_date", "sku", "min", "pin", "long_desc", "room", "room_two", "trading_category",
    "pack_weight", "case_size", "case_weight", "rm", "pack", "lab", "dist", "oh", "depot_loss",
    "total", "rm_case", "pack_case", "lab_case", "dist_case", "oh_case", "depot_loss_case",
    "total_case",
)
CURRENT_PRICE_COLUMNS = ("pricing_date", "sku", "created_ts", "correlation_id",
                         "record_status") + PRICE_COLUMNS[2:]


def one_year_before(day: dt.date) -> dt.date:
    return months_before(day, 12)


def month_start(clock: dt.datetime) -> dt.datetime:
    """The first instant of ``clock``'s month, in UTC."""
    return dt.datetime(clock.year, clock.month, 1, tzinfo=dt.timezone.utc)


def latest_rows(stored: DataFrame, keys: Sequence[str], eligible: Column,
                ts: str = "created_ts") -> DataFrame:
    """Stored rows at the greatest eligible ``ts`` of their key, whatever their own status."""
    latest = (stored.where(eligible).groupBy(*keys).agg(F.max(ts).alias("_latest_ts")))
    cond = [stored[k] == latest[k] for k in keys] + [stored[ts] == latest["_latest_ts"]]
    return stored.join(latest, cond, "left_semi")


def current_ledger(store: DataFrame, clock: dt.datetime) -> DataFrame:
    """Latest version of each stored ledger line per (record_date, fingerprint), ties kept.

    A row is eligible when ACTIVE, dated after ``clock`` minus one year and
    valid from the start of ``clock``'s month on.  ``valid_from`` is dropped.
    """
    eligible = ((F.col("record_status") == ACTIVE)
                & (F.col("record_date") > F.lit(one_year_before(clock.date())))
                & (F.col("valid_from") >= F.lit(month_start(clock))))
    return latest_rows(store, ["record_date", "fingerprint"], eligible).select(
        *CURRENT_LEDGER_COLUMNS)


def ledger_for_dates(current: DataFrame, history: DataFrame, start: dt.date,
                     end: dt.date) -> DataFrame:
    """Current ledger plus all history rows dated in ``[start, end]``; overlap counts twice."""
    in_range = F.col("record_date").between(F.lit(start), F.lit(end))
    return (current.where(in_range).select(*CURRENT_LEDGER_COLUMNS)
            .unionByName(history.where(in_range).select(*CURRENT_LEDGER_COLUMNS)))


def current_prices(store: DataFrame, clock: dt.datetime, *, across_runs: bool = False) -> DataFrame:
    """Latest stored price rows per (pricing_date, sku, run); ``across_runs`` drops the run from the key."""
    eligible = ((F.col("record_status") == ACTIVE)
                & (F.col("pricing_date") > F.lit(one_year_before(clock.date()))))
    keys = ["pricing_date", "sku"] + ([] if across_runs else ["correlation_id"])
    return latest_rows(store, keys, eligible).select(*CURRENT_PRICE_COLUMNS)


def prices_for_date(current: DataFrame, history: DataFrame, *days: dt.date) -> DataFrame:
    """Price rows of exactly the given pricing dates, from current prices plus history; not as-of."""
    asked = F.col("pricing_date").isin(*days)
    return (current.where(asked).select(*CURRENT_PRICE_COLUMNS)
            .unionByName(history.where(asked).select(*CURRENT_PRICE_COLUMNS)))


NESTED_ATTRIBUTES = ("min", "pin", "long_desc", "room", "room_two", "trading_category",
                     "pack_weight", "case_size", "case_weight")


def nested_price_history(store: DataFrame) -> DataFrame:
    """One row per SKU: attributes of its newest row and every row as a sorted ``prices`` array.

    Newest is greatest pricing date, then created_ts, then smallest run id;
    the array is sorted by pricing date, created_ts and run id ascending.
    """
    newest_key = F.struct(
        (-F.datediff(F.col("pricing_date"), F.lit(dt.date(1970, 1, 1)))).alias("_d"),
        (-F.unix_micros(F.col("created_ts"))).alias("_t"),
        F.col("correlation_id").alias("_c"),
        *[F.col(a) for a in NESTED_ATTRIBUTES],
    )
    entry = F.struct(
        F.col("pricing_date").alias("_d"), F.col("created_ts").alias("_t"),
        F.col("correlation_id").alias("_c"),
        F.struct(F.col("created_ts"), F.col("correlation_id"), F.col("record_status"),
                 F.col("pricing_date"), F.col("total").alias("unit_price"),
                 F.col("total_case").alias("case_price")).alias("_e"),
    )
    grouped = store.groupBy("sku").agg(F.min(newest_key).alias("_new"),
                                       F.array_sort(F.collect_list(entry)).alias("_hist"))
    return grouped.select(
        "sku", *[F.col(f"_new.{a}").alias(a) for a in NESTED_ATTRIBUTES],
        F.transform("_hist", lambda x: x["_e"]).alias("prices"),
    )


def price_change_log(current_across_runs: DataFrame) -> DataFrame:
    """Intervals of unchanged case price per SKU across pricing dates.

    Per (sku, pricing_date) the row with the greatest run id counts; a new
    interval starts whenever the case price differs from the previous date's.
    """
    per_date = (current_across_runs.groupBy("sku", "pricing_date")
                .agg(F.max(F.struct("correlation_id", "total_case")).alias("_p"))
                .select("sku", "pricing_date", F.col("_p.total_case").alias("total_case")))
    by_date = Window.partitionBy("sku").orderBy("pricing_date")
    starts = (per_date
              .withColumn("_prev", F.lag("total_case").over(by_date))
              .withColumn("_first", F.row_number().over(by_date) == 1)
              .where(F.col("_first") | ~F.col("_prev").eqNullSafe(F.col("total_case"))))
    return starts.select(
        "sku",
        F.col("pricing_date").alias("valid_from"),
        F.date_sub(F.lead("pricing_date").over(by_date), 1).alias("valid_to"),
        "total_case",
    )


DIFF_VALUE_COLUMNS = ("pkrd_unit_price", "pkrd_case_price", "pkrd_value", "pkrd_value_tp",
                      "nfsi_value", "value_variance", "value_variance_tp", "depot_name",
                      "depot_category")


def ledger_run_diff(store: DataFrame, earlier: dt.date, later: dt.date) -> DataFrame:
    """Compare the runs stored on two UTC days line by line.

    Lines of the later run are ``new``, ``unchanged`` (some pair of rows
    agrees on every value column) or ``value_changed``; lines only in the
    earlier run are ``absent``.  Two aggregations, no self-join.
    """
    def on_utc_day(day: dt.date) -> Column:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        return (F.col("created_ts") >= F.lit(start)) & (F.col("created_ts") < F.lit(end))

    in_a, in_b = on_utc_day(earlier), on_utc_day(later)
    rows = (store.where(in_a | in_b)
            .select("record_date", "fingerprint",
                    F.struct(*DIFF_VALUE_COLUMNS).alias("_v"),
                    in_a.alias("_in_a"), in_b.alias("_in_b")))
    per_value = (rows.groupBy("record_date", "fingerprint", "_v")
                 .agg(F.max("_in_a").alias("_a"), F.max("_in_b").alias("_b")))
    per_line = (per_value.groupBy("record_date", "fingerprint")
                .agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"),
                     F.max(F.col("_a") & F.col("_b")).alias("_both")))
    status = (F.when(F.col("_b") & ~F.col("_a"), "new")
              .when(F.col("_b") & F.col("_both"), "unchanged")
              .when(F.col("_b"), "value_changed")
              .otherwise("absent"))
    return per_line.select("record_date", "fingerprint", status.alias("status"))


def runs_created_on(store: DataFrame, day: dt.date) -> DataFrame:
    """The ids of all runs stored on a UTC day."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    created = F.col("created_ts")
    return store.where((created >= F.lit(start)) & (created < F.lit(start + dt.timedelta(days=1)))).select("correlation_id").distinct()


def closed_month_rows(store: DataFrame, clock: dt.datetime) -> DataFrame:
    """Stored ledger rows that left the current view at the month turn (valid before this month)."""
    return store.where(F.col("valid_from") < F.lit(month_start(clock)))
