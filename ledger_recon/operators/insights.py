"""Operational insights built on the ledger and the feeds.

Scorecards, transit aging, receipt lag, approximate statistics, per-store
audit samples and the grouping of linked move orders and order numbers.
All are aggregations or joins; none gathers a group into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledger_recon.functions.cleansing import SENTINEL_DATE, clean_amount, clean_date, text
from ledger_recon.functions.keys import short_moveorder
from ledger_recon.functions.money import from_units, units
from ledger_recon.functions.tiers import tier_id
from ledger_recon.operators.variance import FRESH_MOVEORDER, _member, transit_flags
from ledger_recon.session import shared_folder
from ledger_recon.sources.feeds import FRESH, FROZEN, PKRD


def depot_month_scorecard(ledger: DataFrame) -> DataFrame:
    """Per depot and month: dispatched and received quantities and values, variance and tier."""
    rows = ledger.where(F.col("record_date") != F.lit(SENTINEL_DATE))
    grouped = rows.groupBy("depot_id", F.trunc("record_date", "month").alias("month")).agg(
        F.min("depot_name").alias("depot_name"),
        F.min("depot_category").alias("depot_category"),
        F.sum("pkrd_quantity").alias("dispatched_quantity"),
        F.sum("nfsi_quantity").alias("received_quantity"),
        F.sum(units("pkrd_value_tp")).alias("_dv"),
        F.sum(units("nfsi_value")).alias("_rv"),
        F.sum(units("value_variance_tp")).alias("_vv"),
    )
    vv = from_units("_vv")
    return grouped.select(
        "depot_id", "month", "depot_name", "depot_category", "dispatched_quantity",
        "received_quantity", from_units("_dv").alias("dispatched_value"),
        from_units("_rv").alias("received_value"), vv.alias("value_variance"),
        tier_id(F.abs(vv)).cast("int").alias("tier_id"))


AGE_BUCKETS = ((7, "0-7"), (14, "8-14"), (30, "15-30"))
OLDEST_BUCKET = "31+"


def age_bucket(age_days: Column) -> Column:
    expr = None
    for limit, label in AGE_BUCKETS:
        expr = (F.when(age_days <= limit, F.lit(label)) if expr is None
                else expr.when(age_days <= limit, F.lit(label)))
    return expr.otherwise(F.lit(OLDEST_BUCKET))


def transit_aging(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Fresh move orders in transit with nothing received, aged from their first dispatch.

    The move-order totals and the first dispatch date come from one
    aggregation over the Fresh rows.
    """
    rows = ledger.where(_member(FRESH_MOVEORDER, None))
    grouped = rows.groupBy("moveorder_short").agg(
        F.sum("pkrd_quantity").alias("total_pkrd_quantity"),
        F.sum(units("pkrd_value_tp")).alias("total_pkrd_value_tp"),
        F.sum("nfsi_quantity").alias("total_nfsi_quantity"),
        F.sum(units("nfsi_value")).alias("total_nfsi_value"),
        F.sum("quantity_variance").alias("total_quantity_variance"),
        F.sum(units("value_variance_tp")).alias("total_value_variance_tp"),
        F.min(F.when(F.col("source_data_type") == PKRD, F.col("record_date")))
        .alias("first_dispatch_date"),
    )
    receipt_empty = (F.col("total_nfsi_quantity") == 0) & (F.col("total_nfsi_value") == 0)
    aged = grouped.where(transit_flags("any")["is_git"] & receipt_empty)
    age = F.datediff(F.lit(as_of), F.col("first_dispatch_date"))
    return aged.select(
        "moveorder_short", "first_dispatch_date", age.cast("int").alias("age_days"),
        age_bucket(age).alias("bucket"),
        F.col("total_quantity_variance").alias("git_quantity"),
        from_units("total_value_variance_tp").alias("git_value"))


def receipt_lag_by_depot(ledger: DataFrame, late_days: int = 14) -> DataFrame:
    """Days from first dispatch to first receipt of each SKU-and-order key, per dispatch depot."""
    rows = ledger.where((F.col("record_date") != F.lit(SENTINEL_DATE))
                        & F.col("order_id").isNotNull()
                        & F.col("source_data_type").isin(PKRD, FRESH, FROZEN))
    is_dispatch = F.col("source_data_type") == PKRD
    per_key = rows.groupBy("sku_and_order").agg(
        F.min(F.when(is_dispatch, F.struct("record_date", "depot_id"))).alias("_d"),
        F.min(F.when(~is_dispatch, F.col("record_date"))).alias("_r"),
    ).where(F.col("_d").isNotNull() & F.col("_r").isNotNull())
    lag = F.datediff(F.col("_r"), F.col("_d.record_date"))
    keyed = per_key.select(F.col("_d.depot_id").alias("depot_id"), lag.alias("_lag"))
    return keyed.groupBy("depot_id").agg(
        F.count(F.lit(1)).alias("matched_keys"),
        F.avg("_lag").alias("avg_lag_days"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        F.sum((F.col("_lag") > late_days).cast("long")).alias("late_keys"))


def approx_moveorders_per_depot(dispatches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct move orders per store and month (HyperLogLog++, relative error ``rsd``)."""
    month = F.trunc(clean_date("move_date"), "month")
    rows = dispatches.where(clean_date("move_date") != F.lit(SENTINEL_DATE))
    return rows.groupBy("store", month.alias("month")).agg(
        F.approx_count_distinct(short_moveorder(text("move_order")), rsd)
        .cast("double").alias("distinct_moveorders"))


def dispatch_value_quantiles(dispatches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute dispatch value per store."""
    amount = F.abs(clean_amount("value").cast("double"))
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    grouped = dispatches.groupBy(text("store").alias("store")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return grouped.select("store", "rows", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _unit_random(seed: int, identity: list[Column]) -> Column:
    """A uniform number in [0, 1) fixed by ``seed`` and the row's identity columns."""
    h = F.xxhash64(F.lit(seed), *identity)
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63)))


def audit_sample_by_depot(dispatches: DataFrame, k: int, seed: int,
                          identity: list[str] | None = None,
                          store_col: str = "store") -> DataFrame:
    """A uniform sample of ``min(k, n)`` rows per store, without replacement.

    Each row gets a seeded random number.  Rather than ranking a whole store
    in one task, a per-store threshold is set from the store's row count so
    that comfortably more than ``k`` rows fall below it; only those
    candidates are ranked.  A store left short is retried with a wider
    margin, in the end with all its rows, so every store ends with exactly
    ``min(k, n)`` rows.
    """
    ident = [F.col(c) for c in (identity or [])] or None
    r = _unit_random(seed, ident) if ident else F.rand(seed)
    rows = dispatches.withColumn("_store", text(store_col)).withColumn("_r", r)
    counts = rows.groupBy("_store").agg(F.count(F.lit(1)).alias("_n"))
    margin = 10.0
    picked = None
    pending = counts
    while True:
        bound = (F.lit(float(k)) + F.lit(margin) * F.sqrt(F.lit(float(k))) + F.lit(margin))
        thresholds = pending.select("_store", "_n", F.least(F.lit(1.0), bound / F.col("_n")).alias("_t"))
        candidates = rows.join(thresholds, "_store").where((F.col("_r") < F.col("_t")) | (F.col("_t") == 1))
        ranked = candidates.withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_store").orderBy("_r", *rows.columns)))
        got = ranked.where(F.col("_rank") <= k)
        short = (got.groupBy("_store").agg(F.count(F.lit(1)).alias("_got"))
                 .join(thresholds, "_store", "right")
                 .where(F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_n"), F.lit(k))))
        done = got.join(short.select("_store"), "_store", "left_anti")
        picked = done if picked is None else picked.unionByName(done)
        if short.limit(1).count() == 0:
            break
        pending = short.select("_store", "_n")
        margin *= 4
    return picked.select(*dispatches.columns)


def moveorder_order_groups(spark: SparkSession, sales_orders: DataFrame) -> DataFrame:
    """Connected components of the move-order / order-number graph of the sales orders.

    Label propagation over the bipartite edge list: every move order starts
    labelled with itself; each round an order takes the smallest label of
    its move orders and a move order the smallest label of its orders.  A move
    order whose label fell also lowers the one it was labelled with, and then
    a label jumps to its own label's label (path halving), so long chains
    collapse in few rounds.  It stops when no label changes.  Each round is
    a few aggregations and joins on the edge list, and its result is
    checkpointed to the shared folder, which cuts the lineage and means a
    lost executor never replays earlier rounds.
    """
    shared_folder(spark)
    edges = (sales_orders
             .select(short_moveorder(text("sordno_itm1")).alias("mo"),
                     text("sms_order_number").alias("ord"))
             .where((F.col("mo") != "") & (F.col("ord") != ""))
             .distinct()
             .checkpoint())
    labels = edges.select("mo").distinct().withColumn("label", F.col("mo"))
    while True:
        order_labels = edges.join(labels, "mo").groupBy("ord").agg(F.min("label").alias("ol"))
        via_orders = (edges.join(order_labels, "ord").groupBy("mo").agg(F.min("ol").alias("nl")))
        stepped = labels.join(via_orders, "mo").select(
            "mo", F.col("label").alias("old"), F.least("label", "nl").alias("label"))
        fallen = (stepped.where(F.col("label") < F.col("old")).groupBy(F.col("old").alias("mo"))
                  .agg(F.min("label").alias("fl")))
        lowered = stepped.join(fallen, "mo", "left").select(
            "mo", "old", F.least("label", "fl").alias("label"))
        target = lowered.select(F.col("mo").alias("_t"), F.col("label").alias("_tl"))
        jumped = (lowered.join(target, lowered["label"] == target["_t"], "left")
                  .select("mo", "old", F.least("label", F.coalesce("_tl", "label")).alias("label"))
                  .checkpoint())
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("mo", "label")
        if changed == 0:
            break
    mo_groups = labels.withColumnRenamed("label", "group_id")
    orders = edges.join(mo_groups, "mo").select("ord", "group_id").distinct()
    sizes_mo = mo_groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_moveorders"))
    sizes_ord = orders.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_orders"))
    return (mo_groups.join(sizes_mo, "group_id").join(sizes_ord, "group_id")
            .select(F.col("mo").alias("moveorder_short"), "group_id", "group_moveorders",
                    "group_orders"))


def order_group_variance(ledger: DataFrame, groups: DataFrame,
                         sales_orders: DataFrame) -> DataFrame:
    """Reconcile at the level of linked move-order groups.

    A ledger row belongs to the group of its move order when that is a
    grouped move order, else to the group its order number is linked to.
    """
    mo_group = groups.select(F.col("moveorder_short").alias("_mo"), F.col("group_id").alias("_g1"))
    order_group = (sales_orders
                   .select(short_moveorder(text("sordno_itm1")).alias("_mo2"),
                           text("sms_order_number").alias("_ord"))
                   .where((F.col("_mo2") != "") & (F.col("_ord") != ""))
                   .join(mo_group.withColumnRenamed("_mo", "_mo2"), "_mo2")
                   .groupBy("_ord").agg(F.min("_g1").alias("_g2")))
    rows = (ledger.join(mo_group, ledger["moveorder_short"] == mo_group["_mo"], "left")
            .join(order_group, ledger["order_id"] == order_group["_ord"], "left")
            .withColumn("group_id", F.coalesce("_g1", "_g2"))
            .where(F.col("group_id").isNotNull()))
    grouped = rows.groupBy("group_id").agg(
        F.sum("pkrd_quantity").alias("dispatched_quantity"),
        F.sum("nfsi_quantity").alias("received_quantity"),
        F.sum(units("value_variance_tp")).alias("_vv"),
        F.sum(units("pkrd_value_tp")).alias("_dv"),
        F.sum(units("nfsi_value")).alias("_rv"),
    )
    d_empty = (F.col("dispatched_quantity") == 0) & (F.col("_dv") == 0)
    r_empty = (F.col("received_quantity") == 0) & (F.col("_rv") == 0)
    return grouped.select("group_id", "dispatched_quantity", "received_quantity",
                          from_units("_vv").alias("value_variance"),
                          (d_empty != r_empty).alias("is_git"))
