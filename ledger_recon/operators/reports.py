"""Analyst reports over current plus historic ledger rows.

These read ``ledger_for_dates`` and filter on depot category only (source
type plays no part), and use the strict transit rule: a group is in transit
when one side is all zero and the other side has both quantity and value.
Transit amounts are the dispatched plus received sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.money import from_units, ratio_pct, units
from ledger_recon.functions.tiers import tier_id, tier_label

SUM_COLUMNS = ("sum_pkrd_qty", "sum_pkrd_value", "sum_nfsi_qty", "sum_nfsi_value",
               "sum_qty_variance", "sum_val_variance", "sum_git_qty", "sum_git_value")

# (ledger column, report column, is money)
_SUMS = (
    ("pkrd_quantity", "sum_pkrd_qty", False),
    ("pkrd_value_tp", "sum_pkrd_value", True),
    ("nfsi_quantity", "sum_nfsi_qty", False),
    ("nfsi_value", "sum_nfsi_value", True),
    ("quantity_variance", "sum_qty_variance", False),
    ("value_variance_tp", "sum_val_variance", True),
)

MOVEORDER_KEYS = ("depot_category", "moveorder_short")
SKU_KEYS = ("depot_category", "sku")
DEPOT_DATE_KEYS = ("depot_category", "depot_id", "depot_name", "record_date")


def _strict_units(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    """Six unit sums by ``keys`` plus the strict transit amounts, still in units."""
    sums = rows.groupBy(*keys).agg(*[
        F.sum(units(src) if money else F.col(src)).alias(dst) for src, dst, money in _SUMS])
    pq, pv = F.col("sum_pkrd_qty"), F.col("sum_pkrd_value")
    nq, nv = F.col("sum_nfsi_qty"), F.col("sum_nfsi_value")
    in_transit = strict_transit(pq, pv, nq, nv)
    return sums.select(
        *keys, *[dst for _, dst, _ in _SUMS],
        F.when(in_transit, pq + nq).otherwise(F.lit(0).cast("long")).alias("sum_git_qty"),
        F.when(in_transit, pv + nv).otherwise(F.lit(0).cast("long")).alias("sum_git_value"),
    )


def _money_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    money = {"sum_pkrd_value", "sum_nfsi_value", "sum_val_variance", "sum_git_value"}
    return df.select(*keys, *[from_units(c).alias(c) if c in money else F.col(c)
                              for c in SUM_COLUMNS])


def category_variance(ledger_range: DataFrame, category: str, keys: Sequence[str],
                      order_by: Sequence[str]) -> DataFrame:
    """Six sums and strict transit amounts by ``keys`` for one depot category, sorted."""
    rows = ledger_range.where(F.col("depot_category") == category)
    return _money_out(_strict_units(keys, rows), keys).orderBy(*order_by)


def report_moveorder_variance(ledger_range: DataFrame, category: str) -> DataFrame:
    """By category and move order, sorted by move order."""
    return category_variance(ledger_range, category, MOVEORDER_KEYS, ["moveorder_short"])


def report_sku_variance(ledger_range: DataFrame, category: str) -> DataFrame:
    """By category and SKU, sorted by SKU."""
    return category_variance(ledger_range, category, SKU_KEYS, ["sku"])


def report_depot_date_variance(ledger_range: DataFrame, category: str) -> DataFrame:
    """By category, depot and day, sorted by depot name then date."""
    return category_variance(ledger_range, category, DEPOT_DATE_KEYS,
                             ["depot_name", "record_date"])


CATEGORY_SUMMARY_COLUMNS = (
    "depot_category", "total_pkrd_qty", "total_pkrd_value", "total_nfsi_qty", "total_nfsi_value",
    "total_qty_variance", "total_value_variance", "total_git_qty", "total_git_value",
    "pct_sales", "ptd_ex_git", "pct_sales_ex_git",
)
TOTAL_LABEL = "Total"


def report_category_summary(ledger_range: DataFrame) -> DataFrame:
    """Fresh and Non-NFSI move-order totals and Frozen depot-day totals, plus one Total row.

    The three groupings are tagged and aggregated together; a ``rollup``
    over the tiny grouped result yields the category rows and the total.
    """
    specs = (("NFSI Fresh", MOVEORDER_KEYS), ("Non-NFSI", MOVEORDER_KEYS),
             ("NFSI Frozen", DEPOT_DATE_KEYS))
    all_keys = ("depot_category", "depot_id", "depot_name", "record_date", "moveorder_short")
    types = {"record_date": "date"}
    tags = []
    for cat, keys in specs:
        fields = [(F.col(k) if k in keys else F.lit(None).cast(types.get(k, "string"))).alias(k)
                  for k in all_keys]
        tags.append(F.when(F.col("depot_category") == cat, F.struct(*fields)))
    tagged = (ledger_range.where(F.col("depot_category").isin([c for c, _ in specs]))
              .select(F.explode(F.array_compact(F.array(*tags))).alias("_g"),
                      *[src for src, _, _ in _SUMS])
              .select("_g.*", *[src for src, _, _ in _SUMS]))
    groups = _strict_units(all_keys, tagged)
    rolled = (groups.rollup("depot_category")
              .agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS], F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 0))
    label = F.when(F.col("_gid") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("depot_category"))
    out = rolled.select(
        label.alias("depot_category"),
        F.col("sum_pkrd_qty").alias("total_pkrd_qty"),
        from_units("sum_pkrd_value").alias("total_pkrd_value"),
        F.col("sum_nfsi_qty").alias("total_nfsi_qty"),
        from_units("sum_nfsi_value").alias("total_nfsi_value"),
        F.col("sum_qty_variance").alias("total_qty_variance"),
        from_units("sum_val_variance").alias("total_value_variance"),
        F.col("sum_git_qty").alias("total_git_qty"),
        from_units("sum_git_value").alias("total_git_value"),
        from_units(F.col("sum_val_variance") - F.col("sum_git_value")).alias("ptd_ex_git"),
    )
    return out.select(
        *CATEGORY_SUMMARY_COLUMNS[:9],
        ratio_pct(F.col("total_value_variance"), F.col("total_pkrd_value")).alias("pct_sales"),
        "ptd_ex_git",
        ratio_pct(F.col("ptd_ex_git"), F.col("total_pkrd_value")).alias("pct_sales_ex_git"),
    ).orderBy("depot_category")


def report_depot_daily(ledger_range: DataFrame) -> DataFrame:
    """Quantity and transfer-value variance by day and depot name, all categories."""
    return (ledger_range.groupBy("record_date", "depot_name")
            .agg(F.sum("quantity_variance").alias("qty_var"),
                 F.sum(units("value_variance_tp")).alias("_val"))
            .select("record_date", "depot_name", "qty_var", from_units("_val").alias("val_var"))
            .orderBy("record_date", "depot_name"))


def report_depot_tiers(ledger_range: DataFrame) -> DataFrame:
    """Each depot name's net transfer-value variance over the period, banded into 14 tiers."""
    net = (ledger_range.groupBy("depot_name")
           .agg(F.sum(units("value_variance_tp")).alias("_units")))
    variance = from_units("_units")
    tid = tier_id(F.abs(variance))
    return (net.select("depot_name", variance.alias("variance"),
                       tid.alias("tier_id"), F.abs(variance).alias("abs_variance"))
            .select("depot_name", "variance", tier_label(F.col("tier_id")).alias("tier"),
                    F.col("tier_id").cast("int").alias("tier_id"), "abs_variance")
            .orderBy("tier_id", "abs_variance"))


def top_moveorder_variance(moveorder_report: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` move orders with the largest absolute value variance, ties by move order."""
    ranked = (moveorder_report.groupBy("depot_category", "moveorder_short")
              .agg(F.sum("sum_qty_variance").alias("qty_variance"),
                   F.sum(units("sum_val_variance")).alias("_units"))
              .select("depot_category", "moveorder_short", "qty_variance",
                      from_units("_units").alias("val_variance"))
              .withColumn("val_variance_abs", F.abs("val_variance")))
    return ranked.orderBy(F.desc("val_variance_abs"), F.asc("moveorder_short"),
                          F.asc("depot_category")).limit(k)


def top_moveorder_in_transit(moveorder_report: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` move orders with the largest absolute transit value, zeros ranked too."""
    ranked = (moveorder_report.groupBy("moveorder_short")
              .agg(F.sum("sum_git_qty").alias("git_qty"),
                   F.sum(units("sum_git_value")).alias("_units"))
              .select("moveorder_short", "git_qty", from_units("_units").alias("git_val"))
              .withColumn("git_val_abs", F.abs("git_val")))
    return ranked.orderBy(F.desc("git_val_abs"), F.asc("moveorder_short")).limit(k)


def strict_transit(pq: Column, pv: Column, nq: Column, nv: Column) -> Column:
    """The analysts' transit rule on four totals."""
    return ((((pq == 0) & (pv == 0)) & ((nq != 0) & (nv != 0)))
            | (((pq != 0) & (pv != 0)) & ((nq == 0) & (nv == 0))))


def depot_variance_trend(ledger_range: DataFrame) -> DataFrame:
    """Per depot and calendar week (Monday start): net transfer-value and quantity variance,
    last week's net value variance (0 when the depot had no rows) and the change.

    Last week's figure comes from joining the weekly totals to themselves
    shifted by seven days, so no depot's history is gathered into one task.
    """
    week = F.date_trunc("week", F.col("record_date")).cast("date")
    weekly = (ledger_range.groupBy("depot_id", week.alias("week"))
              .agg(F.sum(units("value_variance_tp")).alias("_u"),
                   F.sum("quantity_variance").alias("quantity_variance")))
    previous = weekly.select("depot_id", F.date_add("week", 7).alias("week"),
                             F.col("_u").alias("_prev"))
    joined = weekly.join(previous, ["depot_id", "week"], "left")
    prev_units = F.coalesce(F.col("_prev"), F.lit(0).cast("long"))
    return joined.select(
        "depot_id", "week", from_units("_u").alias("value_variance"),
        from_units(prev_units).alias("previous_value_variance"),
        from_units(F.col("_u") - prev_units).alias("change"), "quantity_variance")
