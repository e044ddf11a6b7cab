"""Variance reports and goods in transit.

A report sums the six reconciliation measures of one category's ledger rows
by a set of keys, then classifies each group: when exactly one side
(dispatch or receipt) is empty the group is goods in transit.  Several
reports over the same ledger are computed in **one** aggregation: each row
is tagged with the reports it belongs to (at most three), unused keys are
nulled, and a single ``groupBy`` covers all of them, so the ledger is
scanned and shuffled once instead of once per report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.money import from_units, units
from ledger_recon.sources.feeds import FRESH, FROZEN, NON_NFSI, PKRD

# The grouping keys any report may use, with their types, in output order.
REPORT_KEYS = {
    "record_date": "date",
    "depot_id": "string",
    "depot_name": "string",
    "depot_category": "string",
    "moveorder_short": "string",
    "sku": "string",
}

VARIANCE_COLUMNS = (
    "variance_type", "source_data_type", "record_date", "depot_id", "depot_name",
    "depot_category", "total_pkrd_quantity", "total_pkrd_value_tp", "total_nfsi_quantity",
    "total_nfsi_value", "total_quantity_variance", "total_value_variance_tp",
    "moveorder_short", "sku", "is_git", "git_quantity", "git_value",
)

# (ledger column, total column, is money)
MEASURES = (
    ("pkrd_quantity", "total_pkrd_quantity", False),
    ("pkrd_value_tp", "total_pkrd_value_tp", True),
    ("nfsi_quantity", "total_nfsi_quantity", False),
    ("nfsi_value", "total_nfsi_value", True),
    ("quantity_variance", "total_quantity_variance", False),
    ("value_variance_tp", "total_value_variance_tp", True),
)


@dataclass(frozen=True)
class VarianceReport:
    """One report: its tag, the category whose rows it sums, and its keys."""

    variance_type: str
    category: str
    keys: tuple[str, ...]
    windowed: bool = False


FROZEN_DEPOT_SKU = VarianceReport("frozen-depot-sku", FROZEN,
                                  ("depot_id", "depot_category", "depot_name", "sku"), True)
FRESH_SKU = VarianceReport("fresh-sku", FRESH, ("depot_category", "sku"))
FROZEN_SKU = VarianceReport("frozen-sku", FROZEN, ("depot_category", "sku"))
FRESH_MOVEORDER = VarianceReport("fresh-moveorder", FRESH, ("depot_category", "moveorder_short"))
NON_NFSI_MOVEORDER = VarianceReport("non-nfsi-moveorder", NON_NFSI,
                                    ("depot_category", "moveorder_short"))
FROZEN_DEPOT_DATE = VarianceReport("frozen-depot-date", FROZEN,
                                   ("depot_category", "depot_id", "depot_name", "record_date"))

SIX_REPORTS = (FROZEN_DEPOT_SKU, FRESH_SKU, FROZEN_SKU, FRESH_MOVEORDER, NON_NFSI_MOVEORDER,
               FROZEN_DEPOT_DATE)
REPORT_BY_TYPE = {r.variance_type: r for r in SIX_REPORTS}


def _member(report: VarianceReport, window: tuple[dt.date, dt.date] | None) -> Column:
    """Whether a ledger row counts in ``report``: dispatches and the category's own feed, at its depots."""
    cond = (F.col("source_data_type").isin(PKRD, report.category)
            & (F.col("depot_category") == report.category))
    if report.windowed and window is not None:
        cond = cond & F.col("record_date").between(F.lit(window[0]), F.lit(window[1]))
    return cond


def _unit_measures() -> list[Column]:
    return [(units(src) if money else F.col(src)).alias(src) for src, _, money in MEASURES]


def _sum_measures() -> list[Column]:
    return [F.sum(src).alias(total) for src, total, _ in MEASURES]


def grouped_units(ledger: DataFrame, reports: Sequence[VarianceReport],
                  window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Per report and group: ``variance_type``, all report keys (unused ones null) and the
    six totals, money still in 1e-5 units.

    One report is a filter and a ``groupBy``; several share one aggregation
    over rows tagged with every report they belong to.
    """
    measures = _unit_measures()
    if len(reports) == 1:
        r = reports[0]
        rows = ledger.where(_member(r, window))
        keys = [(F.col(k) if k in r.keys else F.lit(None).cast(t)).alias(k)
                for k, t in REPORT_KEYS.items()]
        rows = rows.select(F.lit(r.variance_type).alias("variance_type"), *keys, *measures)
    else:
        categories = sorted({r.category for r in reports})
        pruned = ledger.where(F.col("depot_category").isin(categories)
                              & F.col("source_data_type").isin(PKRD, *categories))
        tags = []
        for r in reports:
            keys = [(F.col(k) if k in r.keys else F.lit(None).cast(t)).alias(k)
                    for k, t in REPORT_KEYS.items()]
            tags.append(F.when(_member(r, window),
                               F.struct(F.lit(r.variance_type).alias("variance_type"), *keys)))
        rows = (pruned
                .select(F.explode(F.array_compact(F.array(*tags))).alias("_g"), *measures)
                .select("_g.*", *[src for src, _, _ in MEASURES]))
    return rows.groupBy("variance_type", *REPORT_KEYS).agg(*_sum_measures())


def transit_flags(rule: str = "any") -> dict[str, Column]:
    """``is_git`` of unit totals by the job's rule (``any``) or the analysts' rule (``strict``)."""
    pq, pv = F.col("total_pkrd_quantity"), F.col("total_pkrd_value_tp")
    nq, nv = F.col("total_nfsi_quantity"), F.col("total_nfsi_value")
    if rule == "any":
        dispatch_empty = (pq == 0) & (pv == 0)
        receipt_empty = (nq == 0) & (nv == 0)
        return {"is_git": dispatch_empty != receipt_empty}
    if rule == "strict":
        d_zero, d_full = (pq == 0) & (pv == 0), (pq != 0) & (pv != 0)
        r_zero, r_full = (nq == 0) & (nv == 0), (nq != 0) & (nv != 0)
        return {"is_git": (d_zero & r_full) | (d_full & r_zero)}
    raise ValueError(f"unknown transit rule {rule!r}")


def classify_units(grouped: DataFrame) -> DataFrame:
    """Add ``is_git`` and the transit amounts (job rule) to unit totals."""
    is_git = transit_flags("any")["is_git"]
    return (grouped.withColumn("is_git", is_git)
            .withColumn("git_quantity", F.when(F.col("is_git"), F.col("total_quantity_variance"))
                        .otherwise(F.lit(0).cast("long")))
            .withColumn("git_value", F.when(F.col("is_git"), F.col("total_value_variance_tp"))
                        .otherwise(F.lit(0).cast("long"))))


def to_variance_rows(classified: DataFrame) -> DataFrame:
    """Unit totals with transit flags as the 17 variance columns, money as doubles."""
    money = {total for _, total, m in MEASURES if m} | {"git_value"}
    out = []
    for c in VARIANCE_COLUMNS:
        if c == "source_data_type":
            out.append(F.lit(None).cast("string").alias(c))
        elif c in money:
            out.append(from_units(c).alias(c))
        else:
            out.append(F.col(c))
    return classified.select(*out)


def variance_reports(ledger: DataFrame, reports: Sequence[VarianceReport] = SIX_REPORTS,
                     window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The bag union of the given variance reports, in one aggregation."""
    return to_variance_rows(classify_units(grouped_units(ledger, reports, window)))


def variance_report(ledger: DataFrame, report: VarianceReport,
                    window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """One variance report in the 17 variance columns."""
    return variance_reports(ledger, [report], window)


def aggregate_variance(ledger: DataFrame, category: str, keys: Sequence[str]) -> DataFrame:
    """The six exact totals by ``keys`` over dispatches and ``category``'s own rows at its depots."""
    rows = ledger.where(F.col("source_data_type").isin(PKRD, category)
                        & (F.col("depot_category") == category))
    grouped = rows.select(*keys, *_unit_measures()).groupBy(*keys).agg(*_sum_measures())
    money = {total for _, total, m in MEASURES if m}
    return grouped.select(*keys, *[from_units(t).alias(t) if t in money else F.col(t)
                                   for _, t, _ in MEASURES])


def goods_in_transit(ledger: DataFrame, category: str, keys: Sequence[str],
                     variance_type: str) -> DataFrame:
    """``aggregate_variance`` groups shaped as variance rows and classified for transit."""
    report = VarianceReport(variance_type, category, tuple(keys))
    return variance_report(ledger, report)
