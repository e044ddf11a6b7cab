"""Severity tiers of an absolute variance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity bands: tier id, label, and the inclusive upper bound of the
# absolute variance (tier 1 is an exact match, tier 14 is everything above
# one million).
TIER_BANDS = (
    (1, "Match", 0),
    (2, "<100", 100),
    (3, "<1k", 1_000),
    (4, "<5k", 5_000),
    (5, "<10k", 10_000),
    (6, "<15k", 15_000),
    (7, "<20k", 20_000),
    (8, "<50k", 50_000),
    (9, "<100k", 100_000),
    (10, "<250k", 250_000),
    (11, "<500k", 500_000),
    (12, "<750k", 750_000),
    (13, "<1m", 1_000_000),
)
TOP_TIER = (14, ">1m")


def tier_id(abs_variance: Column) -> Column:
    """The first band whose bound the absolute variance does not exceed; 14 beyond them all."""
    expr = None
    for tid, _, bound in TIER_BANDS:
        cond = abs_variance == 0 if bound == 0 else abs_variance <= F.lit(bound)
        expr = F.when(cond, F.lit(tid)) if expr is None else expr.when(cond, F.lit(tid))
    return expr.otherwise(F.lit(TOP_TIER[0]))


def tier_label(tier: Column) -> Column:
    """The label of a tier id."""
    expr = None
    for tid, label, _ in TIER_BANDS:
        expr = F.when(tier == tid, F.lit(label)) if expr is None else expr.when(tier == tid, F.lit(label))
    return expr.otherwise(F.lit(TOP_TIER[1]))
