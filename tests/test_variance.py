"""Goods-in-transit rules, category totals, ratios and severity tiers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledger_recon.functions.tiers import tier_id, tier_label
from ledger_recon.operators import reports, variance

# Made-up ledger groups: (move order, dispatched qty, value, received qty, value).
CASES = [("A", -10, -50.0, 10, 50.0), ("B", -10, -50.0, 8, 40.0), ("C", -10, -50.0, 0, 0.0),
         ("D", 0, 0.0, 4, 20.0), ("E", -10, 0.0, 0, 0.0), ("F", 0, 0.0, 0, 0.0)]


def _ledger(spark):
    rows = []
    for mo, pq, pv, nq, nv in CASES:
        if pq or pv:
            rows.append(("PKRD", mo, pq, pv, 0, 0.0))
        if nq or nv:
            rows.append(("NFSI Fresh", mo, 0, 0.0, nq, nv))
        if not (pq or pv or nq or nv):
            rows.append(("PKRD", mo, 0, 0.0, 0, 0.0))
    df = spark.createDataFrame(rows, "source_data_type string, moveorder_short string, "
                               "pkrd_quantity long, pkrd_value_tp double, nfsi_quantity long, nfsi_value double")
    return df.select(
        "*", F.lit(dt.date(2026, 5, 3)).alias("record_date"), F.lit("707").alias("depot_id"),
        F.lit("Depot").alias("depot_name"), F.lit("NFSI Fresh").alias("depot_category"),
        F.lit("6001").alias("sku"),
        (F.col("pkrd_quantity") + F.col("nfsi_quantity")).alias("quantity_variance"),
        (F.col("pkrd_value_tp") + F.col("nfsi_value")).alias("value_variance_tp"))


def test_job_transit_rule(spark):
    rows = {r["moveorder_short"]: r for r in
            variance.variance_report(_ledger(spark), variance.FRESH_MOVEORDER).collect()}
    assert {k: r["is_git"] for k, r in rows.items()} == {
        "A": False, "B": False, "C": True, "D": True, "E": True, "F": False}
    assert rows["C"]["git_quantity"] == -10 and rows["C"]["git_value"] == -50.0
    assert rows["B"]["git_quantity"] == 0


def test_strict_transit_rule(spark):
    got = {r["moveorder_short"]: (r["sum_git_qty"], r["sum_git_value"]) for r in
           reports.report_moveorder_variance(_ledger(spark), "NFSI Fresh").collect()}
    assert got == {"A": (0, 0.0), "B": (0, 0.0), "C": (-10, -50.0), "D": (4, 20.0),
                   "E": (0, 0.0), "F": (0, 0.0)}


@pytest.mark.parametrize("value,tid,label", [
    (0.0, 1, "Match"), (-100.0, 2, "<100"), (100.01, 3, "<1k"), (1_000_000.0, 13, "<1m"),
    (1_000_000.01, 14, ">1m"), (5000.0, 4, "<5k"), (0.004, 2, "<100")])
def test_tiers(spark, value, tid, label):
    df = spark.createDataFrame([(value,)], "v double")
    got = df.select(tier_id(F.abs("v")).alias("t")).select("t", tier_label(F.col("t"))).first()
    assert tuple(got) == (tid, label)
