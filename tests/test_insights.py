"""Approximate statistics, audit samples and move-order groups, checked by brute force."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledger_recon.functions.cleansing import SENTINEL_DATE, clean_amount, clean_date, text
from ledger_recon.functions.keys import short_moveorder
from ledger_recon.operators import insights
from ledger_recon.plans import insight_jobs
from ledger_recon.sources.feeds import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_move_orders_within_five_percent(spark, folder):
    d = read_table(spark, folder, "dispatches")
    exact = (d.where(clean_date("move_date") != F.lit(SENTINEL_DATE))
             .groupBy("store", F.trunc(clean_date("move_date"), "month").alias("month"))
             .agg(F.countDistinct(short_moveorder(text("move_order"))).alias("n")))
    est = insights.approx_moveorders_per_depot(d)
    joined = est.join(exact, ["store", "month"], "full").collect()
    assert joined and all(r["n"] is not None and r["distinct_moveorders"] is not None for r in joined)
    assert all(abs(r["distinct_moveorders"] - r["n"]) <= 0.05 * r["n"] for r in joined)


def test_quantiles_rank_within_one_percent(spark, folder):
    d = read_table(spark, folder, "dispatches")
    q = {r["store"]: r for r in insights.dispatch_value_quantiles(d).collect()}
    amounts = defaultdict(list)
    for r in d.select(text("store").alias("s"), F.abs(clean_amount("value").cast("double")).alias("a")).collect():
        amounts[r["s"]].append(r["a"])
    for store, values in amounts.items():
        row = q[store]
        assert row["rows"] == len(values)
        for col, target in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            share = sum(v <= row[col] for v in values) / len(values)
            assert row[col] in values
            assert share >= target - 0.01 - 1.0 / len(values)
            below = sum(v < row[col] for v in values) / len(values)
            assert below <= target + 0.01 + 1.0 / len(values)


def test_audit_sample_sizes_and_repeatability(spark, folder):
    a = insight_jobs.audit_sample_by_depot(spark, folder)
    b = insight_jobs.audit_sample_by_depot(spark, folder)
    d = read_table(spark, folder, "dispatches")
    sizes = dict(d.groupBy(text("store")).count().collect())
    got = dict(a.groupBy(text("store")).count().collect())
    assert got == {s: min(50, n) for s, n in sizes.items()}
    from collections import Counter

    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    over = a.groupBy(*a.columns).count().join(d.groupBy(*d.columns).count().withColumnRenamed("count", "n"),
                                              a.columns).where("count > n")
    assert over.count() == 0


def test_move_order_groups_match_union_find(spark, folder):
    sales = read_table(spark, folder, "sales_orders")
    got = {r["moveorder_short"]: tuple(r)[1:] for r in insights.moveorder_order_groups(spark, sales).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in sales.select(short_moveorder(text("sordno_itm1")).alias("m"),
                          text("sms_order_number").alias("o")).collect():
        if r["m"] and r["o"]:
            a, b = find(("m", r["m"])), find(("o", r["o"]))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        mos = sorted(n[1] for n in nodes if n[0] == "m")
        orders = [n for n in nodes if n[0] == "o"]
        for m in mos:
            expected[m] = (mos[0], len(mos), len(orders))
    assert got == expected


def test_chain_of_links_forms_one_group(spark):
    # Made-up sales links forming one long chain M1-O1-M2-O2-...-M9.
    rows = []
    for i in range(1, 9):
        rows += [(f"M{i}", f"O{i}"), (f"M{i + 1}", f"O{i}")]
    sales = spark.createDataFrame(rows, "sordno_itm1 string, sms_order_number string")
    got = {r[0]: r[1] for r in insights.moveorder_order_groups(spark, sales).collect()}
    assert set(got.values()) == {"M1"} and len(got) == 9


def test_long_chain_with_its_smallest_name_at_one_end(spark):
    # Made-up links: names fall along the chain, but the smallest stands at its start.
    names = ["M000"] + [f"M{i:03}" for i in range(300, 0, -1)]
    rows = [(m, f"O{i}") for i, pair in enumerate(zip(names, names[1:])) for m in pair]
    sales = spark.createDataFrame(rows, "sordno_itm1 string, sms_order_number string")
    got = insights.moveorder_order_groups(spark, sales).select("group_id", "group_moveorders").distinct().collect()
    assert [tuple(r) for r in got] == [("M000", 301)]
