"""Look-ups, the non-multiplying join, and latest-version reads of stored runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledger_recon.operators import lookups, matching, versions
from tests.helpers import with_position

UTC = dt.timezone.utc
CLOCK = dt.datetime(2026, 6, 15, 12, 0, tzinfo=UTC)


def test_first_match_never_multiplies(spark):
    left = spark.createDataFrame([("k", 1), ("k", 2), (None, 3), ("z", 4)], "key string, n int")
    right = spark.createDataFrame([("k", "b", "x"), ("k", "a", "y"), ("k", "c", "z"), (None, "n", "w")],
                                  "key string, a string, b string")
    out = lookups.first_match_left_join(left, right, "key", "key", ["a", "b"]).orderBy("n").collect()
    assert [(r["n"], r["a"], r["b"], r["join_match"]) for r in out] == [
        (1, "a", "y", 1), (2, "a", "y", 1), (3, "n", "w", 1), (4, None, None, 0)]


def test_first_match_overwrites_same_named_columns(spark):
    left = spark.createDataFrame([("k", "old"), ("q", "keep")], "key string, a string")
    right = spark.createDataFrame([("k", "new")], "key string, a string")
    out = dict(lookups.first_match_left_join(left, right, "key", "key", ["a"]).select("key", "a").collect())
    assert out == {"k": "new", "q": "keep"}


def test_depot_lookup_keeps_the_later_row(spark):
    depots = with_position(spark.createDataFrame(
        [("236", "Old", "NFSI Fresh"), ("236", "New", "NFSI Fresh"), ("236 ", "Spaced", "X")],
        "depot_id string, depot_name string, depot_category string").coalesce(1))
    got = dict((r[0], r[1]) for r in matching.depot_lookup(depots).collect())
    assert got == {"236": "New", "236 ": "Spaced"}


def test_price_lookup_prefers_latest_date_then_greatest_price(spark):
    prices = spark.createDataFrame(
        [("2025-01-01", "S", "1", "10"), ("", "S", "9", "99"), ("2025-02-01", "S", "2", "20"),
         ("2025-02-01", "S", "2", "21"), ("2025-02-01", "S ", "3", "30")],
        "pricing_date string, fb_ref string, total string, total_case string")
    got = {r["price_sku"]: (r["unit_price"], r["case_price"]) for r in matching.price_lookup(prices).collect()}
    assert got == {"S": ("2", "21"), "S ": ("3", "30")}


def _stored(spark, rows):
    base = {"correlation_id": "r", "record_status": "ACTIVE", "record_date": dt.date(2026, 6, 1),
            "fingerprint": "f", "pkrd_value": 1.0}
    data = [{**base, **r} for r in rows]
    df = spark.createDataFrame(data)
    for c in versions.LEDGER_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def test_current_ledger_keeps_ties_of_the_latest_run(spark):
    t1 = dt.datetime(2026, 6, 2, 8, tzinfo=UTC)
    t2 = dt.datetime(2026, 6, 9, 8, tzinfo=UTC)
    rows = [{"created_ts": t1, "valid_from": t1, "pkrd_value": 1.0},
            {"created_ts": t1, "valid_from": t1, "pkrd_value": 1.0},
            {"created_ts": t2, "valid_from": t2, "pkrd_value": 2.0},
            {"created_ts": t2, "valid_from": t2, "pkrd_value": 2.0},
            {"created_ts": dt.datetime(2026, 6, 11, tzinfo=UTC), "valid_from": t2,
             "record_status": "INACTIVE", "pkrd_value": 3.0},
            {"created_ts": t2, "valid_from": t2, "fingerprint": "old",
             "record_date": dt.date(2025, 6, 15)}]
    got = versions.current_ledger(_stored(spark, rows), CLOCK).collect()
    assert sorted((r["fingerprint"], r["pkrd_value"]) for r in got) == [("f", 2.0), ("f", 2.0)]


def test_current_prices_keep_every_run(spark):
    t1, t2 = dt.datetime(2026, 6, 1, 1, tzinfo=UTC), dt.datetime(2026, 6, 1, 5, tzinfo=UTC)
    rows = [("S", dt.date(2026, 6, 1), t1, "run1", "ACTIVE", 1.0),
            ("S", dt.date(2026, 6, 1), t2, "run2", "ACTIVE", 2.0)]
    df = spark.createDataFrame(rows, "sku string, pricing_date date, created_ts timestamp, "
                               "correlation_id string, record_status string, total_case double")
    for c in versions.CURRENT_PRICE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    assert versions.current_prices(df, CLOCK).count() == 2
    across = versions.current_prices(df, CLOCK, across_runs=True).collect()
    assert [r["correlation_id"] for r in across] == ["run2"]
    log = versions.price_change_log(versions.current_prices(df, CLOCK, across_runs=True)).collect()
    assert [(r["valid_from"], r["valid_to"], r["total_case"]) for r in log] == \
        [(dt.date(2026, 6, 1), None, 2.0)]


def test_price_change_log_intervals(spark):
    rows = [("S", dt.date(2026, 1, d), f"r{d}", float(v)) for d, v in
            ((1, 5), (2, 5), (3, 6), (4, 5), (5, 5))]
    df = spark.createDataFrame(rows, "sku string, pricing_date date, correlation_id string, total_case double")
    got = [(r["valid_from"].day, r["valid_to"].day if r["valid_to"] else None, r["total_case"])
           for r in versions.price_change_log(df).orderBy("valid_from").collect()]
    assert got == [(1, 2, 5.0), (3, 3, 6.0), (4, None, 5.0)]


def test_hot_key_keeps_every_row_once(spark):
    # Made-up probe rows: key "" is hot (many rows), the rest are cold.
    left = spark.createDataFrame([("", i) for i in range(30)] + [(f"k{i}", i) for i in range(10)]
                                 + [(None, 99)], "key string, n int")
    lookup = spark.createDataFrame([("", "blank"), ("k1", "one"), ("k2", "two")],
                                   "lkey string, v string")
    plain = sorted(map(tuple, left.join(lookup, left["key"] == lookup["lkey"], "left").collect()),
                   key=repr)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large look-up
    try:
        shuffled = lookups.lookup_left_join(left, lookup, "key", "lkey", often_blank=True).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(map(tuple, shuffled), key=repr) == plain


def test_blank_order_numbers_are_spread_over_all_tasks(spark):
    # Made-up receipts, nine in ten without an order number.
    receipts = spark.range(4000).select(
        F.when(F.col("id") % 10 > 0, "").otherwise(F.col("id").cast("string")).alias("order_no"),
        F.col("id").cast("string").alias("lpc"))
    sales = spark.range(3000).select(
        F.when(F.col("id") < 5, "").otherwise(F.col("id").cast("string")).alias("sms_order_number"),
        F.lit("60000001").alias("partno"), F.concat(F.lit("MM"), F.col("id")).alias("sordno_itm1"))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1",  # as with a large sales table
               "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        matched = matching.receipt_sales_match(receipts, sales)
        tasks = matched.groupBy(F.spark_partition_id()).count().collect()
        got = {r["order_no"]: r["moveorder_short"] for r in matched.collect()}
        first = lookups.first_match_left_join(receipts, sales, "order_no", "sms_order_number", ["sordno_itm1"])
        most = max(r["count"] for r in first.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(r["count"] for r in tasks) < 1000 and most < 1000
    assert got[""] == "MM0" and got["10"] == "MM10" and got["3990"] == "MISSING_MO"


def test_pivot_takes_the_last_duplicate(spark):
    from ledger_recon.operators import stamping

    # Made-up records of name/value pairs; "a" appears twice in the first.
    records = spark.createDataFrame(
        [(1, [("a", "1"), ("b", "2"), ("a", "3")]), (2, [("b", "5")]), (3, [])],
        "id int, pairs array<struct<name:string,value:string>>")
    got = {r["id"]: (r["a"], r["b"]) for r in
           stamping.pivot_name_values(records, "pairs", ["a", "b"], keep=["id"]).collect()}
    assert got == {1: ("3", "2"), 2: (None, "5"), 3: (None, None)}
    found = stamping.pivot_name_values(records, "pairs", keep=["id"])
    assert found.columns == ["id", "a", "b"]


def test_conform_refuses_absent_columns_and_stamps_time(spark):
    import pytest as _pytest

    from ledger_recon.operators import stamping

    df = spark.createDataFrame([("x", 1.0)], "sku string, total double")
    out = stamping.conform_to_schema(df, ["total", "sku", "submission_datetime"], CLOCK).first()
    assert (out["total"], out["sku"]) == (1.0, "x")
    assert out["submission_datetime"].replace(tzinfo=None) == CLOCK.replace(tzinfo=None)
    with _pytest.raises(ValueError):
        stamping.conform_to_schema(df, ["sku", "pin"], CLOCK)
