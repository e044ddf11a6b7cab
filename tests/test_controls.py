"""Laws of the control jobs on small made-up rows: nothing lost, nothing changed afterwards, ties settled."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from ledger_recon.operators import controls, restatement, revaluation, suggestions, versions
from ledger_recon.operators.stamping import RunContext
from ledger_recon.plans import run_jobs
from ledger_recon.session import new_work_folder
from ledger_recon.sinks import tables
from ledger_recon.sources import submissions
from ledger_recon.sources.feeds import read_table

UTC = dt.timezone.utc
LINE = ("source_data_type string, record_date date, sku string, depot_id string, order_id string, moveorder_short string, "
        "pkrd_quantity long, nfsi_quantity long, fingerprint string")


def day(n: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(n)


def test_asof_price_equals_a_look_up_by_hand(spark):
    draw = random.Random(2)
    prices = [(f"S{draw.randrange(4)}", day(draw.randrange(0, 400, 3)), dt.datetime(2026, 1, 1 + draw.randrange(9), tzinfo=UTC),
               f"r{draw.randrange(3)}", draw.choice(["ACTIVE", "ACTIVE", "INACTIVE"]), draw.randrange(1000) / 8) for _ in range(150)]
    lines = [("PKRD", f"f{i}", f"S{draw.randrange(5)}", "D", -draw.randrange(50), 0.5, day(draw.randrange(-5, 420))) for i in range(300)]
    lines += lines[:20] + [("NFSI Fresh", "x", "S1", "D", 0, 0.0, day(3))]
    found = revaluation.asof_revaluation(
        spark.createDataFrame(lines, "source_data_type string, fingerprint string, sku string, depot_id string, "
                                     "pkrd_quantity long, pkrd_value_tp double, record_date date"),
        spark.createDataFrame(prices, "sku string, pricing_date date, created_ts timestamp, correlation_id string, "
                                      "record_status string, total_case double"), day(420))
    expected = []
    for kind, fingerprint, sku, _, quantity, _, date in lines:
        own = [(p[1], p[2], p[3], p[5]) for p in prices if p[4] == "ACTIVE" and p[0] == sku and p[1] <= date]
        if kind == "PKRD":
            expected.append((fingerprint, max(own)[0], max(own)[3], quantity * max(own)[3]) if own else (fingerprint, None, None, None))
    got = [(r.fingerprint, r.price_date, r.case_price, r.asof_value) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_suggestions_equal_all_pairs_by_hand(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):  # one busy product and depot, many equal quantities and dates
        date = dt.date(2099, 12, 31) if i % 40 == 0 else day(draw.randrange(40))
        if i % 2:
            rows.append(("PKRD", date, "S", "D", draw.choice([None, "", "o1", "o2"]), f"M{draw.randrange(9)}", -draw.randrange(12), 0, f"d{i}"))
        else:
            rows.append(("NFSI Fresh", date, "S", "D", draw.choice(["", "o2", "o3"]), draw.choice(["MISSING_MO", "M1"]), 0, draw.randrange(-2, 14), f"r{i}"))
    received = {(r[2], r[4]) for r in rows if r[0] != "PKRD"}
    free = [r for r in rows if r[0] == "PKRD" and r[1] < day(99) and (not r[4] or (r[2], r[4]) not in received)]
    expected = {}
    for r in rows:
        if r[0] != "PKRD" and r[5] == "MISSING_MO":
            near = [d for d in free if r[1] < day(99) and 0 <= (r[1] - d[1]).days <= 14]
            best = min(((abs(r[7] + d[6]), -d[1].toordinal(), d[5], r[7] + d[6], d[1]) for d in near), default=(None,) * 5)
            expected[r[8]] = (len(near), best[2], best[4], best[3])
    found = suggestions.receipt_match_suggestions(spark.createDataFrame(rows, LINE))
    assert {r.fingerprint: (r.candidates, r.suggested_moveorder, r.dispatch_date, r.quantity_gap) for r in found.collect()} == expected


def stored_rows(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime(2026, 6, run, hour, tzinfo=UTC), "ACTIVE", date, line, category, quantity, value)
         for run, hour, date, line, category, quantity, value in rows],
        "created_ts timestamp, record_status string, record_date date, fingerprint string, depot_category string, "
        "quantity_variance long, value_variance_tp double")


def test_a_later_run_changes_no_earlier_row(spark):
    rows = [(1, 8, day(0), "a", "X", 1, 1.5), (1, 8, day(0), "a", "X", 1, 1.5), (1, 9, day(0), "b", "X", 2, 2.0), (1, 9, day(40), "c", "X", 5, 5.0),
            (3, 1, day(0), "a", "X", 1, 1.25), (3, 2, day(0), "a", "Y", 1, 1.75)]
    before = sorted(map(tuple, restatement.variance_restatement(stored_rows(spark, rows)).collect()), key=repr)
    assert before == sorted([
        (dt.date(2026, 6, 1), day(0), "X", 4, 5.0, None), (dt.date(2026, 6, 1), day(31), "X", 5, 5.0, None),
        (dt.date(2026, 6, 3), day(0), "X", 2, 2.0, -3.0), (dt.date(2026, 6, 3), day(0), "Y", 1, 1.75, None),
        (dt.date(2026, 6, 3), day(31), "X", 5, 5.0, 0.0)], key=repr)
    later = restatement.variance_restatement(stored_rows(spark, rows + [(5, 1, day(0), "b", "X", 9, 9.0)]))
    assert sorted(map(tuple, later.where("run_date < date'2026-06-05'").collect()), key=repr) == before
    assert restatement.variance_restatement(stored_rows(spark, rows[:1]).limit(0)).collect() == []


def test_withdrawing_a_run_keeps_its_rows_and_restores_earlier_ones(spark, small_dir):
    layout = run_jobs.StoreLayout(new_work_folder(spark, "test-withdrawal"))
    store = read_table(spark, small_dir, "ledger_store").select(*versions.STORED_LEDGER_COLUMNS)
    tables.create_table(spark, layout.ledger, store.schema)
    tables.append_rows(spark, layout.ledger, store)
    clock = dt.datetime(2026, 6, 15, 12, tzinfo=UTC)

    def current():
        return sorted(map(repr, versions.current_ledger(run_jobs.current_store(spark, layout), clock).collect()))

    before = current()
    run_jobs.withdraw_runs(spark, layout, spark.createDataFrame([("no such run",)], "correlation_id string"), clock.date())
    assert current() == before
    faulty = versions.runs_created_on(store, dt.date(2026, 6, 9))
    for _ in range(2):
        run_jobs.withdraw_runs(spark, layout, faulty, clock.date())
    kept = store.join(faulty, "correlation_id", "left_anti").select(*store.columns)
    assert current() == sorted(map(repr, versions.current_ledger(kept, clock).collect())) != before
    assert run_jobs.current_store(spark, layout).count() == store.count()
    assert tables.read_stored(spark, layout.withdrawals).count() == 2


def test_files_that_do_not_fit_are_refused_with_a_reason(spark):
    good = '﻿{"sent_by": 5, "records": [[{"name": "a", "value": "1"}, {"name": "b", "value": "x"}, {"name": "a", "value": null}], ' \
           '[{"name": "b", "value": "\\u00e9"}, {"name": "a", "value": "2"}, {"name": "c", "value": "3"}]]}'
    files = {
        "good": (good, None), "empty": ('{"records": []}', None),
        "lacks b": ('{"records": [[{"name": "a", "value": "1"}]]}', "a record lacks b"),
        "bare record": ('{"records": [5]}', "list of"), "number": ('{"records": [[{"name": "a", "value": 1}]]}', "list of"),
        "no value": ('{"records": [[{"name": "a"}]]}', "list of"), "array": ("[1]", "JSON object"), "cut short": (good[:60], "JSON object"),
        "two objects": ('{"records": []}, {"records": []}', "JSON object"), "more text": ('{"records": []} x', "JSON object"), "nothing": ("", "JSON object"),
    }
    table = spark.createDataFrame([(k, v[0]) for k, v in files.items()], "file_name string, content string")
    read = submissions.read_submissions(table, ["a", "b"])
    faults = {r.file_name: r.fault for r in read.collect()}
    assert all((faults[k] is None) if part is None else part in faults[k] for k, (_, part) in files.items()), faults
    assert sorted(map(tuple, submissions.submission_rows(read, ["a", "b"]).collect()), key=repr) == [("2", "é"), (None, "x")]

    layout = run_jobs.StoreLayout(new_work_folder(spark, "test-submissions"))
    run = RunContext.pinned(dt.datetime(2026, 6, 15, 12, tzinfo=UTC))
    for _ in range(2):  # a second load under the same run replaces the first
        loaded = run_jobs.load_submissions(spark, table, layout, run, ["a", "b"])
    assert loaded.count() == 2
    assert tables.read_stored(spark, layout.refused_submissions).count() == 9


def test_effects_add_up_on_very_large_values(spark):
    rows = [("PKRD", "S", "o", -7, -9_000_000_000_000.12345, 0, 0.0), ("NFSI Fresh", "S", "o", 0, 0.0, 4, 1_234_567_890_123.4),
            ("PKRD", "T", None, -3, -1.0, 0, 0.0), ("Non-NFSI", "U", "p", 0, 0.0, 2, 0.005)]
    found = {r.sku: r for r in controls.variance_attribution(spark.createDataFrame(
        rows, "source_data_type string, sku string, order_id string, pkrd_quantity long, pkrd_value_tp double, "
              "nfsi_quantity long, nfsi_value double")).collect()}
    assert {k: r.cause for k, r in found.items()} == {"S": "short", "T": "no_order", "U": "not_dispatched"}
    assert (found["T"].quantity_effect, found["T"].price_effect) == (-1.0, 0.0) and found["U"].quantity_effect == 0.01
    r = found["S"]
    assert abs(Decimal(r.quantity_effect) + Decimal(r.price_effect) - Decimal(r.value_variance)) <= Decimal("0.0101")


def test_control_totals_cover_every_feed_row_and_the_ledger(spark, small_dir):
    from ledger_recon.operators.ledger import reconciliation_ledger
    from ledger_recon.sources.feeds import LEDGER_FEEDS, read_feeds

    feeds = read_feeds(spark, small_dir)
    totals = controls.ledger_control_totals(feeds)
    assert totals.agg(F.sum("row_count")).first()[0] == sum(feeds.of(spec).count() for spec in LEDGER_FEEDS)
    loaded = totals.where("outcome = 'ledger'").groupBy("source_data_type").agg(
        F.sum("row_count"), F.sum("quantity"), F.round(F.sum("value"), 2))
    ledger = reconciliation_ledger(feeds).groupBy("source_data_type").agg(
        F.count("*"), F.sum(F.col("pkrd_quantity") + F.col("nfsi_quantity")), F.round(F.sum(F.col("pkrd_value") + F.col("nfsi_value")), 2))
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, ledger.collect()))


def test_profile_reads_each_column_on_its_own(spark, tmp_path):
    from ledger_recon.operators.quality import feed_profile

    rows = [("x", "1", "f"), ("x", "", "f"), ("yy", None, "f"), ("x", "22", "g"), (None, "1", None)]
    spark.createDataFrame(rows, "a string, b string, source_file string").write.parquet(f"{tmp_path}/feed")
    profile = feed_profile({"feed": spark.read.parquet(f"{tmp_path}/feed")})
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<a:string,source_file:string>" in plan
    assert "ReadSchema: struct<b:string,source_file:string>" in plan
    assert {tuple(r) for r in profile.collect()} == {
        ("feed", "f", "a", 3, 0, 2, 1, 1, 2), ("feed", "f", "b", 3, 2, 1, 0, 1, 1), ("feed", "g", "a", 1, 0, 1, 0, 1, 1),
        ("feed", "g", "b", 1, 0, 1, 1, 2, 2), ("feed", None, "a", 1, 1, 0, 0, None, None), ("feed", None, "b", 1, 0, 1, 0, 1, 1)}


def test_profile_shuffles_values_without_names(spark, tmp_path):
    from ledger_recon.operators.quality import feed_profile

    # "a" has a value in two files and one in a file without a name; "b" is blank throughout; a row comes twice.
    rows = [("é", None, "f"), ("é", None, "f"), ("é", "", "g"), (" ", "", None), ("n", "", None), (None, None, "h")]
    spark.createDataFrame(rows, "a string, b string, source_file string").write.parquet(f"{tmp_path}/one")
    spark.createDataFrame([("é", "f")], "a string, source_file string").write.parquet(f"{tmp_path}/two")
    spark.createDataFrame([], "a string, source_file string").write.parquet(f"{tmp_path}/none")
    profile = feed_profile({feed: spark.read.parquet(f"{tmp_path}/{feed}") for feed in ("one", "two", "none")})
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#", plan) == [("column", "source_file"), ("value", "column"), ("value", "column")]
    assert profile.dtypes == [("feed", "string"), ("source_file", "string"), ("column_name", "string"), ("total_rows", "bigint"), ("blank_cells", "bigint"),
                              ("distinct_values", "bigint"), ("new_values", "bigint"), ("min_length", "int"), ("max_length", "int")]
    assert sorted(map(repr, map(tuple, profile.collect()))) == sorted(map(repr, [
        ("one", "f", "a", 2, 0, 1, 0, 1, 1), ("one", "g", "a", 1, 0, 1, 0, 1, 1), ("one", None, "a", 2, 0, 2, 2, 1, 1), ("one", "h", "a", 1, 1, 0, 0, None, None),
        ("one", "f", "b", 2, 2, 0, 0, None, None), ("one", "g", "b", 1, 1, 0, 0, None, None), ("one", None, "b", 2, 2, 0, 0, None, None),
        ("one", "h", "b", 1, 1, 0, 0, None, None), ("two", "f", "a", 1, 0, 1, 1, 1, 1)]))
