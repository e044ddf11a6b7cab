"""Stored tables: refusing bad appends, idempotent run writes, archiving and re-runs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_recon.operators import versions
from ledger_recon.plans import run_jobs
from ledger_recon.sinks import csv_export, tables

UTC = dt.timezone.utc


def _rows(spark, n, run, ts):
    df = spark.range(n).select(
        F.lit(ts).cast("timestamp").alias("created_ts"), F.lit(run).alias("correlation_id"),
        F.lit("ACTIVE").alias("record_status"),
        F.date_trunc("minute", F.lit(ts).cast("timestamp")).alias("valid_from"),
        F.date_add(F.lit(dt.date(2026, 5, 20)), (F.col("id") % 20).cast("int")).alias("record_date"),
        F.col("id").cast("string").alias("fingerprint"))
    return df


def _table(root):
    return tables.StoredTable(f"{root}/t", "record_date", ("fingerprint",))


def _layout_only(table):
    return T.StructType([T.StructField(table.date_column, T.DateType()),
                         T.StructField("correlation_id", T.StringType())])


def test_append_refuses_missing_table_and_other_columns(spark):
    root = tempfile.mkdtemp()
    t = _table(root)
    batch = _rows(spark, 5, "a", dt.datetime(2026, 6, 2, tzinfo=UTC))
    with pytest.raises(tables.TableMissing):
        tables.append_rows(spark, t, batch)
    tables.create_table(spark, t, _layout_only(t))
    tables.append_rows(spark, t, batch)
    with pytest.raises(tables.SchemaMismatch):
        tables.append_rows(spark, t, batch.withColumn("extra", F.lit(1)))
    tables.append_rows(spark, t, batch)
    assert tables.read_stored(spark, t).count() == 10, "appends keep repeated rows"


def test_run_write_is_idempotent(spark):
    root = tempfile.mkdtemp()
    t = _table(root)
    tables.create_table(spark, t, _layout_only(t))
    a = _rows(spark, 30, "a", dt.datetime(2026, 6, 2, tzinfo=UTC))
    b = _rows(spark, 7, "b", dt.datetime(2026, 6, 9, tzinfo=UTC))
    tables.write_run(spark, t, a)
    tables.write_run(spark, t, b)
    tables.write_run(spark, t, a)
    counts = dict(tables.read_stored(spark, t).groupBy("correlation_id").count().collect())
    assert counts == {"a": 30, "b": 7}


def test_archive_moves_once(spark):
    root = tempfile.mkdtemp()
    layout = run_jobs.StoreLayout(root)
    for t in (layout.ledger, layout.ledger_history):
        tables.create_table(spark, t, _layout_only(t))
    old = _rows(spark, 12, "may", dt.datetime(2026, 5, 30, tzinfo=UTC))
    new = _rows(spark, 5, "june", dt.datetime(2026, 6, 9, tzinfo=UTC))
    cols = ["created_ts", "correlation_id", "record_status", "valid_from", "record_date", "fingerprint"]
    tables.write_run(spark, layout.ledger, old)
    tables.write_run(spark, layout.ledger, new)
    clock = dt.datetime(2026, 6, 15, 12, tzinfo=UTC)
    moved = run_jobs.archive_closed_months(spark, layout, clock, cols)
    assert moved.count() == 12
    again = run_jobs.archive_closed_months(spark, layout, clock, cols)
    assert again.count() == 0
    assert tables.read_stored(spark, layout.ledger_history).count() == 12
    assert run_jobs.current_store(spark, layout, cols).count() == 5


def test_run_written_after_archiving_is_not_lost(spark, tmp_path):
    layout = run_jobs.StoreLayout(str(tmp_path))
    for t in (layout.ledger, layout.ledger_history):
        tables.create_table(spark, t, _layout_only(t))
    cols = ["created_ts", "correlation_id", "record_status", "valid_from", "record_date", "fingerprint"]
    clock = dt.datetime(2026, 6, 15, 12, tzinfo=UTC)
    tables.write_run(spark, layout.ledger, _rows(spark, 12, "may", dt.datetime(2026, 5, 30, tzinfo=UTC)))
    assert run_jobs.archive_closed_months(spark, layout, clock, cols).count() == 12
    tables.write_run(spark, layout.ledger, _rows(spark, 7, "late", dt.datetime(2026, 5, 31, tzinfo=UTC)))
    assert run_jobs.current_store(spark, layout, cols).count() == 7
    assert run_jobs.archive_closed_months(spark, layout, clock, cols).count() == 7
    assert run_jobs.current_store(spark, layout, cols).count() == 0
    assert tables.read_stored(spark, layout.ledger_history).count() == 19


def test_empty_table_refuses_other_columns(spark, tmp_path):
    t = _table(str(tmp_path))
    batch = _rows(spark, 5, "a", dt.datetime(2026, 6, 2, tzinfo=UTC))
    tables.create_table(spark, t, batch.schema)
    with pytest.raises(tables.SchemaMismatch):
        tables.append_rows(spark, t, batch.withColumn("extra", F.lit(1)))
    assert tables.read_stored(spark, t).count() == 0
    tables.append_rows(spark, t, batch)
    assert tables.read_stored(spark, t).count() == 5


def test_dated_reads_prune_month_folders(spark):
    import io
    from contextlib import redirect_stdout

    root = tempfile.mkdtemp()
    t = _table(root)
    tables.create_table(spark, t, _layout_only(t))
    tables.write_run(spark, t, _rows(spark, 40, "a", dt.datetime(2026, 6, 2, tzinfo=UTC)))
    rows = tables.read_stored_between(spark, t, dt.date(2026, 6, 1), dt.date(2026, 6, 3))
    out = io.StringIO()
    with redirect_stdout(out):
        rows.explain("formatted")
    assert "PartitionFilters: [isnotnull(record_date_month#" in out.getvalue()
    assert sorted({r["record_date"].day for r in rows.collect()}) == [1, 2, 3]


def test_stored_range_read_equals_plain_history_read(spark, data_root):
    import os
    from collections import Counter

    from ledger_recon.sources.feeds import read_table

    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp()
    layout = run_jobs.StoreLayout(root)
    store = read_table(spark, folder, "ledger_store").select(*versions.STORED_LEDGER_COLUMNS)
    archive = read_table(spark, folder, "ledger_archive").select(*versions.STORED_LEDGER_COLUMNS)
    for table, rows in ((layout.ledger, store), (layout.ledger_history, archive)):
        tables.create_table(spark, table, _layout_only(table))
        tables.append_rows(spark, table, rows)
    clock = dt.datetime(2026, 6, 15, 12, tzinfo=UTC)
    start, end = dt.date(2025, 5, 1), dt.date(2026, 6, 14)
    stored = run_jobs.stored_ledger_for_dates(spark, layout, clock, start, end)
    plain = versions.ledger_for_dates(versions.current_ledger(store, clock), archive, start, end)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, plain.collect()))


def test_export_reads_back_as_the_stored_rows(spark, data_root):
    import os
    from collections import Counter

    from ledger_recon.operators.stamping import RunContext
    from ledger_recon.sinks.csv_export import read_csv
    from ledger_recon.sources.feeds import read_feeds

    folder = os.path.join(data_root, "sf0.001")
    layout = run_jobs.StoreLayout(tempfile.mkdtemp())
    run_jobs.create_store(spark, layout)
    run = RunContext.pinned(dt.datetime(2026, 6, 15, 12, tzinfo=UTC))
    window = (dt.date(2026, 5, 1), dt.date(2026, 5, 31))
    summary = run_jobs.run_reconciliation(spark, read_feeds(spark, folder), layout, run, window)
    out = f"{layout.root}/export"
    listed = dict(run_jobs.export_run(spark, layout, run, out, run.run_date).collect())
    assert listed["report-totals"] == summary.count() == 4
    back = read_csv(spark, f"{out}/report-totals-20260615.csv")
    as_text = summary.select(*[F.col(c).cast("string") for c in summary.columns])
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, as_text.collect()))
    files = [f for f in os.listdir(f"{out}/report-totals-20260615.csv") if f.endswith(".csv")]
    assert len(files) == 1, "a report is written as one file"


def test_csv_export_keeps_spaces_at_the_edges(spark, tmp_path):
    rows = spark.createDataFrame([(" NFSI Frozen ", "a")], "category string, note string")
    path = csv_export.write_csv(rows, str(tmp_path), "edges", dt.date(2026, 6, 15))
    assert csv_export.read_csv(spark, path).collect() == rows.collect()


def _stored_codecs(folder):
    import pyarrow.parquet as pq

    files = [pq.ParquetFile(f).metadata for f in folder.rglob("part-*.parquet")]
    return {f.row_group(g).column(0).compression for f in files for g in range(f.num_row_groups)}


def test_ledger_lines_are_made_once_and_stored_small(spark, tmp_path, monkeypatch):
    from ledger_recon.operators.stamping import RunContext
    from tests.helpers import feeds
    from tests.test_ledger import DEPOTS, DISPATCH, FRESH, PRICES

    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        made.add(1)
        return value

    finish = run_jobs.finish_ledger
    monkeypatch.setattr(run_jobs, "finish_ledger", lambda staged: finish(staged).withColumn("lot_number", counted("lot_number")))
    layout = run_jobs.StoreLayout(str(tmp_path))
    run_jobs.create_store(spark, layout)
    run = RunContext.pinned(dt.datetime(2026, 6, 15, tzinfo=UTC))
    given = feeds(spark, [DISPATCH] * 30, [FRESH] * 20, depots=DEPOTS, prices=PRICES)
    run_jobs.run_reconciliation(spark, given, layout, run, (run.run_date, run.run_date), steps=("ledger",))
    assert tables.read_stored(spark, layout.ledger).count() == 50
    assert made.value == 50
    assert _stored_codecs(tmp_path / "ledger") == {"ZSTD"}


def test_rows_are_read_once_to_store_them(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    batch = _rows(spark, 40, "a", dt.datetime(2026, 6, 2, tzinfo=UTC))
    undated = batch.limit(2).withColumn("record_date", F.lit(None).cast("date"))
    batch = batch.union(batch).union(undated).localCheckpoint()
    table = _table(str(tmp_path))
    tables.create_table(spark, table, _layout_only(table))
    tables.write_run(spark, table, batch.withColumn("fingerprint", counted("fingerprint")))
    assert read.value == 82
    dealt = tables.in_ranges(batch.withColumn("fingerprint", counted("fingerprint")), table)
    assert dealt.select(*batch.columns).exceptAll(batch).count() == 0
    assert read.value == 164
    stored = tables.read_stored(spark, table, batch.columns)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, batch.collect()))
    for file in tmp_path.rglob("part-*.parquet"):
        keys = [r.fingerprint for r in spark.read.parquet(str(file)).collect()]
        assert keys == sorted(keys)
