"""Streaming ingest: each landed file once across restarts, and the same ledger as a batch run."""

from __future__ import annotations

import tempfile
from collections import Counter

from ledger_recon.operators.ledger import build_ledger
from ledger_recon.streaming import ingest
from tests.helpers import feeds
from tests.test_ledger import DEPOTS, DISPATCH, FRESH, FROZEN, INVOICE, PRICES

# Made-up second delivery: a dispatch whose sales row arrives only in the later file.
LATE_DISPATCH = ("03/01/2023", "60555555", "MM099999/001", "T1", "709", "-5", "-50", "d2")
LATE_SALES = ("MM099999", "60555555", "709", "7777", "s2")
EARLY_SALES = [("MM012345", "60330045", "709", "8811223", "s1"),
               ("MM045678/002", "60441156", "988", "88223344", "s1")]


def _land(spark, folders, f, names):
    for name in names:
        df = getattr(f, name)
        df.repartition("source_file").write.mode("append").partitionBy("source_file") \
            .parquet(folders.landing_of(name))


def _run(spark, folders, schemas):
    for q in ingest.start_feed_streams(spark, folders, schemas):
        q.awaitTermination()


def test_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp()
    folders = ingest.StreamFolders(f"{root}/landing", f"{root}/bronze", f"{root}/ckpt")
    first = feeds(spark, [DISPATCH, LATE_DISPATCH], [FRESH], [FROZEN], [INVOICE], EARLY_SALES,
                  DEPOTS, PRICES)
    second = feeds(spark, [DISPATCH], [FRESH], [], [], [LATE_SALES], DEPOTS, PRICES)
    schemas = {n: getattr(first, n).schema for n in ingest.STREAMED_FEEDS}
    _land(spark, folders, first, ingest.STREAMED_FEEDS)
    _run(spark, folders, schemas)
    before = ingest.streamed_ledger(spark, folders, schemas, first.depots, first.price_list)
    late = [r for r in before.collect() if r["moveorder_short"] == "MM099999"]
    assert late and late[0]["order_id"] is None
    _land(spark, folders, second, ("dispatches", "receipts_fresh", "sales_orders"))
    _run(spark, folders, schemas)
    _run(spark, folders, schemas)
    streamed = ingest.streamed_ledger(spark, folders, schemas, first.depots, first.price_list)
    union = type(first)(**{
        n: (getattr(first, n).unionByName(getattr(second, n)) if n in ingest.STREAMED_FEEDS
            else getattr(first, n)) for n in first.__dataclass_fields__})
    batch = build_ledger(union).ledger
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))
    late = [r for r in streamed.collect() if r["moveorder_short"] == "MM099999"]
    assert late[0]["order_id"] == "7777", "a sales row arriving later is used"


def test_ingested_rows_are_stored_small(spark, tmp_path):
    import pyarrow.parquet as pq

    folders = ingest.StreamFolders(f"{tmp_path}/landing", f"{tmp_path}/bronze", f"{tmp_path}/ckpt")
    delivered = feeds(spark, [DISPATCH])
    _land(spark, folders, delivered, ["dispatches"])
    for q in ingest.start_feed_streams(spark, folders, {"dispatches": delivered.dispatches.schema}, ["dispatches"]):
        q.awaitTermination()
    files = list((tmp_path / "bronze").rglob("part-*.parquet"))
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_moveorder_variance_follows_late_sales_rows(spark):
    from ledger_recon.operators.variance import FRESH_MOVEORDER, variance_report
    from ledger_recon.streaming import moveorder_variance as mv

    root = tempfile.mkdtemp()
    names = ("dispatches", "receipts_fresh", "sales_orders")
    landing = {n: f"{root}/landing/{n}" for n in names}
    # Made-up rows: the receipt's sales row arrives only in the second delivery.
    dispatch = ("12/02/2024", "60330045", "MM777/001", "T1", "709", "-10", "-50", "d1")
    receipt = ("13/02/2024", "330045", "100709", "4242", "10", "50.00", "r1")
    sales = ("MM777", "60330045", "709", "4242", "s2")
    first = feeds(spark, [dispatch], [receipt], [], [], [], DEPOTS, PRICES)
    second = feeds(spark, [], [], [], [], [sales], DEPOTS, PRICES)
    schemas = {n: getattr(first, n).schema for n in names}
    state = mv.VarianceState(f"{root}/state")

    def deliver_and_run(f):
        for n in names:
            getattr(f, n).write.mode("append").parquet(landing[n])
        for q in mv.start_moveorder_variance_streams(spark, landing, schemas, first.depots,
                                                     first.price_list, state):
            q.awaitTermination()

    deliver_and_run(first)
    before = {r["moveorder_short"]: r["is_git"] for r in
              mv.current_moveorder_variance(spark, state).collect()}
    assert before == {"MM777": True, "MISSING_MO": True}
    deliver_and_run(second)
    deliver_and_run(second.__class__(**{n: getattr(second, n).limit(0) for n in
                                        second.__dataclass_fields__}))
    after = mv.current_moveorder_variance(spark, state)
    union = type(first)(**{n: getattr(first, n).unionByName(getattr(second, n))
                           if n in names else getattr(first, n)
                           for n in first.__dataclass_fields__})
    expected = variance_report(build_ledger(union).ledger, FRESH_MOVEORDER)
    assert Counter(map(tuple, after.collect())) == Counter(map(tuple, expected.collect()))
    assert [r["is_git"] for r in after.collect()] == [False], "the late sales row settles the order"
