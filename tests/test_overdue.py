"""Alerts for overdue goods: what each refresh reports, late rows, restarts and snapshots of the kept state."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from ledger_recon.streaming import kept_state, overdue
from ledger_recon.streaming.ingest import STREAMED_FEEDS
from tests.helpers import feeds

TODAY = dt.date(2026, 6, 15)
DEPOTS = [("709", "Depot A", "NFSI Fresh")]
PRICES = [("2024-01-01", "60330045", "1", "2.50")]


def dispatch(moveorder: str, day: str = "01/05/2026"):
    return (day, "60330045", f"{moveorder}/001", "T1", "709", "-4", "-10", "d")


def sale(moveorder: str, order: str):
    return (moveorder, "60330045", "709", order, "s")


def receipt(order: str, day: str):
    return (day, "330045", "100709", order, "4", "10", "r")


def test_alerts_are_raised_cleared_and_taken_back(spark):
    root = tempfile.mkdtemp()
    landing = {n: f"{root}/landing/{n}" for n in STREAMED_FEEDS}
    state = kept_state.VarianceState(f"{root}/state", batches_per_snapshot=1)
    # Made-up deliveries, one after another; the streams restart for each.
    deliveries = [
        feeds(spark, [dispatch("MM1"), dispatch("MM2"), dispatch("MM3"), dispatch("MM4", "10/06/2026"), dispatch("MM5", "soon")],
              [], [], [], [sale("MM1", "A"), sale("MM2", "B"), sale("MM4", "D"), sale("MM5", "E")], DEPOTS, PRICES),
        feeds(spark, [], [receipt("A", "20/05/2026")], [], [], [sale("MM3", "C")], DEPOTS, PRICES),
        feeds(spark, [], [receipt("B", "03/05/2026")], [], [], [], DEPOTS, PRICES),
    ]
    expected = [{("A", "raised"), ("B", "raised")}, {("A", "cleared"), ("C", "raised")}, {("B", "taken_back")}]
    for refresh, (delivered, events) in enumerate(zip(deliveries, expected)):
        for n in STREAMED_FEEDS:
            getattr(delivered, n).write.mode("append").parquet(landing[n])
        schemas = {n: getattr(delivered, n).schema for n in STREAMED_FEEDS}
        for q in overdue.start_overdue_streams(spark, landing, schemas, delivered.depots, delivered.price_list, state):
            q.awaitTermination()
        for _ in range(2):  # a repeated refresh reports the same
            reported = overdue.report_alerts(spark, state, TODAY, refresh)
            assert {(r["order_id"], r["event"]) for r in reported.collect()} == events
    alerts = {r["order_id"]: (r["status"], r["depot_id"], r["due_date"], r["value"])
              for r in overdue.overdue_alerts(spark, state, TODAY).collect()}
    due = dt.date(2026, 5, 15)
    assert alerts == {"A": ("cleared", "709", due, -10.0), "C": ("open", "709", due, -10.0)}


def test_snapshots_replace_earlier_batches(spark):
    state = kept_state.VarianceState(tempfile.mkdtemp(), batches_per_snapshot=3)
    keep = kept_state.keep_updates(state, "counts", ["k"])
    for batch_id in range(8):
        keep(spark.createDataFrame([("every", batch_id), (f"only {batch_id}", batch_id)], "k string, n long"), batch_id)
    schema = "k string, n long, batch_id long"

    def kept(**before):
        return Counter(map(tuple, kept_state.read_kept(spark, state, "counts", schema, ["k"], **before).collect()))

    assert kept() == Counter([("every", 7), *((f"only {i}", i) for i in range(8))])
    assert kept(before=5) == Counter([("every", 4), *((f"only {i}", i) for i in range(5))])
    rows = kept_state._kept_rows(spark, state, "counts", schema, None)
    assert {r["batch_id"] for r in rows.where("k = 'every'").collect()} == {5, 6, 7}, "one snapshot and the batches after it"


def test_latest_rows_take_one_shuffle(spark):
    rows = spark.createDataFrame([("a", 1, 0), ("a", 2, 3), ("b", 3, 1), (None, 4, 1)], "k string, n long, batch_id long")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = kept_state.latest_per_key(rows, ["k"])
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert Counter(map(tuple, latest.collect())) == Counter([("a", 2, 3), ("b", 3, 1)])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
