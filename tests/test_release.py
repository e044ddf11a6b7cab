"""Rows held back for an unknown depot are released once, with reruns after a stop doing no harm."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from ledger_recon.operators.ledger import LedgerOptions, reconciliation_ledger
from ledger_recon.operators.stamping import RunContext
from ledger_recon.plans import run_jobs
from ledger_recon.session import new_work_folder
from ledger_recon.sinks.tables import read_stored
from tests.helpers import DEPOT_COLS, feeds, with_position

NOON = dt.datetime(2026, 6, 15, 12, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_release_completes_the_ledger_once(spark, monkeypatch):
    before = feeds(
        spark,
        dispatches=[("01/05/2026", "60000001", "MM1/001", "L", d, "-2", "-3.50", "f") for d in ("236", "777", "777", "CSL9")],
        fresh=[("02/05/2026", "000001", "100777", "", "2", "3.50", "g")],
        invoices=[("02/05/2026", "X01", "60000001", "MM2", "", "1", "2.00", "h"), ("02/05/2026", "236", "60000001", "MM3", "", "1", "2.00", "h")],
        sales=[("MM1", "60000001", "777", "", "s")], depots=[("236", "Old", "NFSI Fresh")], prices=[("2026-04-29", "60000001", "1", "1.75")])
    layout = run_jobs.StoreLayout(new_work_folder(spark, "test-release"))
    run_jobs.create_store(spark, layout)
    day = NOON.date()
    run_jobs.run_reconciliation(spark, before, layout, RunContext.pinned(NOON), (day, day), steps=("ledger", "quarantine"),
                                options=LedgerOptions(hold_unknown_invoices=True))
    assert read_stored(spark, layout.quarantine).count() == 4

    listed = [("236", "Old", "NFSI Fresh"), ("777", "New", "NFSI Fresh"), ("X01", "Customer", "Non-NFSI")]
    completed = replace(before, depots=with_position(spark.createDataFrame(listed, DEPOT_COLS).coalesce(1)))
    second = RunContext.pinned(NOON + dt.timedelta(hours=1))

    # The first attempt stops after the ledger was written and before the release was logged.
    with monkeypatch.context() as stopping:
        write = run_jobs.write_run

        def stop_at_log(session, table, written):
            if table == layout.releases:
                raise RuntimeError("stopped")
            write(session, table, written)

        stopping.setattr(run_jobs, "write_run", stop_at_log)
        try:
            run_jobs.release_quarantine(spark, completed, layout, second)
        except RuntimeError:
            pass
    for _ in range(2):
        released = run_jobs.release_quarantine(spark, completed, layout, second)
    assert released.count() == 4
    whole = reconciliation_ledger(completed)
    assert rows_of(read_stored(spark, layout.ledger).select(*whole.columns)) == rows_of(whole)
    third = RunContext.pinned(NOON + dt.timedelta(hours=2))
    assert run_jobs.release_quarantine(spark, completed, layout, third).count() == 0
