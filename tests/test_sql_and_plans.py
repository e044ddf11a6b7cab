"""SQL table functions agree with the DataFrame reports; plans stay on the JVM and broadcast small look-ups."""

from __future__ import annotations

import datetime as dt
import io
import os
from contextlib import redirect_stdout

from ledger_recon.operators import reports, versions
from ledger_recon.plans import report_jobs, sql_functions
from ledger_recon.plans.settings import STANDING
from ledger_recon.sources.feeds import read_feeds, read_table
from ledger_recon.operators.ledger import reconciliation_ledger


def _rows(df):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


def test_sql_functions_agree_with_dataframe_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sql_functions.register_sql_functions(
        spark, read_table(spark, folder, "ledger_store"), read_table(spark, folder, "ledger_archive"),
        read_table(spark, folder, "price_store"), read_table(spark, folder, "price_archive"), STANDING.clock)
    args = {"s": STANDING.report_start, "e": STANDING.report_end}
    pairs = [
        ("SELECT * FROM report_category_summary(:s, :e)", report_jobs.report_category_summary),
        ("SELECT * FROM report_moveorder_variance(:s, :e, 'NFSI Fresh')", report_jobs.report_moveorder_variance),
        ("SELECT * FROM report_depot_date_variance(:s, :e, 'NFSI Frozen')", report_jobs.report_depot_date_variance),
        ("SELECT * FROM report_depot_tiers(:s, :e)", report_jobs.report_depot_tiers),
        ("SELECT * FROM report_depot_daily(:s, :e)", report_jobs.report_depot_daily),
    ]
    trend = spark.sql("SELECT * FROM depot_variance_trend(:s, :e)",
                      args={"s": STANDING.history_start, "e": STANDING.history_end})
    assert _rows(trend) == _rows(report_jobs.depot_variance_trend(spark, folder))
    for sql, job in pairs:
        assert _rows(spark.sql(sql, args=args)) == _rows(job(spark, folder)), sql
    prices = [r for day in STANDING.price_dates
              for r in _rows(spark.sql("SELECT * FROM prices_for_date(:day)", args={"day": day}))]
    assert prices and sorted(prices, key=repr) == sorted(_rows(report_jobs.prices_for_date(spark, folder)), key=repr)
    current = spark.sql("SELECT * FROM current_ledger()")
    assert _rows(current) == _rows(report_jobs.current_ledger(spark, folder))


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_ledger_plan_has_no_python_and_broadcasts_depots(spark, small_dir):
    plan = _plan(reconciliation_ledger(read_feeds(spark, small_dir)))
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters" in plan


def test_report_reads_prune_columns_and_push_dates(spark, small_dir):
    plan = _plan(report_jobs.report_depot_daily(spark, small_dir))
    assert "record_date" in plan and "PushedFilters: [IsNotNull(record_date)" in plan
    scan_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan_schema and all("lot_number" not in line for line in scan_schema)


def test_reports_are_sorted(spark, small_dir):
    mo = report_jobs.report_moveorder_variance(spark, small_dir).collect()
    assert [r["moveorder_short"] for r in mo] == sorted(r["moveorder_short"] for r in mo)
    tiers = report_jobs.report_depot_tiers(spark, small_dir).collect()
    assert [(r["tier_id"], r["abs_variance"]) for r in tiers] == sorted(
        (r["tier_id"], r["abs_variance"]) for r in tiers)


def test_six_reports_share_one_aggregation(spark, small_dir):
    from ledger_recon.operators.variance import SIX_REPORTS, variance_reports

    ledger = reconciliation_ledger(read_feeds(spark, small_dir))
    plan = _plan(variance_reports(ledger, SIX_REPORTS))
    tree = plan.split("\n\n")[0]
    assert tree.count("Generate") == 1
    assert tree.count("HashAggregate") == 2, "one partial and one final aggregate for all six"
