"""SQL table functions for analysts.

``register_sql_functions`` creates temporary SQL table functions over the
stored ledger, its history and the stored prices, so the current-version
views and the reports can be called, and composed, from SQL with typed
arguments::

    SELECT * FROM report_category_summary(DATE'2026-05-01', DATE'2026-06-14')

The functions are plain SQL over temporary views, so Catalyst plans them
like any query: filters on their arguments reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledger_recon.functions.tiers import TIER_BANDS, TOP_TIER
from ledger_recon.operators.versions import CURRENT_LEDGER_COLUMNS, CURRENT_PRICE_COLUMNS
from ledger_recon.plans.settings import STANDING, ReportSettings
from ledger_recon.sources.feeds import read_table


def _clock_sql(clock: dt.datetime | None) -> str:
    if clock is None:
        return "current_timestamp()"
    return f"TIMESTAMP'{clock.astimezone(dt.timezone.utc):%Y-%m-%d %H:%M:%S}'"


def _tier_case(expr: str, labels: bool) -> str:
    parts = []
    for tid, label, bound in TIER_BANDS:
        cond = f"{expr} = 0" if bound == 0 else f"{expr} <= {bound}"
        parts.append(f"WHEN {cond} THEN {repr(label) if labels else tid}")
    other = repr(TOP_TIER[1]) if labels else TOP_TIER[0]
    return "CASE " + " ".join(parts) + f" ELSE {other} END"


def _strict_report(name: str, keys: list[str], order: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_date DATE, end_date DATE, category STRING)
RETURNS TABLE RETURN
WITH sums AS (
  SELECT {k},
         sum(pkrd_quantity) AS sum_pkrd_qty,
         CAST(sum(CAST(pkrd_value_tp AS DECIMAL(28, 5))) AS DOUBLE) AS sum_pkrd_value,
         sum(nfsi_quantity) AS sum_nfsi_qty,
         CAST(sum(CAST(nfsi_value AS DECIMAL(28, 5))) AS DOUBLE) AS sum_nfsi_value,
         sum(quantity_variance) AS sum_qty_variance,
         CAST(sum(CAST(value_variance_tp AS DECIMAL(28, 5))) AS DOUBLE) AS sum_val_variance
  FROM ledger_for_dates(start_date, end_date)
  WHERE depot_category = category
  GROUP BY {k}),
flagged AS (
  SELECT *, ((sum_pkrd_qty = 0 AND sum_pkrd_value = 0 AND sum_nfsi_qty != 0 AND sum_nfsi_value != 0)
          OR (sum_pkrd_qty != 0 AND sum_pkrd_value != 0 AND sum_nfsi_qty = 0 AND sum_nfsi_value = 0))
         AS in_transit
  FROM sums)
SELECT {k}, sum_pkrd_qty, sum_pkrd_value, sum_nfsi_qty, sum_nfsi_value, sum_qty_variance,
       sum_val_variance,
       IF(in_transit, sum_pkrd_qty + sum_nfsi_qty, 0) AS sum_git_qty,
       IF(in_transit, sum_pkrd_value + sum_nfsi_value, 0D) AS sum_git_value
FROM flagged
ORDER BY {", ".join(order)}
"""


def function_statements(clock: dt.datetime | None = None) -> list[str]:
    """The ``CREATE TEMPORARY FUNCTION`` statements, in dependency order."""
    now = _clock_sql(clock)
    ledger_cols = ", ".join(CURRENT_LEDGER_COLUMNS)
    price_cols = ", ".join(CURRENT_PRICE_COLUMNS)
    return [
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION current_ledger()
RETURNS TABLE RETURN
SELECT {ledger_cols} FROM ledger_store s
LEFT SEMI JOIN (
  SELECT record_date, fingerprint, max(created_ts) AS latest_ts
  FROM ledger_store
  WHERE record_status = 'ACTIVE'
    AND record_date > add_months(to_date({now}), -12)
    AND valid_from >= date_trunc('MONTH', {now})
  GROUP BY record_date, fingerprint) l
ON s.record_date = l.record_date AND s.fingerprint = l.fingerprint
   AND s.created_ts = l.latest_ts
""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION ledger_for_dates(start_date DATE, end_date DATE)
RETURNS TABLE RETURN
SELECT {ledger_cols} FROM current_ledger() WHERE record_date BETWEEN start_date AND end_date
UNION ALL
SELECT {ledger_cols} FROM ledger_archive WHERE record_date BETWEEN start_date AND end_date
""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION current_prices()
RETURNS TABLE RETURN
SELECT {price_cols} FROM price_store s
LEFT SEMI JOIN (
  SELECT pricing_date, sku, correlation_id, max(created_ts) AS latest_ts
  FROM price_store
  WHERE record_status = 'ACTIVE' AND pricing_date > add_months(to_date({now}), -12)
  GROUP BY pricing_date, sku, correlation_id) l
ON s.pricing_date = l.pricing_date AND s.sku = l.sku AND s.correlation_id = l.correlation_id
   AND s.created_ts = l.latest_ts
""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION prices_for_date(price_date DATE)
RETURNS TABLE RETURN
SELECT {price_cols} FROM current_prices() WHERE pricing_date = price_date
UNION ALL
SELECT {price_cols} FROM price_archive WHERE pricing_date = price_date
""",
        _strict_report("report_moveorder_variance", ["depot_category", "moveorder_short"],
                       ["moveorder_short"]),
        _strict_report("report_sku_variance", ["depot_category", "sku"], ["sku"]),
        _strict_report("report_depot_date_variance",
                       ["depot_category", "depot_id", "depot_name", "record_date"],
                       ["depot_name", "record_date"]),
        """
CREATE OR REPLACE TEMPORARY FUNCTION report_category_summary(start_date DATE, end_date DATE)
RETURNS TABLE RETURN
WITH parts AS (
  SELECT depot_category, sum_pkrd_qty, sum_pkrd_value, sum_nfsi_qty, sum_nfsi_value,
         sum_qty_variance, sum_val_variance, sum_git_qty, sum_git_value
  FROM report_moveorder_variance(start_date, end_date, 'NFSI Fresh')
  UNION ALL
  SELECT depot_category, sum_pkrd_qty, sum_pkrd_value, sum_nfsi_qty, sum_nfsi_value,
         sum_qty_variance, sum_val_variance, sum_git_qty, sum_git_value
  FROM report_moveorder_variance(start_date, end_date, 'Non-NFSI')
  UNION ALL
  SELECT depot_category, sum_pkrd_qty, sum_pkrd_value, sum_nfsi_qty, sum_nfsi_value,
         sum_qty_variance, sum_val_variance, sum_git_qty, sum_git_value
  FROM report_depot_date_variance(start_date, end_date, 'NFSI Frozen')),
totals AS (
  SELECT IF(grouping(depot_category) = 1, 'Total', depot_category) AS depot_category,
         sum(sum_pkrd_qty) AS total_pkrd_qty,
         CAST(sum(CAST(sum_pkrd_value AS DECIMAL(28, 5))) AS DOUBLE) AS total_pkrd_value,
         sum(sum_nfsi_qty) AS total_nfsi_qty,
         CAST(sum(CAST(sum_nfsi_value AS DECIMAL(28, 5))) AS DOUBLE) AS total_nfsi_value,
         sum(sum_qty_variance) AS total_qty_variance,
         CAST(sum(CAST(sum_val_variance AS DECIMAL(28, 5))) AS DOUBLE) AS total_value_variance,
         sum(sum_git_qty) AS total_git_qty,
         CAST(sum(CAST(sum_git_value AS DECIMAL(28, 5))) AS DOUBLE) AS total_git_value,
         CAST(sum(CAST(sum_val_variance AS DECIMAL(28, 5)) - CAST(sum_git_value AS DECIMAL(28, 5)))
              AS DOUBLE) AS ptd_ex_git
  FROM parts
  GROUP BY ROLLUP(depot_category))
SELECT depot_category, total_pkrd_qty, total_pkrd_value, total_nfsi_qty, total_nfsi_value,
       total_qty_variance, total_value_variance, total_git_qty, total_git_value,
       round(try_divide(total_value_variance, total_pkrd_value) * 100, 6) AS pct_sales,
       ptd_ex_git,
       round(try_divide(ptd_ex_git, total_pkrd_value) * 100, 6) AS pct_sales_ex_git
FROM totals
ORDER BY depot_category
""",
        """
CREATE OR REPLACE TEMPORARY FUNCTION report_depot_daily(start_date DATE, end_date DATE)
RETURNS TABLE RETURN
SELECT record_date, depot_name, sum(quantity_variance) AS qty_var,
       CAST(sum(CAST(value_variance_tp AS DECIMAL(28, 5))) AS DOUBLE) AS val_var
FROM ledger_for_dates(start_date, end_date)
GROUP BY record_date, depot_name
ORDER BY record_date, depot_name
""",
        f"""
CREATE OR REPLACE TEMPORARY FUNCTION report_depot_tiers(start_date DATE, end_date DATE)
RETURNS TABLE RETURN
WITH net AS (
  SELECT depot_name, CAST(sum(CAST(val_var AS DECIMAL(28, 5))) AS DOUBLE) AS variance
  FROM report_depot_daily(start_date, end_date)
  GROUP BY depot_name)
SELECT depot_name, variance, {_tier_case("abs(variance)", True)} AS tier,
       {_tier_case("abs(variance)", False)} AS tier_id, abs(variance) AS abs_variance
FROM net
ORDER BY tier_id, abs_variance
""",
        """
CREATE OR REPLACE TEMPORARY FUNCTION depot_variance_trend(start_date DATE, end_date DATE)
RETURNS TABLE RETURN
WITH weekly AS (
  SELECT depot_id, CAST(date_trunc('WEEK', record_date) AS DATE) AS week,
         sum(CAST(value_variance_tp AS DECIMAL(28, 5))) AS v,
         sum(quantity_variance) AS quantity_variance
  FROM ledger_for_dates(start_date, end_date)
  GROUP BY depot_id, CAST(date_trunc('WEEK', record_date) AS DATE))
SELECT w.depot_id, w.week, CAST(w.v AS DOUBLE) AS value_variance,
       CAST(coalesce(p.v, 0) AS DOUBLE) AS previous_value_variance,
       CAST(w.v - coalesce(p.v, 0) AS DOUBLE) AS change, w.quantity_variance
FROM weekly w LEFT JOIN weekly p ON p.depot_id = w.depot_id AND date_add(p.week, 7) = w.week
""",
    ]


def register_sql_functions(spark: SparkSession, ledger_store: DataFrame,
                           ledger_archive: DataFrame, price_store: DataFrame,
                           price_archive: DataFrame, clock: dt.datetime | None = None) -> None:
    """Register the stored tables as temporary views and create the table functions.

    ``clock`` pins "now" for the current-version views; by default they use
    the current time, as a scheduled report would.
    """
    ledger_store.createOrReplaceTempView("ledger_store")
    ledger_archive.createOrReplaceTempView("ledger_archive")
    price_store.createOrReplaceTempView("price_store")
    price_archive.createOrReplaceTempView("price_archive")
    for statement in function_statements(clock):
        spark.sql(statement)


def sql_table_functions(spark: SparkSession, tables_dir: str,
                        settings: ReportSettings = STANDING) -> DataFrame:
    """Register the SQL functions over the stored tables and call the category summary."""
    register_sql_functions(spark, read_table(spark, tables_dir, "ledger_store"),
                           read_table(spark, tables_dir, "ledger_archive"),
                           read_table(spark, tables_dir, "price_store"),
                           read_table(spark, tables_dir, "price_archive"), settings.clock)
    return spark.sql("SELECT * FROM report_category_summary(:start_date, :end_date)",
                     args={"start_date": settings.report_start, "end_date": settings.report_end})
