"""Jobs that report: variance reports and the summary from the feeds, and the
analyst reports and version views over the stored ledger and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.operators import reports, summary, variance, versions
from ledger_recon.operators.filters import resolve_window
from ledger_recon.operators.ledger import reconciliation_ledger
from ledger_recon.plans.settings import STANDING, ReportSettings
from ledger_recon.sources.feeds import FRESH, FROZEN, read_feeds, read_table


def built_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation_ledger(read_feeds(spark, tables_dir))


def report_window(settings: ReportSettings):
    return resolve_window(settings.window_start, settings.window_end, settings.today)


def aggregate_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh totals by depot and SKU."""
    return variance.aggregate_variance(built_ledger(spark, tables_dir), FRESH, ["depot_id", "sku"])


def goods_in_transit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh groups by depot and move order, classified for goods in transit."""
    return variance.goods_in_transit(built_ledger(spark, tables_dir), FRESH,
                                     ["depot_category", "depot_id", "moveorder_short"],
                                     "fresh-depot-moveorder")


def _report(spark: SparkSession, tables_dir: str, report: variance.VarianceReport,
            settings: ReportSettings) -> DataFrame:
    return variance.variance_report(built_ledger(spark, tables_dir), report,
                                    report_window(settings))


def variance_frozen_depot_sku(spark: SparkSession, tables_dir: str,
                              settings: ReportSettings = STANDING) -> DataFrame:
    """Frozen variance by depot and SKU inside the reporting window."""
    return _report(spark, tables_dir, variance.FROZEN_DEPOT_SKU, settings)


def variance_fresh_sku(spark: SparkSession, tables_dir: str,
                       settings: ReportSettings = STANDING) -> DataFrame:
    """Fresh variance by SKU."""
    return _report(spark, tables_dir, variance.FRESH_SKU, settings)


def variance_frozen_sku(spark: SparkSession, tables_dir: str,
                        settings: ReportSettings = STANDING) -> DataFrame:
    """Frozen variance by SKU."""
    return _report(spark, tables_dir, variance.FROZEN_SKU, settings)


def variance_fresh_moveorder(spark: SparkSession, tables_dir: str,
                             settings: ReportSettings = STANDING) -> DataFrame:
    """Fresh variance by move order."""
    return _report(spark, tables_dir, variance.FRESH_MOVEORDER, settings)


def variance_non_nfsi_moveorder(spark: SparkSession, tables_dir: str,
                                settings: ReportSettings = STANDING) -> DataFrame:
    """Non-NFSI invoice variance by move order."""
    return _report(spark, tables_dir, variance.NON_NFSI_MOVEORDER, settings)


def variance_frozen_depot_date(spark: SparkSession, tables_dir: str,
                               settings: ReportSettings = STANDING) -> DataFrame:
    """Frozen variance by depot and day."""
    return _report(spark, tables_dir, variance.FROZEN_DEPOT_DATE, settings)


def variance_reports(spark: SparkSession, tables_dir: str,
                     settings: ReportSettings = STANDING) -> DataFrame:
    """All six variance reports in one table, computed in one aggregation."""
    return variance.variance_reports(built_ledger(spark, tables_dir), variance.SIX_REPORTS,
                                     report_window(settings))


def category_totals(spark: SparkSession, tables_dir: str,
                    settings: ReportSettings = STANDING) -> DataFrame:
    """Category totals of the Fresh move-order report."""
    return summary.category_totals(variance_fresh_moveorder(spark, tables_dir, settings))


def summary_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows (with ratios) of the three summary reports' category totals."""
    led = built_ledger(spark, tables_dir)
    groups = summary.summary_units(led)
    return summary.summary_rows_by_category(groups)


def grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grand-total row of the summary."""
    return summary_report(spark, tables_dir).where(F.col("category") == summary.SUMMARY)


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period summary: three category rows and the grand total."""
    return summary.summary_report(built_ledger(spark, tables_dir))


# Stored ledger and prices -------------------------------------------------

def current_ledger(spark: SparkSession, tables_dir: str,
                   settings: ReportSettings = STANDING) -> DataFrame:
    """Latest version of each stored ledger line."""
    return versions.current_ledger(read_table(spark, tables_dir, "ledger_store"), settings.clock)


def _ledger_range(spark: SparkSession, tables_dir: str, settings: ReportSettings,
                  start, end) -> DataFrame:
    current = versions.current_ledger(read_table(spark, tables_dir, "ledger_store"),
                                      settings.clock)
    history = read_table(spark, tables_dir, "ledger_archive")
    return versions.ledger_for_dates(current, history, start, end)


def ledger_for_dates(spark: SparkSession, tables_dir: str,
                     settings: ReportSettings = STANDING) -> DataFrame:
    """Current plus historic ledger rows in the history range."""
    return _ledger_range(spark, tables_dir, settings, settings.history_start, settings.history_end)


def current_prices(spark: SparkSession, tables_dir: str,
                   settings: ReportSettings = STANDING) -> DataFrame:
    """Latest stored price rows per pricing date, SKU and run."""
    return versions.current_prices(read_table(spark, tables_dir, "price_store"), settings.clock)


def current_prices_across_runs(spark: SparkSession, tables_dir: str,
                               settings: ReportSettings = STANDING) -> DataFrame:
    """Latest stored price rows per pricing date and SKU, later runs replacing earlier ones."""
    return versions.current_prices(read_table(spark, tables_dir, "price_store"), settings.clock,
                                   across_runs=True)


def prices_for_date(spark: SparkSession, tables_dir: str,
                    settings: ReportSettings = STANDING) -> DataFrame:
    """Price rows of the configured pricing dates, from current prices and price history."""
    return versions.prices_for_date(current_prices(spark, tables_dir, settings),
                                    read_table(spark, tables_dir, "price_archive"), *settings.price_dates)


def nested_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per SKU with its whole stored price history."""
    return versions.nested_price_history(read_table(spark, tables_dir, "price_store"))


def price_change_log(spark: SparkSession, tables_dir: str,
                     settings: ReportSettings = STANDING) -> DataFrame:
    """Intervals of unchanged case price per SKU."""
    return versions.price_change_log(current_prices_across_runs(spark, tables_dir, settings))


def ledger_run_diff(spark: SparkSession, tables_dir: str,
                    settings: ReportSettings = STANDING) -> DataFrame:
    """Line-by-line comparison of two stored runs."""
    return versions.ledger_run_diff(read_table(spark, tables_dir, "ledger_store"),
                                    settings.diff_earlier, settings.diff_later)


# Analyst reports ------------------------------------------------------------

def _analyst_range(spark: SparkSession, tables_dir: str, settings: ReportSettings) -> DataFrame:
    return _ledger_range(spark, tables_dir, settings, settings.report_start, settings.report_end)


def report_moveorder_variance(spark: SparkSession, tables_dir: str,
                              settings: ReportSettings = STANDING) -> DataFrame:
    """Fresh variance by move order over the analyst range, strict transit rule."""
    return reports.report_moveorder_variance(_analyst_range(spark, tables_dir, settings), FRESH)


def report_sku_variance(spark: SparkSession, tables_dir: str,
                        settings: ReportSettings = STANDING) -> DataFrame:
    """Frozen variance by SKU over the analyst range."""
    return reports.report_sku_variance(_analyst_range(spark, tables_dir, settings), FROZEN)


def report_depot_date_variance(spark: SparkSession, tables_dir: str,
                               settings: ReportSettings = STANDING) -> DataFrame:
    """Frozen variance by depot and day over the analyst range."""
    return reports.report_depot_date_variance(_analyst_range(spark, tables_dir, settings), FROZEN)


def report_category_summary(spark: SparkSession, tables_dir: str,
                            settings: ReportSettings = STANDING) -> DataFrame:
    """Category totals with percentages of sales and a Total row."""
    return reports.report_category_summary(_analyst_range(spark, tables_dir, settings))


def report_depot_daily(spark: SparkSession, tables_dir: str,
                       settings: ReportSettings = STANDING) -> DataFrame:
    """Variance by day and depot name."""
    return reports.report_depot_daily(_analyst_range(spark, tables_dir, settings))


def report_depot_tiers(spark: SparkSession, tables_dir: str,
                       settings: ReportSettings = STANDING) -> DataFrame:
    """Net depot variance banded into severity tiers."""
    return reports.report_depot_tiers(_analyst_range(spark, tables_dir, settings))


def top_moveorder_variance(spark: SparkSession, tables_dir: str,
                           settings: ReportSettings = STANDING) -> DataFrame:
    """The move orders with the largest absolute variance."""
    mo = reports.report_moveorder_variance(_analyst_range(spark, tables_dir, settings), FRESH)
    return reports.top_moveorder_variance(mo, settings.top_k)


def top_moveorder_in_transit(spark: SparkSession, tables_dir: str,
                             settings: ReportSettings = STANDING) -> DataFrame:
    """The move orders with the largest absolute transit value."""
    mo = reports.report_moveorder_variance(_analyst_range(spark, tables_dir, settings), FRESH)
    return reports.top_moveorder_in_transit(mo, settings.top_k)



def depot_variance_trend(spark: SparkSession, tables_dir: str,
                         settings: ReportSettings = STANDING) -> DataFrame:
    """Week-on-week net variance per depot over current plus historic ledger rows."""
    return reports.depot_variance_trend(
        _ledger_range(spark, tables_dir, settings, settings.history_start, settings.history_end))
