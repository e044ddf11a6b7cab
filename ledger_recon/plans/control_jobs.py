"""Jobs that check, explain and correct the ledger: controls, suggestions, revaluation and restatement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledger_recon.operators import (
    controls,
    pricing,
    quality,
    restatement,
    revaluation,
    settlement,
    suggestions,
    versions,
    withdrawal,
)
from ledger_recon.plans import report_jobs, run_jobs
from ledger_recon.plans.settings import STANDING, ReportSettings
from ledger_recon.sources.feeds import read_feeds, read_table


def ledger_asof_revaluation(spark: SparkSession, tables_dir: str, settings: ReportSettings = STANDING) -> DataFrame:
    """Current and historic dispatch lines at the transfer price in force on their own date."""
    prices = read_table(spark, tables_dir, "price_store").unionByName(read_table(spark, tables_dir, "price_archive"))
    return revaluation.asof_revaluation(report_jobs.ledger_for_dates(spark, tables_dir, settings), prices, settings.history_end)


def receipt_match_suggestions(spark: SparkSession, tables_dir: str, settings: ReportSettings = STANDING) -> DataFrame:
    """The likeliest open dispatch for every receipt without a move order."""
    return suggestions.receipt_match_suggestions(run_jobs.reconciliation_ledger(spark, tables_dir, settings))


def variance_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's variance as known after every stored run."""
    return restatement.variance_restatement(read_table(spark, tables_dir, "ledger_store"))


def ledger_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every feed row, per delivered file."""
    return controls.ledger_control_totals(read_feeds(spark, tables_dir))


def sales_dispatch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities of the sales system against the dispatch feed."""
    return controls.sales_dispatch_reconciliation(read_table(spark, tables_dir, "sales_orders"),
                                                  read_table(spark, tables_dir, "dispatches"))


def variance_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and price effect of every ordered product's variance."""
    return controls.variance_attribution(report_jobs.built_ledger(spark, tables_dir))


def fifo_settlement(spark: SparkSession, tables_dir: str, settings: ReportSettings = STANDING) -> DataFrame:
    """Dispatched cases settled by received ones, first in, first out."""
    return settlement.fifo_settlement(report_jobs.built_ledger(spark, tables_dir))


def month_end_transit(spark: SparkSession, tables_dir: str, settings: ReportSettings = STANDING,
                      first: dt.date = dt.date(2025, 1, 31), last: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Goods in transit at every closed month end."""
    return settlement.month_end_transit(run_jobs.reconciliation_ledger(spark, tables_dir, settings), first, last)


def price_change_impact(spark: SparkSession, tables_dir: str, settings: ReportSettings = STANDING,
                        new_date: dt.date = dt.date(2026, 5, 27)) -> DataFrame:
    """What the latest price run changes in the cost of the year of dispatches before it."""
    ledger = versions.ledger_for_dates(report_jobs.current_ledger(spark, tables_dir, settings), read_table(spark, tables_dir, "ledger_archive"),
                                       versions.one_year_before(new_date), new_date - dt.timedelta(days=1))
    return pricing.price_change_impact(report_jobs.current_prices_across_runs(spark, tables_dir, settings), ledger, new_date)


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every column of every delivered file."""
    names = ("dispatches", "receipts_fresh", "receipts_frozen", "invoices", "sales_orders")
    return quality.feed_profile({name: read_table(spark, tables_dir, name) for name in names})


def file_withdrawal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the ledger would lose without each delivered file."""
    return withdrawal.file_withdrawal_impact(read_feeds(spark, tables_dir))
