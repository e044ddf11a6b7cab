"""Jobs that check data quality and derive operational insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_recon.operators import insights, models, quality, versions
from ledger_recon.operators.ledger import reconciliation_ledger
from ledger_recon.plans.settings import STANDING, ReportSettings
from ledger_recon.sources.feeds import (
    DISPATCHES,
    INVOICES,
    RECEIPTS_FRESH,
    RECEIPTS_FROZEN,
    read_feeds,
    read_table,
    read_with_position,
)

DATE_COLUMNS = ((DISPATCHES.table, DISPATCHES.date), (RECEIPTS_FRESH.table, RECEIPTS_FRESH.date),
                (RECEIPTS_FROZEN.table, RECEIPTS_FROZEN.date), (INVOICES.table, INVOICES.date))
RAW_FEEDS = ("dispatches", "receipts_fresh", "receipts_frozen", "invoices", "sales_orders")


def unknown_depot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows per feed and depot id whose depot is missing from the depot table."""
    return quality.unknown_depot_quarantine(read_feeds(spark, tables_dir))


def unpriced_dispatch_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatched items with no transfer price."""
    return quality.unpriced_dispatch_skus(read_table(spark, tables_dir, "dispatches"),
                                          read_table(spark, tables_dir, "price_list"))


def unmatched_receipt_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose order number finds no sales order, by feed and depot."""
    return quality.unmatched_receipt_orders(read_feeds(spark, tables_dir))


def cross_category_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts booked at a depot of another category."""
    return quality.cross_category_receipts(read_feeds(spark, tables_dir))


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once in each raw feed."""
    out = None
    for name in RAW_FEEDS:
        part = quality.duplicate_feed_rows(read_table(spark, tables_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def sentinel_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and delivered file, rows whose date fell to the sentinel."""
    out = None
    for name, col in DATE_COLUMNS:
        part = quality.sentinel_date_rows(read_table(spark, tables_dir, name), name, col)
        out = part if out is None else out.unionByName(part)
    return out


def depot_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depot ids listed twice or with an unknown category."""
    return quality.depot_category_conflicts(read_table(spark, tables_dir, "depots"))


def depot_month_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly scorecard per depot from the built ledger."""
    return insights.depot_month_scorecard(reconciliation_ledger(read_feeds(spark, tables_dir)))


def transit_aging(spark: SparkSession, tables_dir: str,
                  settings: ReportSettings = STANDING) -> DataFrame:
    """Fresh move orders in transit with nothing received, aged and bucketed."""
    return insights.transit_aging(reconciliation_ledger(read_feeds(spark, tables_dir)),
                                  settings.today)


def receipt_lag_by_depot(spark: SparkSession, tables_dir: str,
                         settings: ReportSettings = STANDING) -> DataFrame:
    """Dispatch-to-receipt lag per depot."""
    return insights.receipt_lag_by_depot(reconciliation_ledger(read_feeds(spark, tables_dir)),
                                         settings.transit_late_days)


def approx_moveorders_per_depot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct move orders per store and month."""
    return insights.approx_moveorders_per_depot(read_table(spark, tables_dir, "dispatches"))


def dispatch_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of absolute dispatch value per store."""
    return insights.dispatch_value_quantiles(read_table(spark, tables_dir, "dispatches"))


def audit_sample_by_depot(spark: SparkSession, tables_dir: str,
                          settings: ReportSettings = STANDING) -> DataFrame:
    """A seeded per-store sample of dispatch lines for audit."""
    d = read_with_position(spark, tables_dir, "dispatches")
    sample = insights.audit_sample_by_depot(d, settings.sample_size, settings.sample_seed,
                                            identity=["_file", "_row"])
    return sample.drop("_file", "_row")


def moveorder_order_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move orders grouped with the order numbers linked to them."""
    return insights.moveorder_order_groups(spark, read_table(spark, tables_dir, "sales_orders"))


def order_group_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation at the level of linked move-order groups."""
    feeds = read_feeds(spark, tables_dir)
    groups = insights.moveorder_order_groups(spark, feeds.sales_orders)
    return insights.order_group_variance(reconciliation_ledger(feeds), groups, feeds.sales_orders)


def _whole_history(spark: SparkSession, tables_dir: str, settings: ReportSettings) -> DataFrame:
    current = versions.current_ledger(read_table(spark, tables_dir, "ledger_store"), settings.clock)
    archive = read_table(spark, tables_dir, "ledger_archive")
    return current.select(*versions.CURRENT_LEDGER_COLUMNS).unionByName(
        archive.select(*versions.CURRENT_LEDGER_COLUMNS))


def variance_anomaly_model(spark: SparkSession, tables_dir: str,
                           settings: ReportSettings = STANDING) -> DataFrame:
    """Depot-days of the reporting range whose variance falls outside the depot's normal."""
    history = _whole_history(spark, tables_dir, settings)
    return models.variance_anomaly_model(history, train_end=settings.report_start)


def transit_clearance_model(spark: SparkSession, tables_dir: str,
                            settings: ReportSettings = STANDING) -> DataFrame:
    """Chance that each move order in transit clears within two weeks."""
    archive = read_table(spark, tables_dir, "ledger_archive").select(
        *versions.CURRENT_LEDGER_COLUMNS)
    current = versions.current_ledger(read_table(spark, tables_dir, "ledger_store"), settings.clock)
    return models.transit_clearance_model(archive, current, settings.today)

