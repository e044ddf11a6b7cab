"""The whole reconciliation run and the jobs that store, export and archive.

A run reads the seven feeds once, stages the enriched rows to a Parquet
folder (cutting the lineage, so the ledger, the quarantine and all reports
derive from one materialised scan and a lost executor never replays the
joins), then writes each output with ``write_run``.  Every step replaces
only this run's own partitions, so rerunning a run that stopped part-way
leaves the tables as if it had completed once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_recon.functions.keys import normalize_depot
from ledger_recon.operators import pricing, summary, variance, versions
from ledger_recon.operators.filters import resolve_window
from ledger_recon.operators.ledger import (
    QUARANTINE_COLUMNS,
    LedgerOptions,
    finish_ledger,
    stage_feeds,
)
from ledger_recon.operators.stamping import RunContext, audit_stamp
from ledger_recon.plans.settings import STANDING, ReportSettings
from ledger_recon.session import new_work_folder
from ledger_recon.sinks.csv_export import read_csv, write_csv
from ledger_recon.sinks.tables import (
    COMPRESSION,
    StoredTable,
    append_rows,
    create_table,
    in_ranges,
    read_stored,
    read_stored_between,
    stored_schema,
    write_ranged_run,
    write_run,
)
from ledger_recon.sources import submissions
from ledger_recon.sources.feeds import LEDGER_FEEDS, Feeds, FeedSpec, read_feeds, read_table


@dataclass(frozen=True)
class StoreLayout:
    """The stored tables of one reconciliation store, under one root folder."""

    root: str

    def _t(self, name: str, date_column: str, cluster_by: tuple[str, ...]) -> StoredTable:
        return StoredTable(f"{self.root.rstrip('/')}/{name}", date_column, cluster_by)

    @property
    def ledger(self) -> StoredTable:
        return self._t("ledger", "record_date",
                       ("depot_category", "depot_id", "moveorder_short", "sku", "fingerprint"))

    @property
    def ledger_history(self) -> StoredTable:
        return self._t("ledger_history", "record_date",
                       ("depot_category", "depot_id", "moveorder_short", "sku", "fingerprint"))

    @property
    def variance(self) -> StoredTable:
        return self._t("variance", "effective_date", ("variance_type", "depot_category", "depot_id", "record_date", "moveorder_short", "sku"))

    @property
    def summary(self) -> StoredTable:
        return self._t("summary", "effective_date", ("category",))

    @property
    def prices(self) -> StoredTable:
        return self._t("prices", "pricing_date", ("sku",))

    @property
    def quarantine(self) -> StoredTable:
        return self._t("quarantine", "record_date", ("source_data_type", "depot_id"))

    @property
    def archive_log(self) -> StoredTable:
        return self._t("archive_log", "cutoff_date", ())

    @property
    def releases(self) -> StoredTable:
        return self._t("releases", "released_on", ())

    @property
    def withdrawals(self) -> StoredTable:
        return self._t("withdrawals", "withdrawn_on", ())

    @property
    def submissions(self) -> StoredTable:
        return self._t("submissions", "submission_datetime", ("sku",))

    @property
    def refused_submissions(self) -> StoredTable:
        return self._t("refused_submissions", "submission_datetime", ("file_name",))

    @property
    def work(self) -> str:
        return f"{self.root.rstrip('/')}/_work"


RUN_STEPS = ("ledger", "quarantine", "variance", "summary", "prices")


def _stage(spark: SparkSession, feeds: Feeds, layout: StoreLayout, run: RunContext,
           options: LedgerOptions) -> DataFrame:
    """Enriched feed rows, written once to a fresh folder of this attempt and read back."""
    folder = f"{layout.work}/{run.run_id}/{uuid.uuid4().hex}/staged"
    stage_feeds(feeds, options).write.option("compression", COMPRESSION).parquet(folder)
    return spark.read.parquet(folder)


def _write_ledger(spark: SparkSession, layout: StoreLayout, staged: DataFrame, run: RunContext) -> None:
    """Store the ledger lines of the staged rows whose depot is known, under ``run``."""
    known = in_ranges(staged.where(F.col("depot_known")), layout.ledger)
    write_ranged_run(spark, layout.ledger, audit_stamp(finish_ledger(known), run))


def run_reconciliation(spark: SparkSession, feeds: Feeds, layout: StoreLayout, run: RunContext,
                       window: tuple[dt.date, dt.date], *, steps: Sequence[str] = RUN_STEPS,
                       options: LedgerOptions = LedgerOptions()) -> DataFrame:
    """Run (or resume) a reconciliation and return its summary rows as stored.

    Writes, under one run stamp: the ledger (with ``valid_from``), the
    quarantined unknown-depot rows, the six variance reports and the summary
    (with ``effective_date``) and the typed price list.  ``steps`` selects
    which of them to (re)write; the reports read this run's stored ledger,
    and the summary this run's stored reports.
    """
    if "ledger" in steps or "quarantine" in steps:
        staged = _stage(spark, feeds, layout, run, options)
        if "ledger" in steps:
            _write_ledger(spark, layout, staged, run)
        if "quarantine" in steps:
            held = staged.where(~F.col("depot_known")).select(
                *QUARANTINE_COLUMNS, "date_text", "item_text", "depot_text")
            write_run(spark, layout.quarantine, audit_stamp(held, run))
    if "variance" in steps:
        # The run's ledger as written: its partitions are found by run id, so
        # the reports never re-parse the feeds.
        stored_ledger = (read_stored(spark, layout.ledger)
                         .where(F.col("correlation_id") == run.run_id)
                         .select(*versions.LEDGER_COLUMNS))
        reports = variance.variance_reports(stored_ledger, variance.SIX_REPORTS, window)
        write_run(spark, layout.variance,
                  audit_stamp(reports, run, valid_from=False, effective_date=True))
    if "summary" in steps:
        stored = read_stored(spark, layout.variance).where(F.col("correlation_id") == run.run_id)
        parts = stored.where(F.col("variance_type").isin(
            [r.variance_type for r in summary.SUMMARY_REPORTS]))
        rows = summary_from_report_rows(parts)
        write_run(spark, layout.summary,
                  audit_stamp(rows, run, valid_from=False, effective_date=True))
    if "prices" in steps:
        write_run(spark, layout.prices, audit_stamp(pricing.price_list(feeds.price_list,
                                                                       run.run_date),
                                                    run, valid_from=False))
    return stored_summary(spark, layout, run)


def stored_summary(spark: SparkSession, layout: StoreLayout, run: RunContext) -> DataFrame:
    """A run's summary rows as stored (none before its summary step has run)."""
    if not stored_schema(spark, layout.summary).fields:
        columns = ", ".join(f"{c} {t}" for c, t in zip(summary.SUMMARY_COLUMNS, SUMMARY_TYPES))
        return spark.createDataFrame([], columns)
    return (read_stored(spark, layout.summary).where(F.col("correlation_id") == run.run_id)
            .select(*summary.SUMMARY_COLUMNS))


SUMMARY_TYPES = ("string", "string", "bigint", "double", "bigint", "double", "bigint", "double",
                 "bigint", "double", "double", "double", "double")


def summary_from_report_rows(report_rows: DataFrame) -> DataFrame:
    """Category rows and the grand total from the three summary reports' stored rows."""
    per_category = summary.summary_ratios(summary.category_totals(report_rows))
    return per_category.unionByName(summary.grand_total(per_category))


def create_store(spark: SparkSession, layout: StoreLayout) -> None:
    """Create the store's empty tables (an existing table is left as it is).

    A new table holds only its layout columns; its first write sets the rest.
    """
    for table in (layout.ledger, layout.ledger_history, layout.variance, layout.summary,
                  layout.prices, layout.quarantine):
        layout_only = T.StructType([T.StructField(table.date_column, T.DateType()),
                                    T.StructField("correlation_id", T.StringType())])
        create_table(spark, table, layout_only)


def held_depots(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    """The depot ids of all rows ever held back; none while the quarantine has had no rows."""
    if not stored_schema(spark, layout.quarantine).fields:
        return spark.createDataFrame([], "depot_id string")
    return read_stored(spark, layout.quarantine, ["depot_id"]).distinct()


def release_quarantine(spark: SparkSession, feeds: Feeds, layout: StoreLayout, run: RunContext,
                       options: LedgerOptions = LedgerOptions()) -> DataFrame:
    """Load feed rows that were held back, now that ``feeds.depots`` has their depots; the rows loaded.

    They join the stored ledger under this run, and the depots released are
    entered in a log beside the quarantine.  Running it again after a stop
    replaces this run's own rows; a later run finds nothing left to release.
    """
    create_table(spark, layout.releases, T.StructType([
        T.StructField("depot_id", T.StringType()), T.StructField("released_on", T.DateType()), T.StructField("correlation_id", T.StringType())]))
    released = read_stored(spark, layout.releases).where(F.col("correlation_id") != run.run_id)
    ready = (held_depots(spark, layout).join(feeds.depots.select("depot_id").distinct(), "depot_id", "left_semi")
             .join(released.select("depot_id"), "depot_id", "left_anti"))
    folder = f"{layout.work}/{run.run_id}/{uuid.uuid4().hex}/released-depots"
    ready.write.parquet(folder)
    ready = spark.read.parquet(folder)

    def of_ready_depots(spec: FeedSpec) -> DataFrame:
        rows = feeds.of(spec)
        return rows.join(ready, normalize_depot(spec) == ready["depot_id"], "left_semi")

    own = replace(feeds, **{spec.table: of_ready_depots(spec) for spec in LEDGER_FEEDS})
    staged = _stage(spark, own, layout, run, options)
    _write_ledger(spark, layout, staged, run)
    write_run(spark, layout.releases, ready.select(
        "depot_id", F.lit(run.run_date).alias("released_on"), F.lit(run.run_id).alias("correlation_id")))
    return (read_stored(spark, layout.ledger).where(F.col("correlation_id") == run.run_id)
            .select(*versions.LEDGER_COLUMNS))


def report_window_of(settings: ReportSettings) -> tuple[dt.date, dt.date]:
    """The resolved reporting window of a settings object."""
    return resolve_window(settings.window_start, settings.window_end, settings.today)


def reconciliation_ledger(spark: SparkSession, tables_dir: str,
                          settings: ReportSettings = STANDING) -> DataFrame:
    """The ledger of the feeds, stamped and stored, unknown depots quarantined; read back."""
    layout = StoreLayout(new_work_folder(spark, "reconciliation-ledger"))
    create_store(spark, layout)
    run = RunContext.pinned(settings.clock)
    run_reconciliation(spark, read_feeds(spark, tables_dir), layout, run,
                       report_window_of(settings), steps=("ledger", "quarantine"))
    return (read_stored(spark, layout.ledger).where(F.col("correlation_id") == run.run_id)
            .select(*versions.LEDGER_COLUMNS))


def reconciliation_run(spark: SparkSession, tables_dir: str,
                       settings: ReportSettings = STANDING) -> DataFrame:
    """A whole run of the feeds into a fresh store; returns the period summary."""
    layout = StoreLayout(new_work_folder(spark, "reconciliation-run"))
    create_store(spark, layout)
    run = RunContext.pinned(settings.clock)
    window = report_window_of(settings)
    return run_reconciliation(spark, read_feeds(spark, tables_dir), layout, run, window)


EXPORTS = (
    ("frozen-var-depot-sku", "frozen-depot-sku"),
    ("fresh-var-sku", "fresh-sku"),
    ("frozen-var-sku", "frozen-sku"),
    ("fresh-var-mo", "fresh-moveorder"),
    ("non-nfsi-var-mo", "non-nfsi-moveorder"),
    ("frozen-var-depot-date", "frozen-depot-date"),
)


def export_run(spark: SparkSession, layout: StoreLayout, run: RunContext, folder: str,
               day: dt.date) -> DataFrame:
    """Write a stored run's ledger, six reports and summary as eight dated CSV outputs.

    Returns ``output_name, row_count`` where the count is of the rows read
    back from what was written.
    """
    this_run = F.col("correlation_id") == run.run_id
    outputs = [("ledger-data", read_stored(spark, layout.ledger).where(this_run)
                .select(*versions.LEDGER_COLUMNS), False)]
    stored_var = read_stored(spark, layout.variance).where(this_run)
    for prefix, vtype in EXPORTS:
        outputs.append((prefix, stored_var.where(F.col("variance_type") == vtype)
                        .select(*variance.VARIANCE_COLUMNS), True))
    outputs.append(("report-totals", read_stored(spark, layout.summary).where(this_run)
                    .select(*summary.SUMMARY_COLUMNS), True))
    written = []
    for prefix, rows, single in outputs:
        path = write_csv(rows, folder, prefix, day, single_file=single)
        written.append((prefix, read_csv(spark, path).count()))
    schema = "output_name string, row_count bigint"
    return spark.createDataFrame(written, schema)


def reconciliation_csv_export(spark: SparkSession, tables_dir: str,
                              settings: ReportSettings = STANDING) -> DataFrame:
    """Run the reconciliation and write its eight dated CSV outputs; lists what was written."""
    layout = StoreLayout(new_work_folder(spark, "reconciliation-export"))
    create_store(spark, layout)
    run = RunContext.pinned(settings.clock)
    window = report_window_of(settings)
    run_reconciliation(spark, read_feeds(spark, tables_dir), layout, run, window)
    return export_run(spark, layout, run, f"{layout.root}/export", settings.today)


def price_list_load(spark: SparkSession, tables_dir: str,
                    settings: ReportSettings = STANDING) -> DataFrame:
    """The typed price list of the raw feed, stamped and stored; returns the 25 columns."""
    layout = StoreLayout(new_work_folder(spark, "price-list-load"))
    create_store(spark, layout)
    run = RunContext.pinned(settings.clock)
    raw = read_feeds(spark, tables_dir).price_list
    write_run(spark, layout.prices, audit_stamp(pricing.price_list(raw, settings.today), run,
                                                valid_from=False))
    return (read_stored(spark, layout.prices).where(F.col("correlation_id") == run.run_id)
            .select(*versions.PRICE_COLUMNS))


def archive_closed_months(spark: SparkSession, layout: StoreLayout, clock: dt.datetime,
                          ledger_columns: Sequence[str] = versions.STORED_LEDGER_COLUMNS
                          ) -> DataFrame:
    """Move ledger lines that left the current view at the month turn into the history table.

    The history rows are written with ``write_run`` (so a retry replaces its
    own rows, never duplicates them), and the moved runs are then recorded in
    the archive log.  The store's current rows are those of all other runs
    (``current_store``), so a run written late is seen, and moved next time; no
    stored file is deleted.  A rerun with the same clock finds nothing to move.
    """
    cutoff = versions.month_start(clock)
    store = current_store(spark, layout, ledger_columns)
    moving = store.where(F.col("valid_from") < F.lit(cutoff))
    folder = f"{layout.work}/archive-{cutoff:%Y%m}-{uuid.uuid4().hex}"
    moving.write.parquet(folder)
    moved = spark.read.parquet(folder).select(*ledger_columns)
    write_run(spark, layout.ledger_history, moved)
    log = moved.select(F.lit(cutoff.date()).alias("cutoff_date"), "valid_from", "correlation_id").distinct()
    create_table(spark, layout.archive_log, log.schema)
    append_rows(spark, layout.archive_log, log)
    return moved


def _without_archived(spark: SparkSession, layout: StoreLayout, store: DataFrame) -> DataFrame:
    """Stored ledger rows of runs that the archive log doesn't list."""
    if stored_schema(spark, layout.archive_log) is None:
        return store
    log = read_stored(spark, layout.archive_log).select(
        F.col("correlation_id").alias("_run"), F.col("valid_from").alias("_from")).distinct()
    return store.join(log, store["correlation_id"].eqNullSafe(log["_run"])
                      & (store["valid_from"] == log["_from"]), "left_anti")


def withdraw_runs(spark: SparkSession, layout: StoreLayout, runs: DataFrame, on: dt.date) -> None:
    """Withdraw faulty runs, given by ``correlation_id``: from now on all their stored rows read as INACTIVE.

    The runs are entered in a log that every read of the stored ledger applies,
    so each row stays as it was written.  A run already in the log isn't entered
    again, and one that the store doesn't hold changes nothing.
    """
    create_table(spark, layout.withdrawals, T.StructType([
        T.StructField("withdrawn_on", T.DateType()), T.StructField("correlation_id", T.StringType())]))
    new = runs.select("correlation_id").where("correlation_id is not null").distinct()
    if stored_schema(spark, layout.withdrawals).fields:
        new = new.join(read_stored(spark, layout.withdrawals, ["correlation_id"]), "correlation_id", "left_anti")
    append_rows(spark, layout.withdrawals, new.select(F.lit(on).alias("withdrawn_on"), "correlation_id"))


def _with_withdrawals(spark: SparkSession, layout: StoreLayout, store: DataFrame) -> DataFrame:
    """Stored ledger rows with the status INACTIVE where their run has been withdrawn."""
    if not (schema := stored_schema(spark, layout.withdrawals)) or not schema.fields:
        return store
    log = read_stored(spark, layout.withdrawals, ["correlation_id"]).distinct().select(F.col("correlation_id").alias("_withdrawn"))
    status = F.when(F.col("_withdrawn").isNotNull(), "INACTIVE").otherwise(F.col("record_status"))
    return (store.join(log, F.col("correlation_id") == F.col("_withdrawn"), "left")
            .withColumn("record_status", status).select(*store.columns))


def current_store(spark: SparkSession, layout: StoreLayout,
                  columns: Sequence[str] = versions.STORED_LEDGER_COLUMNS) -> DataFrame:
    """The stored ledger as it stands: without lines archived to history, withdrawn runs INACTIVE."""
    store = _without_archived(spark, layout, read_stored(spark, layout.ledger, columns))
    return _with_withdrawals(spark, layout, store)


def stored_ledger_for_dates(spark: SparkSession, layout: StoreLayout, clock: dt.datetime,
                            start: dt.date, end: dt.date) -> DataFrame:
    """Current plus historic stored ledger lines dated in ``[start, end]``.

    Both tables are read through month-partition pruning.  Narrowing the
    store by date before finding each line's latest version is exact,
    because a line's key includes its date.
    """
    store = read_stored_between(spark, layout.ledger, start, end, versions.STORED_LEDGER_COLUMNS)
    store = _with_withdrawals(spark, layout, _without_archived(spark, layout, store))
    history = _with_withdrawals(spark, layout, read_stored_between(
        spark, layout.ledger_history, start, end, versions.STORED_LEDGER_COLUMNS))
    return versions.ledger_for_dates(versions.current_ledger(store, clock), history, start, end)


SUBMISSION_COLUMNS = ("sku", "pricing_date", "room", "total", "total_case")


def load_submissions(spark: SparkSession, files: DataFrame, layout: StoreLayout, run: RunContext,
                     names: Sequence[str] = SUBMISSION_COLUMNS) -> DataFrame:
    """Load delivered JSON files into the submissions table; files that don't fit are listed with the reason.

    Loading again under the same run replaces that run's rows.  Returns the
    run's rows as stored: ``names`` and the time of the run.
    """
    folder = f"{layout.work}/{run.run_id}/{uuid.uuid4().hex}/submissions"
    submissions.read_submissions(files, names).write.parquet(folder)
    read = spark.read.parquet(folder)
    stamp = [F.lit(run.run_time).cast("timestamp").alias("submission_datetime"), F.lit(run.run_id).alias("correlation_id")]
    rows = submissions.submission_rows(read, names).select(*names, *stamp)
    refused = read.where("fault is not null").select("file_name", "fault", *stamp)
    for table, written in ((layout.submissions, rows), (layout.refused_submissions, refused)):
        create_table(spark, table, written.schema)
        write_run(spark, table, written)
    return (read_stored(spark, layout.submissions).where(F.col("correlation_id") == run.run_id)
            .select(*names, "submission_datetime"))


def json_submission_load(spark: SparkSession, tables_dir: str, settings: ReportSettings = STANDING) -> DataFrame:
    """Load the delivered JSON price files into a fresh store."""
    layout = StoreLayout(new_work_folder(spark, "json-submissions"))
    return load_submissions(spark, read_table(spark, tables_dir, "json_docs"), layout, RunContext.pinned(settings.clock))
