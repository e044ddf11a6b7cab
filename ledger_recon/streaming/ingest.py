"""Structured Streaming ingest of delivered feed files.

Feed files land in one folder per feed.  A file-source stream per feed picks
up new files (each file exactly once, tracked in the stream's checkpoint)
and appends their rows to a raw ("bronze") Parquet table of that feed.  Each
micro-batch is written to its own ``batch_id`` partition with dynamic
partition overwrite, so a batch replayed after a restart replaces itself
instead of adding rows twice.

The ledger is then a function of everything ingested so far.  Matching is
not monotone (a sales order arriving late changes the order number of a
dispatch that arrived earlier), so ledger lines are derived from the bronze
tables after each trigger rather than appended: every line always reflects
all sales rows delivered so far.  The Fresh move-order variance is kept
incrementally instead, by the aggregations in ``moveorder_variance``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_recon.operators.ledger import LEDGER_COLUMNS, build_ledger
from ledger_recon.operators.stamping import RunContext
from ledger_recon.plans.run_jobs import StoreLayout, create_store, run_reconciliation
from ledger_recon.sinks.tables import COMPRESSION, read_stored
from ledger_recon.sources.csv_lines import landing_rows, landing_schema
from ledger_recon.sources.feeds import Feeds

STREAMED_FEEDS = ("dispatches", "receipts_fresh", "receipts_frozen", "invoices", "sales_orders")


@dataclass(frozen=True)
class StreamFolders:
    """Where files land, where raw rows are kept, and where stream progress is checkpointed."""

    landing: str
    bronze: str
    checkpoints: str

    def landing_of(self, feed: str) -> str:
        return f"{self.landing.rstrip('/')}/{feed}"

    def bronze_of(self, feed: str) -> str:
        return f"{self.bronze.rstrip('/')}/{feed}"

    def checkpoint_of(self, feed: str) -> str:
        return f"{self.checkpoints.rstrip('/')}/{feed}"


def _append_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy("batch_id").parquet(target))
    return write


def start_feed_streams(spark: SparkSession, folders: StreamFolders, schemas: dict,
                       feeds: Sequence[str] = STREAMED_FEEDS, *, available_now: bool = True,
                       max_files_per_trigger: int = 64) -> list[StreamingQuery]:
    """Start one ingest stream per feed; ``schemas`` maps a feed to its raw schema.

    With ``available_now`` each stream processes what has landed and stops;
    otherwise it runs every fifteen minutes.
    """
    queries = []
    for feed in feeds:
        stream = (spark.readStream.schema(schemas[feed])
                  .option("maxFilesPerTrigger", max_files_per_trigger)
                  .parquet(folders.landing_of(feed)))
        writer = (stream.writeStream.foreachBatch(_append_batch(folders.bronze_of(feed)))
                  .option("checkpointLocation", folders.checkpoint_of(feed))
                  .queryName(f"ingest_{feed}"))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime="15 minutes"))
        queries.append(writer.start())
    return queries


def bronze_feeds(spark: SparkSession, folders: StreamFolders, schemas: dict,
                 depots: DataFrame, price_list: DataFrame) -> Feeds:
    """The raw rows ingested so far, as the seven inputs of a ledger build."""
    def read(feed: str) -> DataFrame:
        return spark.read.schema(schemas[feed]).parquet(folders.bronze_of(feed))

    return Feeds(dispatches=read("dispatches"), receipts_fresh=read("receipts_fresh"),
                 receipts_frozen=read("receipts_frozen"), invoices=read("invoices"),
                 sales_orders=read("sales_orders"), depots=depots, price_list=price_list)


def streamed_ledger(spark: SparkSession, folders: StreamFolders, schemas: dict,
                    depots: DataFrame, price_list: DataFrame) -> DataFrame:
    """The reconciliation ledger over every feed row ingested so far."""
    return build_ledger(bronze_feeds(spark, folders, schemas, depots, price_list)).ledger


def refresh_ledger(spark: SparkSession, folders: StreamFolders, schemas: dict, depots: DataFrame,
                   price_list: DataFrame, layout: StoreLayout, run: RunContext) -> DataFrame:
    """Store the ledger of all rows ingested so far as a run of its own, and quarantine rows of unknown depots.

    Called after each trigger.  A refresh that stopped can be repeated with the
    same ``run``: it replaces its own rows.  Returns the run's ledger as stored.
    """
    create_store(spark, layout)
    feeds = bronze_feeds(spark, folders, schemas, depots, price_list)
    run_reconciliation(spark, feeds, layout, run, (run.run_date, run.run_date), steps=("ledger", "quarantine"))
    return (read_stored(spark, layout.ledger).where(F.col("correlation_id") == run.run_id)
            .select(*LEDGER_COLUMNS))


def start_landing_stream(spark: SparkSession, landing: str, schema, table_path: str,
                         checkpoint: str, load_date: dt.date, *,
                         available_now: bool = True) -> StreamingQuery:
    """Load delivered sales-order files into the typed landing table as they arrive.

    Each landed Parquet file holds all lines of one delivered file, so a
    micro-batch always sees whole files and can refuse a malformed one.
    Loaded rows go to ``table_path`` and refused files to
    ``table_path + '_refused'``, each micro-batch in its own partition.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows, refused = landing_rows(batch, load_date)
        for df, path in ((rows, table_path), (refused, f"{table_path}_refused")):
            (df.withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(path))

    writer = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(landing)
              .writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
              .queryName("landing_load"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="15 minutes"))
    return writer.start()


def streamed_landing(spark: SparkSession, table_path: str) -> DataFrame:
    """The landing rows loaded by the stream so far; none where every file was refused."""
    rows = spark.read.schema(f"{landing_schema()}, batch_id int").parquet(table_path)
    return rows.drop("batch_id")
