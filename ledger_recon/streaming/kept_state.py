"""Aggregates kept by streams: each micro-batch's updated keys, and snapshots of all keys.

A streaming aggregation in update mode writes the keys that a micro-batch
changed.  Every few micro-batches the latest row of every key is written as a
snapshot, so a reader needs the last snapshot and the few batches after it,
however long the stream has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Each kept aggregate has a log of its own: streams write at the same time.
SNAPSHOT_LOG = "before bigint, folder string"


@dataclass(frozen=True)
class VarianceState:
    """Where kept aggregates are written and checkpointed, and how often they are summed up in a snapshot."""

    root: str
    batches_per_snapshot: int = 16

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def _read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table's rows; none yet when nothing has been written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in (err.getCondition() or ""):
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that updated it; rows without a whole key are left out.

    The rows are shuffled once, by the keys, which a join by the same keys can build on.
    """
    last = F.max("batch_id").over(Window.partitionBy(*keys))
    return rows.dropna(subset=list(keys)).withColumn("_last", last).where(F.col("batch_id") == F.col("_last")).drop("_last")


def _kept_rows(spark: SparkSession, state: VarianceState, name: str, schema: str | T.StructType,
               before: int | None) -> DataFrame:
    """The last usable snapshot and the batches after it, or all batches without one."""
    log = _read_or_empty(spark, state.table(f"{name}_snapshot_log"), SNAPSHOT_LOG)
    rows = _read_or_empty(spark, state.table(name), schema)
    if before is not None:
        log, rows = log.where(F.col("before") <= before), rows.where(F.col("batch_id") < before)
    last = log.orderBy(F.desc("before"), "folder").first()
    if last is None:
        return rows
    return rows.where(F.col("batch_id") >= last["before"]).unionByName(spark.read.schema(schema).parquet(last["folder"]))


def read_kept(spark: SparkSession, state: VarianceState, name: str, schema: str | T.StructType, keys: Sequence[str],
              before: int | None = None) -> DataFrame:
    """The current row of every key of a kept aggregate, or the one it had ``before`` a micro-batch.

    ``schema`` holds the columns as written, ``batch_id`` included.
    """
    return latest_per_key(_kept_rows(spark, state, name, schema, before), keys).drop("batch_id")


def keep_updates(state: VarianceState, name: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A writer of micro-batches: updated keys into the batch's own partition, and a snapshot now and then.

    A batch that is replayed after a restart replaces itself.  A snapshot counts
    once it is logged, and holds only batches before the current one, which are complete.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(state.table(name)))
        if batch_id and batch_id % state.batches_per_snapshot == 0:
            schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
            folder = f"{state.table('snapshots')}/{name}-{uuid.uuid4().hex}"
            latest_per_key(_kept_rows(spark, state, name, schema, batch_id), keys).write.parquet(folder)
            (spark.createDataFrame([(batch_id, folder)], SNAPSHOT_LOG).coalesce(1)
             .write.mode("append").parquet(state.table(f"{name}_snapshot_log")))
    return write


def start_kept_aggregate(updates: DataFrame, state: VarianceState, name: str, keys: Sequence[str],
                         available_now: bool) -> StreamingQuery:
    """Run a streaming aggregation in update mode, keeping the keys that each micro-batch updates."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(keep_updates(state, name, keys))
              .option("checkpointLocation", state.checkpoint(name))
              .queryName(f"kept_{name}"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="15 minutes"))
    return writer.start()
