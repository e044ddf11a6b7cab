"""Stored tables: append-only Parquet folders partitioned by month and run.

Each stored table is a folder partitioned first by the month of its date
column and then by ``correlation_id`` (the run), and rows are sorted
by the table's clustering keys within each file, so readers prune whole
months and Parquet statistics skip by key.

Two ways to write:

* ``append_rows`` adds a batch and never replaces anything (the bag union);
  it refuses a missing table or a batch whose columns differ.
* ``write_run`` writes one run's rows with dynamic partition overwrite of
  exactly that run's partitions.  Writing the same run again replaces its
  own rows and nothing else, so a run that stopped part-way can simply be
  run again: the tables end as if it had completed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# Fingerprints and run ids are hex digits, which Snappy leaves at full size.
COMPRESSION = "zstd"
# Holds an empty file with the table's columns; scans of the table skip it.
SCHEMA_FOLDER = "_schema"


@dataclass(frozen=True)
class StoredTable:
    """Where a stored table lives and how it is laid out."""

    path: str
    date_column: str
    cluster_by: tuple[str, ...]
    month_column: str = ""

    @property
    def month(self) -> str:
        return self.month_column or f"{self.date_column}_month"

    @property
    def partition_columns(self) -> tuple[str, str]:
        return (self.month, "correlation_id")


class TableMissing(RuntimeError):
    """The target table does not exist."""


class SchemaMismatch(RuntimeError):
    """A batch's columns differ from the table's."""


def _comparable(schema: StructType, drop: Sequence[str] = ()) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name not in drop]


def stored_schema(spark: SparkSession, table: StoredTable) -> StructType | None:
    """The table's schema as stored (partition columns as text), or None when it does not exist.

    A table created with its layout columns alone gives an empty schema until
    its first write.
    """
    try:
        declared = spark.read.parquet(f"{table.path}/{SCHEMA_FOLDER}").schema
        return StructType([*declared.fields, StructField(table.month, StringType())])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in (err.getCondition() or ""):
            raise
    try:
        inferred = spark.read.parquet(table.path).schema
        return StructType([StructField(f.name, StringType()) if f.name in table.partition_columns
                           else f for f in inferred.fields])
    except AnalysisException as err:
        condition = err.getCondition() or ""
        if "PATH_NOT_FOUND" in condition:
            return None
        if "UNABLE_TO_INFER_SCHEMA" in condition:
            return StructType([])
        raise


def create_table(spark: SparkSession, table: StoredTable, schema: StructType) -> None:
    """Create an empty table folder (like a ``CREATE TABLE``); an existing table is left alone.

    ``schema`` is stored with the table, which then takes no other columns.
    With the date column and ``correlation_id`` alone, the first write sets the rest.
    """
    if stored_schema(spark, table) is not None:
        return
    if set(schema.names) - {table.date_column, "correlation_id"}:
        spark.createDataFrame([], schema).write.parquet(f"{table.path}/{SCHEMA_FOLDER}")
    empty = spark.createDataFrame([], schema)
    _with_layout(empty, table).write.mode("append").partitionBy(
        *table.partition_columns).parquet(table.path)


def read_stored(spark: SparkSession, table: StoredTable,
                columns: Sequence[str] | None = None) -> DataFrame:
    """A stored table's rows, ``columns`` in order (partition columns are read back as text)."""
    schema = stored_schema(spark, table)
    if schema is None:
        raise TableMissing(f"table {table.path} does not exist")
    df = spark.read.schema(schema).parquet(table.path)
    return df.select(*columns) if columns else df


def _with_layout(rows: DataFrame, table: StoredTable) -> DataFrame:
    month = F.date_format(F.col(table.date_column), "yyyy-MM")
    cols = [c for c in rows.columns if c != "correlation_id"]
    return rows.select(*cols, F.col("correlation_id"), month.alias(table.month))


def _clustered(rows: DataFrame, table: StoredTable, ranged: bool = False) -> DataFrame:
    """Rows brought together by month and run, and sorted by the clustering keys within each task.

    Spark splits a busy month over many tasks and joins quiet ones by their
    measured sizes, so the rows are made once: key ranges would have to be
    found in a first pass over them.  Each file is sorted, for min/max skipping.
    """
    keys = [table.month, "correlation_id", *[c for c in table.cluster_by if c in rows.columns]]
    return (rows if ranged else rows.hint("rebalance", *table.partition_columns)).sortWithinPartitions(*keys)


def in_ranges(rows: DataFrame, table: StoredTable) -> DataFrame:
    """One run's rows dealt over the tasks by month, as ``table`` stores them, before its wide columns are made.

    Dealing shuffles the rows, which costs less on the narrow rows that the
    stored ones come from.  Adds the table's month column.
    """
    month = F.date_format(table.date_column, "yyyy-MM")
    return rows.withColumn(table.month, month).hint("rebalance", table.month)


def check_batch(spark: SparkSession, table: StoredTable, batch: DataFrame) -> None:
    """Refuse a missing table or a batch whose column names and types differ from it."""
    schema = stored_schema(spark, table)
    if schema is None:
        raise TableMissing(f"table {table.path} does not exist")
    if not schema.fields:
        return
    stored = dict(_comparable(schema, drop=[table.month]))
    given = dict(_comparable(batch.schema))
    if stored != given:
        raise SchemaMismatch(f"batch columns {sorted(given.items())} differ from "
                             f"table columns {sorted(stored.items())}")


def append_rows(spark: SparkSession, table: StoredTable, batch: DataFrame) -> None:
    """Append a batch to an existing table; every row of both is kept, nothing replaced."""
    check_batch(spark, table, batch)
    (_clustered(_with_layout(batch, table), table)
     .write.mode("append").option("compression", COMPRESSION)
     .partitionBy(*table.partition_columns).parquet(table.path))


def write_run(spark: SparkSession, table: StoredTable, rows: DataFrame) -> None:
    """Write one run's rows, replacing only partitions of the runs present in ``rows``."""
    _replace_run(spark, table, rows, ranged=False)


def write_ranged_run(spark: SparkSession, table: StoredTable, rows: DataFrame) -> None:
    """``write_run`` for rows made from rows that ``in_ranges`` dealt: they stay in their tasks."""
    _replace_run(spark, table, rows, ranged=True)


def _replace_run(spark: SparkSession, table: StoredTable, rows: DataFrame, *, ranged: bool) -> None:
    check_batch(spark, table, rows)
    (_clustered(_with_layout(rows, table), table, ranged)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(*table.partition_columns).parquet(table.path))


def read_stored_between(spark: SparkSession, table: StoredTable, start, end,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Stored rows dated in ``[start, end]``, reading only the months that can hold them.

    The month predicate is on the partition column, so whole month folders
    outside the range are never listed or opened; the date predicate then
    reaches the Parquet scan for row-group skipping.
    """
    df = read_stored(spark, table)
    rows = df.where(F.col(table.month).between(F.lit(f"{start:%Y-%m}"), F.lit(f"{end:%Y-%m}"))
                    & F.col(table.date_column).between(F.lit(start), F.lit(end)))
    return rows.select(*columns) if columns else rows
