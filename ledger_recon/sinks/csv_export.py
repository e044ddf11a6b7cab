"""Dated CSV report files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def dated_name(prefix: str, day: dt.date) -> str:
    """``prefix-yyyyMMdd.csv``."""
    return f"{prefix}-{day.strftime('%Y%m%d')}.csv"


def write_csv(rows: DataFrame, folder: str, prefix: str, day: dt.date, *,
              single_file: bool = True) -> str:
    """Write rows with a header to ``folder/prefix-yyyyMMdd.csv`` and return that path.

    A report is gathered into one file with ``repartition(1)`` (its upstream
    aggregation stays parallel); a large table may be left in many shards.
    """
    path = f"{folder.rstrip('/')}/{dated_name(prefix, day)}"
    out = rows.repartition(1) if single_file else rows
    out.write.mode("errorifexists").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A written report read back as text columns."""
    return spark.read.option("header", True).csv(path)
