"""Whole-file JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_documents(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every JSON document of a folder (one per file, a byte-order mark ignored) as rows.

    A document holding an array gives one row per element.  The schema is
    given, so nothing is inferred and a malformed document fails the read.
    """
    # No explicit encoding: the parser then detects UTF encodings itself and
    # skips a leading byte-order mark.
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(folder)
