"""Delivered JSON files whose records are lists of names and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_submissions(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """(file_name, records, fault) for files of (file_name, content).

    A file is one JSON object whose ``records`` is an array of records, each an
    array of objects with a text ``name`` and a text or null ``value``.  A
    leading byte-order mark and other fields are ignored.  ``fault`` says why a
    file doesn't fit, or which of ``names`` a record of it lacks; it is null for
    a good file.
    """
    # As the only element of an array the object can't be followed by anything else.
    content = F.regexp_replace("content", "^﻿", "")
    parsed = files.select("file_name", F.try_parse_json(F.concat(F.lit("["), content, F.lit("]"))).alias("_json"))
    read = parsed.select("file_name", F.expr("try_variant_get(_json, '$[1]', 'variant') IS NULL").alias("_single"), F.expr("""
        transform(try_variant_get(_json, '$[0].records', 'array<array<map<string, variant>>>'),
                  record -> transform(record, pair -> struct(
                      CAST(pair['name'] AS STRING) AS name, CAST(pair['value'] AS STRING) AS value,
                      coalesce(schema_of_variant(pair['name']) = 'STRING'
                               AND schema_of_variant(pair['value']) IN ('STRING', 'VOID'), false) AS fits)))""").alias("records"))
    unfit = F.exists("records", lambda record: record.isNull() | F.exists(record, lambda pair: ~pair["fits"]))

    def lacks(name: str):
        return F.exists("records", lambda record: ~F.exists(record, lambda pair: pair["name"] == F.lit(name)))

    fault = F.when(F.col("records").isNull() | ~F.col("_single"), "not one JSON object with an array of records").when(
        unfit, "a record is not a list of text names with text values")
    for name in names:
        fault = fault.when(lacks(name), f"a record lacks {name}")
    return read.select("file_name", "records", fault.alias("fault"))


def submission_rows(submissions: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per record of the good files, a column per name; of a name given twice the last value counts."""
    records = submissions.where("fault is null").select(F.explode("records").alias("record"))

    def last(name: str):
        return F.element_at(F.filter("record", lambda pair: pair["name"] == F.lit(name)), -1)["value"]

    return records.select(*[last(name).alias(name) for name in names])
