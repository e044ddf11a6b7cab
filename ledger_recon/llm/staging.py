"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.session import new_work_folder

BROADCAST_BYTES = 32 << 20


def staged(table: DataFrame, job: str) -> DataFrame:
    """``table``, written once and read back.

    This cuts the lineage, so that a lost executor costs no recomputation, and
    it lets Spark plan with the table's true size.
    """
    folder = new_work_folder(table.sparkSession, job)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def small_blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """``table`` split by a hash of the text column ``key`` into parts small enough to broadcast."""
    size = table.agg(F.sum(F.octet_length(key) + 64)).first()[0] or 0
    count = max(1, ceil(size / BROADCAST_BYTES))
    return [table.where(F.pmod(F.xxhash64(key), F.lit(count)) == i) for i in range(count)]
