"""Reproducible shuffle of a table into equal shards.

Every row gets a global number, 0 to n - 1, from its place in the table's
files.  A Feistel network over the pairs (number div b, number mod b) permutes
those numbers; a result past n - 1 is put through the network again ("cycle
walking") until it falls inside.  The permuted number p gives shard p mod k and
slot p div k, so both can be computed for any row without a sort or a shuffle,
shard sizes differ by one row at most, and slots have no gaps.
"""

from __future__ import annotations

from math import isqrt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.llm.staging import staged

ROUNDS = 6
# Widths tried for the network's left half, to leave few numbers past n - 1.
WIDTHS_TRIED = 1000


def number_rows(table: DataFrame, name: str = "row_number") -> tuple[DataFrame, int]:
    """``table`` with gapless global row numbers from 0, and its row count.

    Numbers follow file path and place in the file, whatever the cluster's size.
    A frame that isn't a plain file scan (or one that was filtered) is
    checkpointed first, and its numbers follow the checkpoint's partitions.
    Only one row for each file or partition is shuffled.
    """
    placed = _in_files(table)
    if placed is None:
        placed = table.checkpoint().withColumns({
            "__part": F.spark_partition_id(),
            "__place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    sizes = _part_sizes(placed)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__start"))
    total = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    numbered = placed.join(F.broadcast(starts), "__part").withColumn(name, F.col("__start") + F.col("__place"))
    return numbered.drop("__part", "__place", "__start"), total


def _in_files(table: DataFrame) -> DataFrame | None:
    """``table`` with every row's file and place in it, or None where it isn't a scan of whole files."""
    try:
        placed = table.withColumns({"__part": F.col("_metadata.file_path"),
                                    "__place": F.col("_metadata.row_index")})
        return placed if _part_sizes(placed).where("rows != last + 1").isEmpty() else None
    except AnalysisException:  # not a scan of files
        return None


def with_fixed_rows(table: DataFrame, job: str) -> DataFrame:
    """The same rows in an order that lasts: numbering them again, with any columns, gives the same numbers."""
    return staged(table, job) if _in_files(table) is None else table


def _part_sizes(placed: DataFrame) -> DataFrame:
    return placed.groupBy("__part").agg(F.count("*").alias("rows"), F.max("__place").alias("last"))


def permuted(number: Column, total: int, seed: int) -> Column:
    """The place of ``number`` in a fixed pseudo-random order of 0 to total - 1."""
    first = max(1, isqrt(total))
    width = min(range(first, 2 * first + 1)[:WIDTHS_TRIED], key=lambda a: -total % a)
    height = max(1, -(-total // width))
    rounds = F.array(*(F.struct(F.lit(seed * ROUNDS + i).alias("key"),
                                F.lit(height if i % 2 else width).cast("long").alias("size"))
                       for i in range(ROUNDS)))

    def network(x: Column) -> Column:
        low = F.pmod(x, F.lit(height))
        halves = F.struct(((x - low) / height).cast("long").alias("a"), low.cast("long").alias("b"))
        return F.aggregate(
            rounds, halves,
            lambda h, r: F.struct(h.b.alias("a"),
                                  F.pmod(h.a + F.pmod(F.xxhash64(h.b, r.key), r.size), r.size).alias("b")),
            lambda h: h.a * height + h.b)

    # A walk visits each number past the end once at most, so this many steps always suffice.
    past_end = width * height - total
    placed = network(number)
    if past_end <= 0:
        return placed
    steps = F.sequence(F.lit(1), F.lit(past_end))
    walked = F.transform(F.array(placed), lambda p: F.when(p < total, p).otherwise(
        F.aggregate(steps, p, lambda x, _: F.when(x < total, x).otherwise(network(x)))))
    return walked[0]


def shard_rows(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``table`` with the columns ``shard`` (0 to shards - 1) and ``slot`` (from 0 in each shard).

    Rows are placed one by one, whatever they hold: nulls, empty or very long
    texts and repeated rows count like any other, and an empty table stays
    empty.  Input columns named shard or slot are replaced.
    """
    numbered, total = number_rows(table.drop("shard", "slot"), "__number")
    place = numbered.withColumn("__number", permuted(F.col("__number"), total, seed))
    return place.withColumns({
        "shard": F.pmod("__number", F.lit(shards)).cast("int"),
        "slot": F.floor(F.col("__number") / shards).cast("long"),
    }).drop("__number")


def shard_manifest(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Where each document goes, with its size in bytes and its text's checksum.

    A document takes its UTF-8 bytes plus a 16-byte record header; a null text
    takes no bytes and has the checksum of none, 0.  Shards hold equal numbers
    of rows, so no row's place depends on its key (``grown_shard`` is null).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    measured = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                F.crc32(text).alias("text_crc32"))
    return shard_rows(measured, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
