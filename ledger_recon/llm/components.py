"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has the long columns a and b.  Each round ties every node's larger
    neighbours, then its smaller ones, to its smallest; the number of rounds
    grows with the logarithm of the longest chain.  It stops when nothing moves.
    """
    ties = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = ties.union(ties.select("b", "a"))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        ties = staged(_to_smallest(large, F.lit(True)), "links")
        now = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return ties.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                ties.select("b", "b").distinct())
        before = now


def _to_smallest(ties: DataFrame, moves) -> DataFrame:
    """Tie the neighbours b of each a (those that ``moves`` allows), and a itself, to the smallest of them."""
    smallest = ties.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = ties.where(moves).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = smallest.select("a", F.col("low").alias("b"))
    return moved.union(own).where("a != b").distinct()
