"""Finds all near copies among texts: an exact join on the Jaccard distance of word runs.

Jaccard distance is a metric, so a text's distance to a few pivots says which
others can be close to it.  Texts that share nothing lie at distance 1 from each
other and from any pivot, so pivots are taken where texts do share something:

1. Texts with too many word runs of their own to be near any other are set aside.
2. Of each remaining text, its rarest runs are kept, as many as must hold one in
   common with any near copy.  The first text with such a run is the pivot of a
   region that all texts with the run join; boundary texts join several.
3. Inside a region more pivots divide the texts into Voronoi cells.  By the
   triangle inequality, two texts within the threshold lie in one cell or inside
   a window of twice the threshold around its border, so each cell is joined
   with its window, again and again, until it is small enough to compare in full.
   Regions too large for one task are compared block by block.

No pair at or above the wanted similarity is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.llm.components import components
from ledger_recon.llm.shards import number_rows, with_fixed_rows
from ledger_recon.llm.staging import BROADCAST_BYTES, staged
from ledger_recon.llm.word_hashes import shingle_sets

RUN_WORDS = 5
# Similarity in hundredths: 100 * shared runs >= NEAR * all runs.
NEAR = 75
# Step 1 looks at this share of a text's runs beyond the least that could tell.
EXTRA = 0.1
CELL_TEXTS = 48
BLOCK_TEXTS = 2_048
BLOCK_RUNS = 1_000_000


def _sampled(size):
    """How many of ``size`` runs step 1 looks at, and how many of those a near copy must share."""
    shared = np.maximum(1, (EXTRA * size).astype(int))
    return np.minimum(size, size + shared - -(-NEAR * size // 100)), shared


def _runs(rows: DataFrame, sampled: bool) -> DataFrame:
    """(row, run) for the texts of ``rows`` (row, text): all runs, or those step 1 looks at."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [s[:_sampled(np.array(len(s)))[0]] if sampled else s for s in shingle_sets(batch["text"], RUN_WORDS)]
            row = np.repeat(batch["row"].to_numpy(), [len(r) for r in runs])
            # 48 bits travel in fewer bytes; a chance match only adds a comparison.
            run = np.concatenate([*runs, np.empty(0, np.uint64)]) >> np.uint64(16)
            for i in range(0, len(row), 1 << 20):
                yield pa.RecordBatch.from_arrays([pa.array(row[i:i + (1 << 20)]), pa.array(run[i:i + (1 << 20)].astype(np.int64))], ["row", "run"])

    return rows.select("row", "text").mapInArrow(explode, "row long, run long")


def text_sizes(rows: DataFrame) -> DataFrame:
    """Per text its number of distinct runs and a fingerprint of the whole set, from (row, doc_id, text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], RUN_WORDS))
            odd = np.uint64(0x9E3779B97F4A7C15)
            prints = [b"%d %d %d" % (len(s), s.sum(), np.bitwise_xor.reduce((s ^ (s >> np.uint64(32))) * odd)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary())],
                ["row", "doc_id", "size", "print"])

    return rows.select("row", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "row long, doc_id long, size long, print binary")


def _candidates(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Step 1: the first text of each distinct set that may have a near copy among other sets."""
    own = (_runs(rows, True).groupBy("run").agg(F.count("*").alias("texts"), F.min("row").alias("row"))
           .where("texts = 1").groupBy("row").agg(F.count("*").alias("own")))
    shared = F.greatest(F.lit(1), F.floor(F.lit(EXTRA) * F.col("size")))
    looked = F.least("size", F.col("size") + shared - F.ceil(F.lit(NEAR) * F.col("size") / 100))
    return (sizes.where("size > 0").join(own, "row", "left")
            .where(looked - F.coalesce("own", F.lit(0)) >= shared)
            .groupBy("print").agg(F.min("row").alias("row"), F.first("size").alias("size")).select("row", "size"))


def _regions(runs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Step 2: (region, row), from all runs of the candidate texts.

    A text's rarest runs come first.  Runs that no other candidate has can't be
    shared, so only the rest of the kept ones open or join a region.
    """
    common = runs.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = runs.join(common, "run").join(sizes, "row")
    by_row = Window.partitionBy("row")
    kept = (F.col("size") - F.ceil(F.lit(NEAR) * F.col("size") / 100) + 1) - (F.col("size") - F.count("*").over(by_row))
    rare = shared.withColumn("kept", kept).where("kept > 0").withColumn(
        "place", F.row_number().over(by_row.orderBy("texts", "run"))).where("place <= kept").select("run", "row")
    rare = staged(rare, "rare-runs")
    pivots = rare.groupBy("run").agg(F.min("row").alias("region"), F.count("*").alias("texts")).where("texts > 1")
    return rare.join(pivots, "run").select("region", "row").distinct()


def _blocks(regions: DataFrame, sizes: DataFrame) -> DataFrame:
    """(region, block, row): every pair of a region's texts meets in at least one block."""
    weight = regions.join(sizes, "row").groupBy("region").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_RUNS)).alias("parts"))
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return regions.join(weight, "region").select("region", "row", part.alias("part"), other.alias("other")).select(
        "region", "row", F.struct(F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")).alias("block"))


class Sets:
    """Sets of runs, held as numbers 0 to n - 1 for quick counts of what they share."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        self.start = np.cumsum(self.size) - self.size
        names, self.runs = np.unique(np.concatenate(sets), return_inverse=True)
        self.marks = np.zeros(len(names), np.int32)

    def shared(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """How many runs ``pivot`` shares with each of ``others``."""
        own = self.runs[self.start[pivot]:self.start[pivot] + self.size[pivot]]
        self.marks[own] = 1
        length = self.size[others]
        at = np.repeat(self.start[others] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        found = np.add.reduceat(self.marks[self.runs[at]], np.cumsum(length) - length) if len(others) else length
        self.marks[own] = 0
        return found


def link_near(sets: Sets, near: int = NEAR) -> np.ndarray:
    """Step 3: for each set the smallest place that links of at least ``near`` hundredths lead to."""
    parent = np.arange(len(sets.size))

    def union(pivot: int, others: np.ndarray, shared: np.ndarray) -> None:
        every = sets.size[pivot] + sets.size[others] - shared
        roots = np.unique(parent[np.append(others[100 * shared >= near * every], pivot)])
        if len(roots) > 1:
            parent[np.isin(parent, roots)] = roots[0]

    def join(cell: np.ndarray) -> None:
        if len(cell) > CELL_TEXTS:
            # Pivots spread over the cell; each text's distance to all of them.
            pivots = cell[np.linspace(0, len(cell) - 1, 4).astype(int)]
            shared = np.array([sets.shared(p, cell) for p in pivots])
            every = sets.size[pivots][:, None] + sets.size[cell] - shared
            for p, s in zip(pivots, shared):
                union(p, cell, s)
            distance = 1 - shared / every
            window = distance - distance.min(0) <= 2 * (1 - near / 100) + 1e-9
            if window.sum(1).max() <= 0.7 * len(cell):
                for inside in window:
                    join(cell[inside])
                return
        # Small, or too even for pivots to divide: compare in full, by rising size.
        cell = cell[np.argsort(sets.size[cell], kind="stable")]
        size = sets.size[cell]
        for i, pivot in enumerate(cell[:-1]):
            last = np.searchsorted(size, size[i] * 100 // near, "right")
            others = cell[i + 1:last]
            others = others[parent[others] != parent[pivot]]
            if len(others):
                union(pivot, others, sets.shared(pivot, others))

    join(np.arange(len(sets.size)))
    return parent


def _links(members: DataFrame) -> DataFrame:
    """Links (a, b) that tie together the near copies in each block of (region, block, row, text)."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        rows = block["row"].to_numpy()
        parent = link_near(Sets(list(shingle_sets(pa.array(block["text"], pa.large_string()), RUN_WORDS))))
        tied = np.flatnonzero(parent != np.arange(len(rows)))
        return pd.DataFrame({"a": rows[tied], "b": rows[parent[tied]]})

    return members.groupBy("region", "block").applyInPandas(compare, "a long, b long")


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """Per document: row (its number from ``number_rows``), doc_id, n_shingles, component_id.

    n_shingles counts distinct runs of five words (the whole text, if shorter).
    component_id is the smallest doc_id that links lead to.  Texts without words
    and null texts have no runs and are linked with nothing.  Documents are told
    apart by row, so null and repeated ids are fine; equal texts are one group.
    """
    rows, _ = number_rows(documents.select("doc_id", "text"), "row")
    sizes = staged(text_sizes(rows), "text-sizes")
    candidates = staged(_candidates(rows, sizes), "near-copy-candidates")
    small = candidates.count() * 64 <= BROADCAST_BYTES
    texts = staged(rows.select("row", "text").join(F.broadcast(candidates) if small else candidates, "row"), "near-copy-texts")
    blocks = staged(_blocks(_regions(_runs(texts, False), candidates), candidates), "near-copy-blocks")
    links = _links(blocks.join(texts.select("row", "text"), "row"))
    found = components(links)
    first = sizes.groupBy("print").agg(F.min("row").alias("node"))
    grouped = (sizes.where("size > 0").join(first, "print").join(found, "node", "left")
               .select("row", "doc_id", "size", F.coalesce("component", "node").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component").select(
        "row", "doc_id", F.col("size").alias("n_shingles"), "component_id", "component").union(
        sizes.where("size = 0").select("row", "doc_id", "size", "doc_id", "row"))


def near_copy_report(documents: DataFrame) -> DataFrame:
    """Size and near-copy group of every document."""
    return near_copy_groups(documents).select("doc_id", "n_shingles", "component_id")


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with only the first row of each group of near copies."""
    documents = with_fixed_rows(documents, "near-copy-documents")
    # A group's component is its smallest row.
    later = staged(near_copy_groups(documents).where("row != component").select("row"), "later-copies")
    name = "__row"
    return number_rows(documents, name)[0].join(later.withColumnRenamed("row", name), name, "left_anti").drop(name)
