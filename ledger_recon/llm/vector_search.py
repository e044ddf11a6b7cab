"""Exact top-k search by inner product over a vector-approximation file.

Vectors are stored in blocks, each twice: as coarse cells of a few bits and
exactly.  A query first scans a block's cells, which bound every vector's score
from both sides; it then reads exact vectors in the order of their upper bounds
until the k-th best exact score beats every bound left.  Each block reports its
best k, and the best k of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
# Cells keep this many leading bits of the largest component in their block.
CELL_BITS = 5
BLOCK_ROWS = 8_192
QUERIES_AT_ONCE = 512
BLOCK_FIELDS = ("block long, dims int, shift int, ids binary, cells binary, exact binary, "
                "query_places binary, query_ids binary, queries binary")
# Queries of many blocks together; ``homes`` are the blocks they come from.
QUERY_FIELDS = "dims int, homes binary, query_places binary, query_ids binary, queries binary"
FOUND_FIELDS = "query_block long, query_place int, query_id long, vec_id long, score long"


def pack_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors of one length, from rows (id long, vector array<double>, asks boolean)."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = TaskContext.get().partitionId() << 32
        waiting: dict[int, list[tuple[int, np.ndarray, bool]]] = {}

        def block(dims: int) -> pd.DataFrame:
            nonlocal made
            ids, parts, asks = zip(*waiting.pop(dims))
            scaled = np.floor(np.stack(parts) * SCALE)
            if np.abs(scaled).max() >= 2.0**63:
                raise OverflowError("a vector's component does not fit into 64 bits")
            exact = scaled.astype(np.int64)
            shift = max(0, int(np.abs(exact).max()).bit_length() - CELL_BITS)
            asked = np.flatnonzero(asks)
            made += 1
            return pd.DataFrame([(made, dims, shift, np.array(ids, np.int64).tobytes(),
                                  (exact >> shift).astype(np.int8).tobytes(), exact.tobytes(),
                                  asked.tobytes(), np.array(ids, np.int64)[asked].tobytes(), exact[asked].tobytes())],
                                columns=[f.split()[0] for f in BLOCK_FIELDS.split(", ")])

        for batch in batches:
            for i, v, asks in zip(batch["id"], batch["vector"], batch["asks"]):
                waiting.setdefault(len(v), []).append((i, np.asarray(v, np.float64), asks))
                if len(waiting[len(v)]) == BLOCK_ROWS:
                    yield block(len(v))
        for dims in list(waiting):
            yield block(dims)

    return vectors.mapInPandas(pack, BLOCK_FIELDS)


def pack_queries(blocks: DataFrame) -> DataFrame:
    """The queries of all blocks in full blocks of their own, so that few pairs of blocks need to meet."""
    asking = blocks.where(F.length("queries") > 0).select("block", "dims", "query_places", "query_ids", "queries")
    count = (asking.agg(F.sum(F.length("query_places"))).first()[0] or 0) // 8

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[bytes, ...]]] = {}

        def joined(dims: int) -> pd.DataFrame:
            return pd.DataFrame([(dims, *(b"".join(part) for part in zip(*waiting.pop(dims))))],
                                columns=[f.split()[0] for f in QUERY_FIELDS.split(", ")])

        for batch in batches:
            for row in batch.itertuples():
                home = np.full(len(row.query_places) // 8, row.block, np.int64).tobytes()
                held = waiting.setdefault(row.dims, [])
                held.append((home, row.query_places, row.query_ids, row.queries))
                if sum(len(h[0]) for h in held) >= 8 * BLOCK_ROWS:
                    yield joined(row.dims)
        for dims in list(waiting):
            yield joined(dims)

    return asking.repartition(max(1, ceil(count / BLOCK_ROWS))).mapInPandas(pack, QUERY_FIELDS)


def scores_of(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of 64-bit integers; fails if one does not fit into 64 bits."""
    scores = vectors @ query
    for i in np.flatnonzero(np.abs(vectors.astype(np.float64)) @ np.abs(query.astype(np.float64)) >= 2.0**62):
        score = sum(int(x) * int(y) for x, y in zip(vectors[i], query))
        if not -(2**63) <= score < 2**63:
            raise OverflowError("a score does not fit into 64 bits")
    return scores


def best_in_block(queries: np.ndarray, cells: np.ndarray, shift: int, exact: np.ndarray,
                  ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places and scores of its best ``k`` vectors (ties: smaller id).

    ``own`` holds the query's own place in this block, or -1.
    """
    q, width = queries.astype(np.float64), 1 << shift
    low = width * (q @ cells.T.astype(np.float64)) + (width - 1) * np.minimum(q, 0).sum(1)[:, None]
    spread = (width - 1) * np.abs(q).sum(1)
    slack = 2.0**-50 * (q.shape[1] + 8) * np.abs(q).sum(1) * (width << CELL_BITS)  # rounding of very large sums
    for n in range(len(q)):
        bound = low[n] + spread[n] + slack[n]
        left = len(bound)
        if own[n] >= 0:
            bound[own[n]], left = -np.inf, left - 1
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        chunk = 4 * k
        while left and (len(scores) < k or bound.max() >= scores[-1]):
            # The next vectors by upper bound; those already read are at minus infinity.
            chunk = min(chunk, left)
            take = np.argpartition(-bound, chunk - 1)[:chunk]
            places = np.append(places, take)
            scores = np.append(scores, scores_of(exact[take], queries[n]))
            best = np.lexsort((ids[places], -scores))[:k]
            places, scores = places[best], scores[best]
            bound[take] = -np.inf
            left, chunk = left - chunk, chunk * 4
        yield places, scores


def top_k(vectors: DataFrame, k: int, is_query: Column, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    Components count as floor(256 * x).  Every row but the query's own is a
    candidate, rows with the same id or the same vector included; ties go to
    the smaller id.  Null and empty vectors, vectors with a null or non-finite
    component and rows without an id take no part, and vectors of different
    lengths are never compared.  An empty table gives an empty result.  A score
    that doesn't fit into 64 bits is an error.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    blocks = pack_blocks(vectors.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & usable).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))).checkpoint()
    # The stated query set goes to all rows, block by block.  The broadcast side
    # has two numbers for each block of up to BLOCK_ROWS vectors.
    pairs = pack_queries(blocks).join(F.broadcast(blocks.select("block", "dims")), "dims").drop("dims").join(
        blocks.drop("query_places", "query_ids", "queries"), "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                ids, homes, places, asked = (np.frombuffer(x, np.int64) for x in (p.ids, p.homes, p.query_places, p.query_ids))
                exact, queries = (np.frombuffer(x, np.int64).reshape(-1, p.dims) for x in (p.exact, p.queries))
                cells = np.frombuffer(p.cells, np.int8).reshape(-1, p.dims)
                own = np.where(homes == p.block, places, -1)
                for start in range(0, len(own), QUERIES_AT_ONCE):
                    part = slice(start, start + QUERIES_AT_ONCE)
                    at, scores = zip(*best_in_block(queries[part], cells, p.shift, exact, ids, own[part], k))
                    found = [len(a) for a in at]
                    yield pd.DataFrame({
                        "query_block": np.repeat(homes[part], found), "query_place": np.repeat(places[part], found),
                        "query_id": np.repeat(asked[part], found), "vec_id": ids[np.concatenate(at)], "score": np.concatenate(scores)})

    best = Window.partitionBy("query_block", "query_place").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(search, FOUND_FIELDS).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
