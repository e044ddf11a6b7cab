"""Compresses vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Everything is exact.  Components are whole numbers, split into limbs so small
that a product of limb matrices stays below 2^53 and is exact in floating point.
The products are put together again as 64-bit integers, so distances, ties and
codebooks don't depend on how rows are spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.staging import staged

# Vectors compared with a codebook at a time.
BLOCK = 8_192


@dataclass(frozen=True)
class Compression:
    """Components count in steps of 1/``scale``; each of ``parts`` has a codebook of ``entries``."""

    scale: int = 1024
    parts: int = 4
    entries: int = 256
    rounds: int = 4


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as float matrices L0, L1, ... with values = L0 + L1 * 2^bits + ..., each below 2^bits in size."""
    found = []
    while True:
        if np.abs(values).max(initial=0) < 1 << bits:
            return [*found, values.astype(np.float64)]
        found.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner products of all rows of two int64 matrices, exact."""
    bits = (53 - max(1, left.shape[1]).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    lower = limbs(right, bits)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(lower):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(vectors: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest entry (the first of equals) and its squared distance."""
    codes, errors = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    own = (codebook * codebook).sum(1)
    for start in range(0, len(vectors), BLOCK):
        block = vectors[start:start + BLOCK]
        distance = own - 2 * exact_products(block, codebook)
        codes.append(distance.argmin(1))
        errors.append(distance[np.arange(len(block)), codes[-1]] + (block * block).sum(1))
    return np.concatenate(codes), np.concatenate(errors)


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors of one length as rows of floor(scale * x); fails where squared distances would outgrow a long."""
    sizes = np.diff(vectors.offsets.to_numpy())
    if len(set(sizes.tolist())) > 1:
        raise ValueError("vectors differ in length")
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() ** 2 * 4 * sizes[0] >= 2.0 ** 63:
        raise OverflowError("components are too large for exact squared distances")
    return scaled.astype(np.int64).reshape(len(vectors), -1)


def _moved(rows: DataFrame, books: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """The codebooks after one round: each used entry becomes the rounded-down mean of the parts nearest to it."""
    edges = np.cumsum([b.shape[1] for b in books])[:-1]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            if not len(batch):
                continue
            for part, book, sum_ in zip(np.split(whole_numbers(batch["vector"], scale), edges, axis=1), books, sums):
                codes = nearest(part, book)[0]
                order = np.argsort(codes)
                entry, first = np.unique(codes[order], return_index=True)
                sum_[entry, 0] += np.diff(first, append=len(part))
                sum_[entry, 1:] += np.add.reduceat(part[order], first)
        for i, sum_ in enumerate(sums):
            entry, at = np.nonzero(sum_)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i)), pa.array(entry), pa.array(at), pa.array(sum_[entry, at])],
                                             ["part", "entry", "place", "total"])

    totals = (rows.select("vector").mapInArrow(total, "part long, entry long, place long, total long")
              .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toPandas())  # no larger than the codebooks
    moved = []
    for i, book in enumerate(books):
        own = totals[totals["part"] == i]
        sums = np.zeros((len(book), book.shape[1] + 1), np.int64)
        sums[own["entry"].to_numpy(np.int64), own["place"].to_numpy(np.int64)] = own["total"]
        used = sums[:, 0] > 0
        book = book.copy()
        book[used] = sums[used, 1:] // sums[used, :1]
        moved.append(book)
    return moved


def fit_codebooks(vectors: DataFrame, how: Compression = Compression()) -> list[np.ndarray]:
    """One codebook for each part, from (vec_id, vector) with usable vectors of one length.

    Entries start as the parts of the vectors with the smallest ids.  A codebook
    has fewer entries where there are fewer vectors; without any there is none.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(how.entries).select("vector").toArrow()
    if not len(first):
        return []
    start = whole_numbers(first["vector"].combine_chunks(), how.scale)
    books = np.array_split(start, how.parts, axis=1)
    for _ in range(how.rounds):
        books = _moved(vectors, books, how.scale)
    return books


def encode(vectors: DataFrame, books: list[np.ndarray], how: Compression = Compression()) -> DataFrame:
    """(vec_id, label, codes, error): each part's entry as one byte or more in hex, and the squared distance to them."""
    edges = np.cumsum([b.shape[1] for b in books])[:-1]
    digits = max(2, len(f"{how.entries - 1:x}"))
    names = np.array([f"{i:0{digits}x}" for i in range(how.entries)], object)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.split(whole_numbers(batch["vector"], how.scale), edges, axis=1)
            found = [nearest(part, book) for part, book in zip(parts, books)]
            code = pc.binary_join_element_wise(*[pa.array(names[c], pa.string()) for c, _ in found], "")
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], code, pa.array(sum(e for _, e in found))],
                                             ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    if not books:
        return vectors.where("false").select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    return vectors.select("vec_id", "label", "vector").mapInArrow(assign, f"vec_id long, label {label}, code string, error long")


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in order, as decimal text."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress(embeddings: DataFrame, how: Compression = Compression()) -> DataFrame:
    """Per vector: vec_id, code, error, label_error (summed over all vectors of its label) and codebooks_sha256.

    Vectors that are null, or hold nulls or components that aren't finite, are
    left out.  Null labels count as one label.  Repeated rows are all kept.  An
    empty table gives no rows.  Vectors of different lengths are refused.
    """
    rows = staged(embeddings.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector")), "vectors")
    books = fit_codebooks(rows, how)
    coded = staged(encode(rows, books, how), "vector-codes")
    by_label = staged(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return (coded.join(by_label, coded["label"].eqNullSafe(by_label["of"]))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
