"""Packs documents' token ids into rows of one length for training.

Documents longer than a row are cut into row-sized parts, and nothing is lost.
Parts are placed longest first, each into the open row with the least room that
still holds it (best fit decreasing); a segment tree over the room left finds
that row.  Packing runs inside each task over a bounded number of ids at a time,
so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_IDS = 4_096
BUFFER_IDS = 4_000_000
# Byte-level ids: 0 pads, 1 ends a document, and byte b is b + 3.
PAD, END, FIRST_BYTE = 0, 1, 3
PACKED_FIELDS = ("pack_id long, ids binary, n_ids int, cumulative_lengths array<int>, position_resets array<int>, "
                 "doc_ids array<long>, part_starts array<long>")


class RoomTree:
    """Open rows by the room they have left, with a segment tree over the amounts of room in use."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def put(self, row: int, room: int) -> None:
        self.rows.setdefault(room, []).append(row)
        at = room + self.leaves
        while at and not self.used[at]:
            self.used[at] = 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (row, room) of the fullest row with room for ``need``."""
        at = need + self.leaves
        while not self.used[at]:
            while at & 1:  # a right child: everything to its right lies further up
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.used[2 * at] else 2 * at + 1
        room = at - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.used[at] = 0
            while at > 1 and not self.used[at ^ 1]:
                at >>= 1
                self.used[at] = 0
        return row, room


def best_fit(sizes: np.ndarray, room: int) -> list[list[int]]:
    """The parts (places in ``sizes``) that go into each row of ``room`` ids."""
    rows: list[list[int]] = []
    tree = RoomTree(room)
    for part in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[part])
        row, left = tree.take(size) or (len(rows), room)
        if row == len(rows):
            rows.append([])
        rows[row].append(part)
        if left > size:
            tree.put(row, left - size)
    return rows


def pack(documents: Iterator[tuple[int | None, np.ndarray]], room: int, first_pack: int,
         width: type = np.uint16) -> Iterator[dict]:
    """Packed rows of ``room`` ids of one ``width`` from (doc_id, ids)."""
    parts: list[tuple[int | None, int, np.ndarray]] = []
    held = 0

    def packed() -> Iterator[dict]:
        nonlocal first_pack
        for row in best_fit(np.array([len(p[2]) for p in parts], np.int64), room):
            chosen = [parts[i] for i in row]
            bounds = np.cumsum([0, *(len(p[2]) for p in chosen)]).tolist()
            ids = np.full(room, PAD, width)
            ids[:bounds[-1]] = np.concatenate([p[2] for p in chosen])
            yield {"pack_id": first_pack, "ids": ids.tobytes(), "n_ids": bounds[-1], "cumulative_lengths": bounds,
                   "position_resets": bounds[:-1], "doc_ids": [p[0] for p in chosen], "part_starts": [p[1] for p in chosen]}
            first_pack += 1

    for doc_id, ids in documents:
        for start in range(0, len(ids), room):
            parts.append((doc_id, start, ids[start:start + room]))
            held += len(parts[-1][2])
            if held >= BUFFER_IDS:
                yield from packed()
                parts, held = [], 0
    yield from packed()


def byte_ids(text: str | None) -> np.ndarray:
    """Byte-level ids of a text and the end mark; a null text is an empty document."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    return np.append(data.astype(np.uint16) + FIRST_BYTE, np.uint16(END))


def pack_documents(documents: DataFrame, room: int = ROW_IDS, ids_column: str | None = None) -> DataFrame:
    """Rows of ``room`` ids from the texts of ``documents``, or from token ids in the array ``ids_column``.

    ``ids`` is one row of the id matrix, as little-endian 16-bit numbers, padded
    with 0 after n_ids.  Documents start at ``position_resets``, where positions
    count from 0 again; ``cumulative_lengths`` adds the end.  ``doc_ids`` and
    ``part_starts`` say which document, and from which of its ids on, each part
    is.  Null and empty texts are packed as a lone end mark.  Given token ids are
    packed as they are, as 32-bit numbers; documents without any take no room.
    """
    width = np.uint32 if ids_column else np.uint16

    def ids_of(value: pa.Scalar) -> np.ndarray:
        if ids_column is None:
            return byte_ids(value.as_py())
        return value.values.to_numpy(zero_copy_only=False).astype(width) if value.is_valid else np.empty(0, width)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((d.as_py(), ids_of(c)) for b in batches for d, c in zip(b["doc_id"], b["content"]))
        schema = pa.schema([("pack_id", pa.int64()), ("ids", pa.binary()), ("n_ids", pa.int32()),
                            ("cumulative_lengths", pa.list_(pa.int32())), ("position_resets", pa.list_(pa.int32())),
                            ("doc_ids", pa.list_(pa.int64())), ("part_starts", pa.list_(pa.int64()))])
        waiting = []
        for row in pack(texts, room, TaskContext.get().partitionId() << 33, width):
            waiting.append(row)
            if len(waiting) == 512:
                yield pa.RecordBatch.from_pylist(waiting, schema)
                waiting = []
        yield pa.RecordBatch.from_pylist(waiting, schema)

    return documents.select(F.col("doc_id").cast("long"), F.col(ids_column or "text").alias("content")).mapInArrow(rows, PACKED_FIELDS)
