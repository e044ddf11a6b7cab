"""SentencePiece encoding and decoding, many words at a time.

The distinct words of a batch are encoded together, all words of one length in
one array.  At every position the hashes of the substrings that end there probe
the model's sorted piece keys, and the best piece that may follow what stands
before it is kept as a backpointer (Viterbi's algorithm).  For unigram models
"best" is the highest sum of scores.  For merge (BPE) models a piece may follow
another only if merging would leave the two apart; just one path through a word
has that property everywhere, and it is the model's own encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.batches import small_slices

SPACE = "▁"
# Bytes of text encoded together: more share more words, and take more memory.
BATCH_BYTES = 3 << 20
# Longer words are cut where no piece can join two characters.
LONG_WORD = 24
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNITS = re.compile(" +[^ ]*")


class Keys:
    """Sorted 64-bit keys with values, found through an index of their leading bits."""

    BITS = 20

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        lead = keys[order] >> np.uint64(64 - self.BITS)
        self.first = np.searchsorted(lead, np.arange(1 << self.BITS, dtype=np.uint64)).astype(np.int32)
        self.most = int(np.bincount(lead.astype(np.int64)).max())
        self.keys = np.append(keys[order], np.zeros(self.most, np.uint64))
        self.values = np.append(values[order], np.full(self.most, -1)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        at = self.first[keys >> np.uint64(64 - self.BITS)]
        found = np.full(keys.shape, -1, np.int32)
        for i in range(self.most):
            hit = self.keys[at + i] == keys
            found[hit] = self.values[(at + i)[hit]]
        return found


def _spread(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.uint64) * _STEP
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``values`` with the given starts and sizes in a row, and their bounds there."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def _extended(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hash of a substring that grows by one character."""
    return (hashes * np.uint64(0xBF58476D1CE4E5B9) + _spread(codes + 1)) ^ (hashes >> np.uint64(29))


class SeenWords:
    """The ids of words encoded so far; it starts anew once it has grown large."""

    MOST_IDS = 1 << 20

    def __init__(self):
        self.number: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, words: list[str], ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.starts, self.sizes = np.append(self.starts, starts + len(self.ids)), np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids)

    def trimmed(self) -> SeenWords:
        return self if len(self.ids) < self.MOST_IDS else SeenWords()


class PieceModel:
    """A SentencePiece vocabulary: ``pieces`` and ``scores`` by id, with byte pieces such as <0x0A>."""

    def __init__(self, pieces: list[str], scores: list[float]):
        self.pieces = pieces
        ids = {p: i for i, p in enumerate(pieces)}
        self.bytes = np.array([ids[f"<0x{b:02X}>"] for b in range(256)])
        self.space = ids[SPACE]
        self.space_runs = {len(p): i for p, i in ids.items() if not p.strip(SPACE)}
        special = {i for i, p in enumerate(pieces) if re.fullmatch(r"<.+>", p) or (len(p) > 1 and i in self.space_runs.values())}
        usable = {p: i for p, i in ids.items() if i not in special and p}
        self.longest = max(map(len, usable))
        self.scores = np.array(scores)
        self.lookup = Keys(*self._hashed(usable))
        ranked = [scores[i] for p, i in usable.items() if len(p) > 1]
        self.merges = all(s == int(s) for s in ranked) and len(set(ranked)) == len(ranked)
        if self.merges:
            self._learn_merges(usable)
        joined = {p[i:i + 2] for p in usable for i in range(len(p) - 1)}
        self.joinable = np.array(sorted(ord(a) << 32 | ord(b) for a, b in joined), np.int64)
        self.text = [bytes([int(p[3:5], 16)]) if i in set(self.bytes) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a .model file (on the driver only: the vocabulary travels with the job)."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids])

    @staticmethod
    def _hashed(pieces: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        keys = []
        for p in pieces:
            h = np.zeros(1, np.uint64)
            for c in p:
                h = _extended(h, np.array([ord(c)]))
            keys.append(h[0])
        return np.array(keys), np.array(list(pieces.values()))

    def _learn_merges(self, usable: dict[str, int]) -> None:
        """Each piece's turn among the merges, and the two halves it is merged from."""
        turn, left, right = (np.full(len(self.pieces) + 1, -1, np.int64) for _ in range(3))
        joined = {}
        for p, i in usable.items():
            if len(p) > 1:
                turn[i] = -self.scores[i]
            for cut in range(1, len(p)):
                a, b = usable.get(p[:cut]), usable.get(p[cut:])
                if a is not None and b is not None:
                    joined[a, b] = i
        self.turn, self.left, self.right = turn, left, right
        pairs = np.array(list(joined), np.uint64).reshape(-1, 2)
        self.joined = Keys(_spread(pairs[:, 0] << np.uint64(20) | pairs[:, 1]), np.array(list(joined.values())))
        for size in range(2, self.longest + 1):
            halves = [(i, a, b) for (a, b), i in joined.items() if len(self.pieces[i]) == size]
            if halves:
                i, a, b = np.array(halves).T
                whole = ((left[a] >= 0) | (turn[a] < 0)) & ((left[b] >= 0) | (turn[b] < 0))
                i, a, b = i[whole], a[whole], b[whole]
                kept = self.stay_apart(a, b, turn[i])
                left[i[kept]], right[i[kept]] = a[kept], b[kept]

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves a border between neighbours ``a`` and ``b`` (up to the turn ``until``).

        Goes back in time: whichever side was merged last is taken apart, and the
        halves at the border must not have had an earlier turn to merge.
        """
        apart = np.ones(len(a), bool)
        live = np.arange(len(a))
        until = np.full(len(a), 1 << 40) if until is None else until
        while len(live):
            both = self.joined.find(_spread(a.astype(np.uint64) << np.uint64(20) | b.astype(np.uint64)))
            met = (both >= 0) & (self.turn[both] < until)
            apart[live[met]] = False
            more = ~met & ((self.turn[a] >= 0) | (self.turn[b] >= 0))
            live, a, b = live[more], a[more], b[more]
            first = self.turn[a] > self.turn[b]
            # Of equal merges the one further left comes first.
            until = np.where(first, self.turn[a], self.turn[b] + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return apart

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the bounds of each; a word has a space mark at its start only."""
        if not any(len(w) > LONG_WORD for w in words):
            return self._encode_parts(words)
        parts, bounds = [], [0]
        for word in words:
            parts += self.parts(word) if len(word) > LONG_WORD else [word]
            bounds.append(len(parts))
        ids, at = self._encode_parts(parts)
        return ids, at[bounds]

    def parts(self, word: str) -> list[str]:
        """A word cut between characters that stand side by side in no piece; its encoding is that of the parts in a row."""
        codes = np.frombuffer(word.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        pairs = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.joinable, pairs), len(self.joinable) - 1)
        cuts = (np.flatnonzero(self.joinable[at] != pairs) + 1).tolist() if len(self.joinable) else range(1, len(word))
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _encode_parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
            size = lengths[group[0]]
            for part in np.array_split(group, max(1, len(group) * size >> 19)):
                codes = np.frombuffer("".join([words[i] for i in part]).encode("utf-32-le", "replace"), np.uint32)
                found, count = self._encode_equal(codes.reshape(-1, size).astype(np.int64))
                ids.append(found)
                counts.append(count)
        by_length = np.concatenate(counts)
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(by_length) - by_length
        sizes = np.empty(len(words), np.int64)
        sizes[order] = by_length
        return _gathered(np.concatenate(ids), starts, sizes)

    def _encode_equal(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, size = codes.shape
        none = len(self.pieces)  # stands for a character outside the vocabulary
        last = np.full((size + 1, rows), none, np.int32)
        back = np.ones((size + 1, rows), np.int32)
        best = np.zeros((size + 1, rows))
        recent: list[np.ndarray] = []  # hashes of the substrings from each of the latest starts
        for end in range(1, size + 1):
            recent = [np.zeros(rows, np.uint64), *recent][:self.longest]
            recent = [_extended(h, codes[:, end - 1]) for h in recent]
            open_ = np.arange(rows)
            score = np.full(rows, -np.inf)
            for length in range(len(recent), 0, -1):
                ids = self.lookup.find(recent[length - 1][open_])
                at, ids = open_[ids >= 0], ids[ids >= 0]
                before = last[end - length][at]
                if self.merges:
                    fits = (self.left[ids] >= 0) | (self.turn[ids] < 0)
                    inner = fits & (before != none) if end > length else np.zeros(len(at), bool)
                    fits[inner] = self.stay_apart(before[inner].astype(np.int64), ids[inner].astype(np.int64))
                else:
                    total = best[end - length][at] + self.scores[ids]
                    fits = total > score[at]
                    score[at[fits]] = total[fits]
                last[end, at[fits]], back[end, at[fits]] = ids[fits], length
                if self.merges and fits.any():
                    open_ = np.setdiff1d(open_, at[fits], assume_unique=True)
            unknown = np.isneginf(score)
            best[end] = np.where(unknown, best[end - 1] + self.scores.min() - 10, score)
        return self._paths(codes, last, back)

    def _paths(self, codes: np.ndarray, last: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the backpointers of all words at once; unknown characters become their bytes."""
        rows, size = codes.shape
        at, chosen = np.full(rows, size), np.full((rows, size), -1, np.int32)
        live = np.arange(rows)
        while len(live):
            here = at[live]
            chosen[live, here - 1] = last[here, live]
            at[live] = here - back[here, live]
            live = live[at[live] > 0]
        kept = chosen >= 0
        ids, row = chosen[kept], np.nonzero(kept)[0]
        strange = np.flatnonzero(ids == len(self.pieces))
        if len(strange):
            each, which = np.unique(codes[kept][strange], return_inverse=True)
            spelled = [self.bytes[list(chr(c).encode("utf-8", "replace"))] for c in each]
            sizes = np.ones(len(ids), np.int64)
            sizes[strange] = np.array([len(b) for b in spelled])[which]
            row = np.repeat(row, sizes)
            starts = np.arange(len(ids))
            spelled_at = np.cumsum([0, *map(len, spelled)])
            starts[strange] = len(ids) + spelled_at[which]
            ids = _gathered(np.concatenate([ids, *spelled]), starts, sizes)[0]
        return ids.astype(np.int32), np.bincount(row, minlength=rows)

    def _space_run(self, count: int) -> list[int]:
        """The ids of ``count`` spaces in a row: the leftmost two pieces that can merge do so first."""
        most = max(self.space_runs)
        runs = [1] * (count % most)
        i = 0
        while i < len(runs) - 1:
            if runs[i] + runs[i + 1] in self.space_runs:
                runs[i:i + 2] = [runs[i] + runs[i + 1]]
                i = 0
            else:
                i += 1
        return [self.space_runs[r] for r in [most] * (count // most) + runs]

    def encode_all(self, texts: list[str | None], seen: SeenWords | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each; they are those of the model's own library.

        A null text has no ids.  A space mark in the text itself (U+2581) is
        spelled out in bytes, so that decoding gives back exactly the same text.
        Words in ``seen`` aren't encoded again; new ones are added to it.
        """
        seen = SeenWords() if seen is None else seen
        units = [_UNITS.findall(" " + t) if t else [] for t in texts]
        every = [u for text in units for u in text]
        new = [u for u in dict.fromkeys(every) if u not in seen.number]
        ids, bounds = self.encode_words([SPACE + u.lstrip(" ").replace(SPACE, "") for u in new])
        starts, sizes = bounds[:-1].copy(), np.diff(bounds)
        extra, size = [ids], len(ids)
        for i, u in enumerate(new):
            if u[1:2] == " " or SPACE in u:
                own = self._spelled(u, ids[bounds[i]:bounds[i + 1]])
                starts[i], sizes[i] = size, len(own)
                extra.append(own)
                size += len(own)
        seen.add(new, np.concatenate(extra), starts, sizes)
        which = np.fromiter(map(seen.number.__getitem__, every), np.int64, len(every))
        flat, at = _gathered(seen.ids, seen.starts[which], seen.sizes[which])
        return flat, at[np.cumsum([0, *map(len, units)])]

    def _spelled(self, unit: str, ids: np.ndarray) -> np.ndarray:
        """The ids of a word after several spaces or with written space marks; ``ids`` has neither."""
        word = unit.lstrip(" ")
        if SPACE in word:
            first, *rest = word.split(SPACE)
            parts = [self.encode_words([SPACE + first])[0]]
            for part in rest:
                parts += [self.bytes[list(SPACE.encode())], self.encode_words([part] if part else [])[0]]
            ids = np.concatenate(parts)
        spaces = len(unit) - len(word) - 1
        if spaces:  # a space that no piece of the word takes up joins the run before it
            alone = ids[0] == self.space
            ids = np.concatenate([self._space_run(spaces + alone), ids[int(alone):]])
        return ids.astype(np.int32)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space mark that every text starts with."""
        return b"".join([self.text[i] for i in ids])[1:].decode("utf-8", "replace")

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The UTF-8 texts of many lists of ids; null for null."""
        spelled = pa.ListArray.from_arrays(ids.offsets, pa.array(self.text, pa.binary()).take(ids.values), mask=ids.is_null())
        return pc.binary_replace_slice(pc.binary_join(spelled, b""), 0, 1, b"")


def with_piece_ids(documents: DataFrame, model: PieceModel, name: str = "ids", *, checked: bool = True) -> DataFrame:
    """Per document: doc_id, ``name`` (its piece ids) and n_ids; if ``checked``, also whether they decode to the very text.

    A null text has null ids; an empty one has none.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenWords()
        for batch in small_slices(batches, "text", BATCH_BYTES):
            texts, seen = batch["text"], seen.trimmed()
            ids, bounds = model.encode_all(texts.to_pylist(), seen)
            missing = texts.is_null().to_numpy(zero_copy_only=False)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32(), mask=np.append(missing, False)), pa.array(ids))
            columns = {"doc_id": batch["doc_id"], name: lists, "n_ids": pa.array(np.diff(bounds), pa.int64(), mask=missing)}
            if checked:
                columns["decodes"] = pc.equal(model.decode_all(lists), texts.cast(pa.binary()))
            yield pa.RecordBatch.from_pydict(columns)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, f"doc_id long, `{name}` array<int>, n_ids long" + ", decodes boolean" * checked)
