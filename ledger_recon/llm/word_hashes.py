"""Hashes of words and word sequences, computed for a whole column of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Space and the control characters 9 to 13 stand between words; A to Z count as a to z.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(5)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PART = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``texts``, and where each text's words start and end.

    The words of text i are ``hashes[bounds[i]:bounds[i + 1]]``; a null text has none.
    """
    texts = pa.array(texts.fill_null("")).cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data, ends = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]], ends - ends[0]
    word = ~_IS_SPACE[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    inner = ends[(ends > 0) & (ends < len(data))]  # words don't run on into the next text
    begins[inner] = word[inner]
    stops[inner - 1] = word[inner - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    powers = np.multiply.accumulate(np.full(int((stops - starts).max()), _BASE))
    hashes, first = [], 0
    while first < len(starts):  # about a megabyte at a time, however long a text is
        last = max(first + 1, int(np.searchsorted(stops, starts[first] + _PART)))
        part = slice(starts[first], stops[last - 1])
        here = word[part]
        lengths = stops[first:last] - starts[first:last]
        offsets = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum(), dtype=np.int32) - np.repeat(offsets.astype(np.int32), lengths)
        hashes.append(_mixed(np.add.reduceat(_BYTE[data[part][here]] * powers[within], offsets)))
        first = last
    return np.concatenate(hashes), bounds


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words; with fewer words, of the whole sequence."""
    length = min(length, len(words))
    if not length:
        return words
    total = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        total += words[i:len(words) - length + 1 + i] * _PLACE[i]
    return _mixed(total)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``length`` words, as sorted hashes."""
    words, bounds = hash_words(texts)
    runs = hash_runs(words, length) if len(words) >= length else words[:0]
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= length:
            own = np.sort(runs[start:end - length + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            yield hash_runs(words[start:end], length)
