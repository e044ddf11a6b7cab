"""Rewrites documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at two places that its id decides,
and the pieces are put in another order behind marks.  Whole batches of texts go
through Arrow's own functions: texts become lists of units, the units are
flattened with the number of their text, sorted into the three pieces by their
place in it, and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.batches import small_slices

PLAIN, PSM, SPM = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("character", "word", "line")


@dataclass(frozen=True)
class Infilling:
    """How often texts are cut, where, and which order the pieces take (shares in percent)."""

    seed: int = 1
    unit: str = "character"
    cut_percent: int = 90
    suffix_first_percent: int = 20


def draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2^32 that only the seed and the document's id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Each text as the list of its units; a word or a line keeps the white space behind it."""
    texts = pa.concat_arrays([texts.fill_null("")])
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1]]
    if unit == "character":
        begins = (data & 0xC0) != 0x80
    else:
        space = data == 10 if unit == "line" else (data == 32) | ((data >= 9) & (data <= 13))
        begins = np.zeros(len(data), bool)
        begins[1:] = space[:-1] & (~space[1:] if unit == "word" else True)
        begins[ends[:-1][ends[:-1] < ends[1:]]] = True
    starts = np.flatnonzero(begins)
    starts = starts[starts >= ends[0]]
    bounds = np.append(starts, ends[-1]).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends).astype(np.int32)), units)


def cut_texts(lists: pa.ListArray, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of every text: its units up to ``first``, up to ``second``, and the rest."""
    parents, units = pc.list_parent_indices(lists), pc.list_flatten(lists)
    starts = lists.offsets.slice(0, len(lists))
    ordinals = pc.subtract(pa.array(np.arange(len(units))), pc.take(starts, parents))
    after_first = pc.greater_equal(ordinals, pc.take(first, parents))
    after_second = pc.greater_equal(ordinals, pc.take(second, parents))
    pieces = []
    for role in (pc.invert(after_first), pc.and_not(after_first, after_second), after_second):
        sizes = np.bincount(pc.filter(parents, role).to_numpy(), minlength=len(lists))
        bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(bounds, pc.filter(units, role)), ""))
    return pieces


def fill_in_middle(documents: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """Per document: doc_id, n_units, form, prefix_units, middle_units and output, the rewritten text.

    Form ``psm`` is prefix, suffix, middle behind their marks; ``spm`` starts with
    the suffix; ``plain`` is the text as it was, with null cuts.  Empty texts and
    texts that hold a mark themselves stay plain.  A null text counts as empty.
    The same id and text always give the same output, so repeated rows agree.
    """
    if how.unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            texts = batch["text"].fill_null("")
            lists = split_units(texts, how.unit)
            count = pc.list_value_length(lists).cast(pa.int64())
            places = [pa.array(batch[h].to_numpy() % (count.to_numpy() + 1)) for h in ("h1", "h2")]
            first, second = pc.min_element_wise(*places), pc.max_element_wise(*places)
            marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE)))
            plain = pc.or_(pc.or_(marked, pc.equal(count, 0)), pa.array(batch["h3"].to_numpy() % 100 >= how.cut_percent))
            suffix_first = pa.array(batch["h4"].to_numpy() % 100 < how.suffix_first_percent)
            prefix, middle, suffix = cut_texts(lists, first, second)
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            none = pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], count,
                pc.if_else(plain, PLAIN, pc.if_else(suffix_first, SPM, PSM)),
                pc.if_else(plain, none, first), pc.if_else(plain, none, pc.subtract(second, first)),
                pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)),
            ], ["doc_id", "n_units", "form", "prefix_units", "middle_units", "output"])

    drawn = [h.alias(f"h{i}") for i, h in enumerate(draws(how.seed, F.col("doc_id")), 1)]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *drawn).mapInArrow(
        rewrite, "doc_id long, n_units long, form string, prefix_units long, middle_units long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an ``output`` of ``fill_in_middle`` was made from."""
    psm = F.regexp_replace(output, f"(?s)\\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)\\z", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)\\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)\\z", "$2$3$1")
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)
