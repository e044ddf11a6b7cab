"""Infilling: cuts and order by a plain rewrite of each text, and exact restoring."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledger_recon.llm.infilling import Infilling, fill_in_middle, restored_text

TEXTS = [None, "", "a", "naïve café 日本語 🙂 end", "<", "it holds <M> itself", "two\nlines\n", "x<P", "S>y", "word " * 20_000] + [
    f"text {i} <{i}> with ünits" for i in range(60)]


def by_hand(doc_id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_rewrite_and_restore_exactly(spark):
    rows = [(i, t, "psm", 7) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "psm", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, h1 int")
    found = fill_in_middle(documents)
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(r[0], r[1]) for r in rows)
    back = found.select("doc_id", restored_text(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted(map(tuple, back)) == sorted((r[0], r[1] or "") for r in rows)
    assert {r.form for r in found.collect()} == {"plain", "psm", "spm"}


def test_words_and_lines_are_never_cut(spark):
    text = "  one two\tthree\nfour five\n\nsix"
    documents = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    borders = {"word": {0, 2, 6, 10, 16, 21, 27, 30}, "line": {0, 16, 26, 27, 30}}
    for unit, allowed in borders.items():
        found = fill_in_middle(documents, Infilling(unit=unit, cut_percent=100, suffix_first_percent=0)).collect()
        for r in found:
            prefix = r.output[3:r.output.index("<S>")]
            assert len(prefix) in allowed and text.startswith(prefix)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
