"""Long words without spaces, repeated words and exact decoding of whole batches."""

from __future__ import annotations

import os
import random

import pytest

from ledger_recon.llm.pieces import PieceModel, SeenWords, with_piece_ids


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


def test_long_words_have_the_librarys_ids(model, path):
    from sentencepiece import SentencePieceProcessor

    library, draw = SentencePieceProcessor(model_file=path), random.Random(4)
    # Made-up runs of characters, without any meaning.
    alphabets = ["".join(map(chr, range(0x4E00, 0x5600))), "的一是不了人我在有他", "abcdefghij0123456789+/", "a", "éèñ漢🙂-"]
    for alphabet in alphabets:
        for size in (25, 300, 20_000 if len(alphabet) > 1000 else 1_000):
            text = "".join(draw.choices(alphabet, k=size))
            assert model.encode(text).tolist() == library.encode(text)


def test_words_seen_before_keep_their_ids(model):
    seen = SeenWords()
    texts = ["the cat  sat", None, "", "cat sat on the mat", "the▁cat"]
    alone = [model.encode(t).tolist() if t else [] for t in texts]
    for _ in range(2):
        ids, bounds = model.encode_all(texts, seen)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == alone


def test_table_of_odd_rows(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, " two  spaces ", "x"), (3, " two  spaces ", "x"), (4, "漢字" * 50_000, "x"), (5, "a\u0000b\n", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = with_piece_ids(table, model).collect()
    assert sorted((r.doc_id, r.decodes) for r in found if r.doc_id > 1) == [(2, True), (3, True), (3, True), (4, True), (5, True)]
    missing = next(r for r in found if r.doc_id == 1)
    assert (missing.ids, missing.n_ids, missing.decodes) == (None, None, None)
    assert with_piece_ids(table.limit(0), model).collect() == []
