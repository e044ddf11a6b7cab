"""The llm operators on small made-up rows, against brute force or an exact round trip."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledger_recon.llm import (
    contamination,
    disclosure,
    near_copies,
    packing,
    quality,
    shards,
    transcripts,
    vector_search,
)
from ledger_recon.llm.components import components

DOCUMENT = "doc_id long, text string, source string, row long"


def texts(count: int, words: int, seed: int = 0) -> list[str]:
    """Made-up texts of random words."""
    pick = random.Random(seed)
    return [" ".join(f"w{pick.randrange(5000)}" for _ in range(words)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null and empty texts, repeated and missing ids, a clashing column name, one very long text."""
    rows = [(1, None), (2, ""), (2, ""), (None, "one two"), (3, "one two"), (3, " \n\t "), (4, "x" * 50_000), (5, "a b " * 20_000)]
    return spark.createDataFrame([(i, t, "s", 7) for i, t in rows], DOCUMENT)


def test_near_copies_match_all_pairs(spark):
    pick, rows = random.Random(3), []
    for base in texts(12, 60, seed=1):
        for _ in range(12):
            words = base.split()
            for _ in range(pick.randrange(5)):
                words[pick.randrange(60)] = f"new{pick.randrange(10**6)}"
            rows.append(" ".join(words[pick.randrange(3):]))
    rows += ["a b", "A  B", "c"]
    sets = []
    for text in rows:
        words = text.lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in range(len(rows))):
            break
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = near_copies.near_copy_report(documents).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_pivots_lose_no_link():
    pick = np.random.default_rng(0)
    bases = [pick.integers(0, 2**40, 80, dtype=np.uint64) for _ in range(30)]
    sets = [np.unique(np.append(pick.choice(b, 76, replace=False), pick.integers(0, 2**40, 4, dtype=np.uint64)))
            for b in bases for _ in range(8)]
    found = near_copies.link_near(near_copies.Sets(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 75 * (len(a) + len(b) - both):
                assert found[i] == found[j]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 800)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(chain).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 800: 800, 900: 800}


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = spark.range(1003).withColumn("shard", F.lit("old"))
    first, again = (shards.shard_rows(rows, 7, seed=5).orderBy("id").collect() for _ in range(2))
    assert first == again
    slots = defaultdict(list)
    for row in first:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {143, 144}


def test_top_k_matches_brute_force(spark):
    pick = np.random.default_rng(2)
    vectors = np.vstack([pick.normal(size=(300, 16)), np.ones((40, 16)), np.zeros((5, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [float("nan")] * 16), (1100, [1.0, 2.0])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 5, F.col("vec_id") % 50 == 0)
    scaled = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, len(vectors), 50):
        order = sorted((-int(s), i) for i, s in enumerate(scaled @ scaled[q]) if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(order)]
    assert sorted(map(tuple, found.collect())) == expected


def test_large_components_are_ranked_exactly(spark):
    rows = [(0, [1e6, 1.0]), (1, [3e5, 0.0]), (2, [4e5, 0.0]), (3, [5e5, -2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(table, 3, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [
        (3, 65536 * (5 * 10**11 - 2)), (2, 65536 * 4 * 10**11), (1, 65536 * 3 * 10**11)]
    with pytest.raises(OverflowError):
        vector_search.scores_of(np.array([[2**40, 0]]), np.array([2**40, 1]))


def test_first_copies_stay_without_gathering_groups(spark, monkeypatch):
    plans, write = {}, near_copies.staged

    def noted(table, job):
        plans[job] = table._jdf.queryExecution().optimizedPlan().toString()
        return write(table, job)

    monkeypatch.setattr(near_copies, "staged", noted)
    base = texts(3, 60, seed=15)
    rows = [(i, base[i % 3] + (f" end{i}" if i > 5 else "")) for i in range(12)]
    kept = near_copies.keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]
    assert "windowspecdefinition(component" not in plans["later-copies"]


def test_benchmark_phrases_are_found_in_place(spark):
    item = "Alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima"
    documents = spark.createDataFrame([
        (1, f"intro {item.upper()}! end"), (2, " ".join(item.split()[:9])), (3, "short ITEM"), (4, " ".join(reversed(item.split()[:10]))),
    ], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (9, item), (7, "short item"), (8, "absent words")], "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination.benchmark_matches(documents, benchmark).collect()}
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) for i in (1, 2, 3, 4)] == [
        (14, 12, ["10", "9"]), (9, 0, []), (2, 2, ["7"]), (10, 0, [])]
    assert found[4]["near_items"] == ["10", "9"]


def test_personal_data_places_match_python(spark):
    # Made-up addresses and numbers.
    rows = ["a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 é😀 x@y.z", "+44 20 (7946) 0958-, 4111 1111 1111 1111, 4111-1111-1111-1112", "a@" * 50 + "b.c"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    found = spark.createDataFrame([(t,) for t in rows], "text string").select(disclosure.personal_data(F.col("text")).alias("s")).collect()
    for text, row in zip(rows, found):
        assert [(s["start"], s["end"]) for s in row["s"] if s["kind"] == "email"] == [m.span() for m in email.finditer(text)]
    assert [s["kind"] for s in found[0]["s"]] == ["email"] * 3 + ["ip"] * 2
    assert [(s["kind"], s["value"]) for s in found[1]["s"]] == [
        ("card", "4111 1111 1111 1111"), ("phone", "+44 20 (7946) 0958")]


def test_words_that_reveal_a_value_are_removed(spark):
    # A made-up person whose name only ever stands beside their address.
    other = texts(60, 12, seed=4)
    rows = [(i, f"{other[i]} asked Quillon at quill@example.org about {other[i + 6]}") for i in range(6)]
    rows += [(i, f"{other[i]} asked others at the meeting about {other[i - 5]}") for i in range(10, 60)]
    kept = disclosure.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert kept[0]["text"] == rows[0][1].replace("Quillon", "<TERM>").replace("quill@example.org", "<EMAIL>")
    assert kept[10]["text"] == rows[10][1]


def test_names_beside_rare_values_are_removed(spark):
    # Made-up people, each with a value found in one or two documents.
    other = texts(200, 12, seed=4)
    rows = [f"{t} asked others at the meeting about {t}" for t in other]
    rows[0] = f"asked Quillon at quill@example.org about {other[0]}"
    rows[1] = f"{other[1]} asked +44 20 7946 0958 about Brandywick"
    rows[2] = f"{other[2]} asked tolliver at tolliver.b@example.org"
    rows[3] = f"{other[3]} asked tolliver about tolliver.b@example.com"
    kept = disclosure.remove_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert kept[0]["text"] == f"asked <TERM> at <EMAIL> about {other[0]}"
    assert kept[1]["text"] == f"{other[1]} asked <PHONE> about <TERM>"
    assert kept[2]["text"] == f"{other[2]} asked <TERM> at <EMAIL>"
    assert kept[3]["text"] == f"{other[3]} asked <TERM> about <EMAIL>"
    assert all(k["text"] == t for k, t in zip(kept[4:], rows[4:]))


def test_revealing_names_are_removed_everywhere(spark):
    # A made-up person, named far from their address and in a document without it.
    other = texts(200, 30, seed=5)
    rows = [f"{t} asked others at the meeting" for t in other]
    for i in range(4):
        rows[i] = f"Quillon, quill@example.org, {other[i]} {other[i + 9]} asked QUILLON"
    rows[4] = f"Quillon asked others at the meeting {other[4]}"
    kept = disclosure.remove_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert all(k["text"] == f"<TERM>, <EMAIL>, {other[i]} {other[i + 9]} asked <TERM>" for i, k in enumerate(kept[:4]))
    assert kept[4]["text"] == f"<TERM> asked others at the meeting {other[4]}"
    assert kept[5]["text"] == rows[5]


def test_quality_scores_separate_held_out_texts(spark):
    good = texts(300, 40, seed=6)
    rows = [(i, t if i % 3 else "BUY!! " * 40 + t[:30]) for i, t in enumerate(good)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, quality int")
    found = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("held_out").collect()
    assert len(found) > 30 and all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in found)


def test_packing_loses_nothing():
    pick = np.random.default_rng(1)
    documents = [(i, pick.integers(3, 259, pick.integers(1, 300)).astype(np.uint16)) for i in range(200)]
    parts, used = defaultdict(dict), 0
    for row in packing.pack(iter(documents), 128, 0):
        ids, bounds = np.frombuffer(row["ids"], np.uint16), row["cumulative_lengths"]
        assert len(ids) == 128 and not ids[row["n_ids"]:].any() and row["position_resets"] == bounds[:-1]
        used += 1
        for doc, start, a, b in zip(row["doc_ids"], row["part_starts"], bounds, bounds[1:]):
            parts[doc][start] = ids[a:b]
    assert all((np.concatenate([parts[i][s] for s in sorted(parts[i])]) == ids).all() for i, ids in documents)
    assert used <= 1.05 * sum(len(ids) for _, ids in documents) / 128 + 1


def test_speakers_are_recovered(spark):
    # Made-up turns; a third of the roles are hidden, and one conversation spans several cuts.
    rows = [(c, t, ("user", "assistant")[t % 2], "why so?" if t % 2 == 0 else "because it is. " * 5)
            for c, size in [(1, 200), *((c, 6) for c in range(2, 30))] for t in range(size)]
    hidden = [(c, t, None if (c + t) % 3 == 0 else role, text) for c, t, role, text in rows]
    hidden.append((99, 0, None, "Human: hello\nBot: good day\nand welcome"))
    found = transcripts.canonical_turns(spark.createDataFrame(hidden, "conv_id long, turn long, role string, text string")).collect()
    roles = {(r["conv_id"], r["turn"]): r["role"] for r in found if r["conv_id"] < 99}
    assert roles == {(c, t): role for c, t, role, _ in rows}
    last = sorted((r["part"], r["rendered"]) for r in found if r["conv_id"] == 99)
    assert last == [(0, "<|user|>\nhello\n<|end|>\n"), (1, "<|assistant|>\ngood day\nand welcome\n<|end|>\n")]


def test_piece_ids_equal_the_library_and_decode_exactly(spark):
    from sentencepiece import SentencePieceProcessor

    from ledger_recon.llm.pieces import PieceModel, with_piece_ids

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model, pick = SentencePieceProcessor(model_file=path), PieceModel.load(path), random.Random(0)
    rows = ["", " ", "  two  spaces ", "line\nbreak\ttab é 漢字 😀", "a" * 500, " " * 37, "International organisation's tokenization, 2024-01-01"]
    rows += ["".join(pick.choice("aab e nt ing") for _ in range(60)) for _ in range(500)]
    table = spark.createDataFrame([*enumerate(rows), (900, None), (901, "a ▁ mark")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in with_piece_ids(table, model).collect()}
    assert all(found[i]["ids"] == library.encode(t) for i, t in enumerate(rows))
    assert found[900]["ids"] is None and all(r["decodes"] for i, r in found.items() if i != 900)


def test_given_token_ids_are_packed_without_loss(spark):
    lists = {1: list(range(70_000, 70_023)), 2: [5], 3: [], 4: None, 5: [9] * 8}
    rows = packing.pack_documents(spark.createDataFrame(list(lists.items()), "doc_id long, pieces array<int>").coalesce(1), 8, "pieces").collect()
    parts: dict[int, dict[int, list[int]]] = {}
    for r in rows:
        ids = np.frombuffer(r["ids"], np.uint32).tolist()
        assert len(ids) == 8
        for doc, start, a, b in zip(r["doc_ids"], r["part_starts"], r["cumulative_lengths"], r["cumulative_lengths"][1:]):
            parts.setdefault(doc, {})[start] = ids[a:b]
    assert {d: [i for s in sorted(p) for i in p[s]] for d, p in parts.items()} == {d: ids for d, ids in lists.items() if ids}
    assert len(rows) == 4
