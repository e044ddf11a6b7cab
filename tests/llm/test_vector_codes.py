"""Vector codes against a plain clustering loop, exact products and odd rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from ledger_recon.llm import vector_codes
from ledger_recon.llm.vector_codes import Compression

SCHEMA = "vec_id long, embedding array<double>, label int, code string, error string"


def by_hand(rows, how):
    """The same codes from one vector and one entry at a time, in Python's own whole numbers."""
    kept = sorted((r[0], r[2], [math.floor(how.scale * x) for x in r[1]]) for r in rows
                  if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    width = len(kept[0][2]) // how.parts
    codes, errors, entries = [""] * len(kept), [0] * len(kept), []
    for part in range(how.parts):
        vectors = [v[part * width:(part + 1) * width] for _, _, v in kept]
        book = [list(v) for v in vectors[:how.entries]]

        def nearest(v):
            return min((sum((a - b) ** 2 for a, b in zip(v, entry)), i) for i, entry in enumerate(book))

        for _ in range(how.rounds):
            groups = {}
            for v in vectors:
                groups.setdefault(nearest(v)[1], []).append(v)
            for i, own in groups.items():
                book[i] = [sum(xs) // len(own) for xs in zip(*own)]
        for i, v in enumerate(vectors):
            error, code = nearest(v)
            codes[i] += f"{code:02x}"
            errors[i] += error
        entries += [str(x) for entry in book for x in entry]
    digest = hashlib.sha256(",".join(entries).encode()).hexdigest()
    return sorted((k[0], code, error, sum(e for o, e in zip(kept, errors) if o[1] == k[1]), digest)
                  for k, code, error in zip(kept, codes, errors))


def made_up_rows(scale=1.0):
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.normal(0, scale, 8)], int(i % 3) if i % 7 else None, "x", "y") for i in range(120)]
    rows += [(200 + i, rows[5][1], 1, "x", "y") for i in range(30)]  # many equal vectors: ties
    return rows + [(300, None, 1, "x", "y"), (301, [math.nan] * 8, 1, "x", "y"), (302, [None] * 8, 1, "x", "y"), (303, [math.inf] * 8, 2, "x", "y")]


def test_codes_equal_a_plain_loop(spark):
    how = Compression(entries=16)
    rows = made_up_rows()
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), how)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, how)


def test_large_components_stay_exact(spark):
    how = Compression(entries=8)
    rows = made_up_rows(scale=1e5)
    assert sorted(map(tuple, vector_codes.compress(spark.createDataFrame(rows, SCHEMA), how).collect())) == by_hand(rows, how)


def test_products_of_several_limbs_are_exact():
    random = np.random.default_rng(1)
    a, b = random.integers(-2 ** 29, 2 ** 29, (40, 12)), random.integers(-2 ** 29, 2 ** 29, (9, 12))
    exact = [[sum(int(x) * int(y) for x, y in zip(r, c)) for c in b] for r in a]
    assert vector_codes.exact_products(a, b).tolist() == exact
    assert len(vector_codes.limbs(a, 20)) == 2


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, -0.5, 0.25, 0.0], None, "x", "y"), (2, [0.5, -0.5, 0.25, 1.0], None, "x", "y")]
    few = vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in few) == [(1, "00000000", 0, 0), (2, "00000001", 0, 0)]
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).collect() == []
