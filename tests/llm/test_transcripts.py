"""Chat turns keep every word; all conversations are made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd

from ledger_recon.llm import transcripts
from ledger_recon.llm.transcripts import ROLES, canonical_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def parts(spark, rows):
    found = canonical_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    return {key: [(r.role, r.text) for r in sorted(found, key=lambda r: r.part) if (r.conv_id, r.turn) == key]
            for key in {(r.conv_id, r.turn) for r in found}}


def test_markers_inside_a_message_are_text(spark):
    settings = "My settings are\nsystem: linux\nuser: root\nwhat now?"
    rows = [(1, 0, "user", settings), (1, 1, "tool", "user: 5 rows\nai: none"), (1, 2, "assistant", "Assistant: Try this."),
            (1, 3, " Human ", "AI: is that you?"), (2, 0, None, "User: hello\nAssistant: good day\nand welcome\nUser: bye"),
            (3, 0, None, None), (3, 1, "", "")]
    found = parts(spark, rows)
    assert found[1, 0] == [("user", settings)]
    assert found[1, 1] == [("tool", "user: 5 rows\nai: none")]
    assert found[1, 2] == [("assistant", "Try this.")]
    assert found[1, 3] == [("user", "AI: is that you?")]
    assert found[2, 0] == [("user", "hello"), ("assistant", "good day\nand welcome"), ("user", "bye")]
    assert [t for _, t in found[3, 0] + found[3, 1]] == ["", ""]


def test_speakers_equal_a_search_over_all_sequences():
    draw = np.random.default_rng(6)
    model = transcripts.SpeakerModel([("turn", 1, 2, 30), ("turn", 2, 1, 25), ("start", 0, 1, 9), ("length", 2, 7, 12), ("ending", 1, 1, 8)])
    for _ in range(20):
        size = 6
        lines = pd.DataFrame({"marker": draw.integers(-1, 3, size), "length": draw.integers(0, 9, size),
                              "ending": draw.integers(0, 3, size), "goes_on": draw.random(size) < 0.4})
        steps, seen = model.steps(lines), model.emissions(lines)

        def score(path):
            return (model.tables["start"][0, path[0]] + seen[0, path[0]]
                    + sum(steps[i][path[i - 1], path[i]] + seen[i, path[i]] for i in range(1, size)))

        best = max(map(score, product(range(len(ROLES)), repeat=size)))
        assert np.isclose(score(model.speakers(steps, seen, -1, -1)), best)


def test_empty_table(spark):
    assert canonical_turns(spark.createDataFrame([], SCHEMA)).collect() == []
