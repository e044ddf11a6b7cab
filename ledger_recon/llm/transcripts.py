"""Recovers who speaks in a transcript and writes its turns in one format.

The speaker of each line is the hidden state of a Markov model.  What shows is a
speaker marker ("User:" at the start of a line, or the row's role), whether the
line goes on in the same row, its length and its last character.  The chances
are counted over all rows whose role is known, and Viterbi's algorithm finds
the likeliest speakers.

A conversation may be of any length: it is cut into spans of turns.  Each span
gives a small table, the best score from every first to every last speaker;
those tables, put together, fix the speakers at the cuts, and each span is then
solved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
NAMES = {"system": "system", "user": "user", "human": "user", "assistant": "assistant", "ai": "assistant", "bot": "assistant"}
MARKER = rf"^\s*(?i:({'|'.join(NAMES)}))\s*:\s*"
SPAN_TURNS = 64
# How often a marker is wrong, and the weight of one unseen case.
MARKER_ERROR, SMOOTHING = 0.01, 0.5
LENGTHS, ENDINGS = 16, 3


def _role_number(name: Column) -> Column:
    """0, 1 or 2 for a known speaker name, else null."""
    key = F.lower(F.trim(name))
    return F.coalesce(*(F.when(key == n, ROLES.index(r)) for n, r in NAMES.items()))


def transcript_lines(conversations: DataFrame) -> DataFrame:
    """The lines of (conv_id, turn, role, text) with what the model sees of them.

    Rows repeated in full count once.  A row without a conv_id is a conversation
    of its own; a null turn comes first; a null text is one empty line.  Where
    the row names its speaker (``given``), markers inside its text are just text.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").distinct()
    lines = rows.select("*", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line", "words"))
    named = _role_number(F.nullif(F.regexp_extract("words", MARKER, 1), F.lit("")))
    known = _role_number(F.col("role"))
    given = F.coalesce(F.get(F.array(*map(F.lit, ROLES)), known), F.nullif(F.trim("role"), F.lit("")))
    marker = F.when(given.isNull(), named).otherwise(known)
    text = F.regexp_replace("words", MARKER, "")
    last = F.right(F.rtrim(text), F.lit(1))
    return lines.select(
        F.coalesce(F.col("conv_id").cast("string"), F.concat(F.lit("row "), F.xxhash64("turn", "role", "text").cast("string"))).alias("conversation"),
        F.floor(F.coalesce("turn", F.lit(0)) / SPAN_TURNS).alias("span"), "conv_id", "turn", "line", F.col("words").alias("text"), given.alias("given"),
        F.coalesce(named, F.lit(-1)).cast("int").alias("named"), F.char_length(F.regexp_extract("words", MARKER, 0)).alias("named_size"),
        F.coalesce(marker, F.lit(-1)).cast("int").alias("marker"), ((F.col("line") > 0) & (given.isNotNull() | named.isNull())).alias("goes_on"),
        F.least(F.lit(LENGTHS - 1), F.floor(F.log2(F.length(text) + 1))).cast("int").alias("length"),
        F.when(last == "?", 1).when(last.isin(".", "!"), 2).otherwise(0).alias("ending"),
        F.xxhash64("role", "text").alias("tie"))


class SpeakerModel:
    """Log chances of speakers, their changes, and line features."""

    def __init__(self, counts: list[tuple[str, int, int, float]]):
        roles = len(ROLES)
        tables = {"start": np.zeros((1, roles)), "turn": np.zeros((roles, roles)), "length": np.zeros((roles, LENGTHS)),
                  "ending": np.zeros((roles, ENDINGS))}
        for table, a, b, count in counts:
            tables[table][a, b] += count
        for name, table in tables.items():
            table += SMOOTHING
            tables[name] = np.log(table / table.sum(1, keepdims=True))
        self.tables = tables
        stay = np.full((roles, roles), np.log(MARKER_ERROR / 2))
        np.fill_diagonal(stay, np.log(1 - MARKER_ERROR))
        self.stay = stay

    def emissions(self, lines: pd.DataFrame) -> np.ndarray:
        found = self.tables["length"].T[lines["length"]] + self.tables["ending"].T[lines["ending"]]
        marker = lines["marker"].to_numpy()
        found[marker >= 0] += self.stay[marker[marker >= 0]]
        return found

    def steps(self, lines: pd.DataFrame) -> np.ndarray:
        """For each line the table of moves from the speaker before it; a row's later lines mostly stay."""
        return np.where(lines["goes_on"].to_numpy()[:, None, None], self.stay, self.tables["turn"])

    def span_table(self, lines: pd.DataFrame, first: bool) -> np.ndarray:
        """The best score of a span from each speaker before it (none, if ``first``) to each last speaker."""
        steps, seen = self.steps(lines), self.emissions(lines)
        best = (self.tables["start"] if first else steps[0]) + seen[0] + np.zeros((len(ROLES), 1))
        for step, now in zip(steps[1:], seen[1:]):
            best = (best[:, :, None] + step).max(1) + now
        return best

    def speakers(self, steps: np.ndarray, seen: np.ndarray, before: int, last: int) -> list[int]:
        """The likeliest speakers of a span, given the one before it and its last (-1: none)."""
        back = []
        best = self.tables["start"][0] + seen[0] if before < 0 else steps[0][before] + seen[0]
        for step, now in zip(steps[1:], seen[1:]):
            moves = best[:, None] + step
            back.append(moves.argmax(0))
            best = moves.max(0) + now
        path = [last if last >= 0 else int(best.argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return path[::-1]


def fit_speakers(lines: DataFrame) -> SpeakerModel:
    """Counts over all lines whose row names its speaker."""
    known = lines.where("marker >= 0")
    before = F.lag("marker").over(Window.partitionBy("conversation", "span").orderBy("turn", "line", "tie"))
    turns = lines.where("line = 0").withColumn("before", before).where("marker >= 0")
    seen = [
        turns.where("before >= 0").selectExpr("'turn' as name", "before as a", "marker as b"),
        turns.where("before is null and span = 0").selectExpr("'start' as name", "0 as a", "marker as b"),
        known.selectExpr("'length' as name", "marker as a", "length as b"),
        known.selectExpr("'ending' as name", "marker as a", "ending as b")]
    counts = reduce(DataFrame.union, seen).groupBy("name", "a", "b").count().collect()
    return SpeakerModel([tuple(r) for r in counts])


def _ordered(lines: pd.DataFrame) -> pd.DataFrame:
    return lines.sort_values(["turn", "tie", "line"], na_position="first", kind="stable").reset_index(drop=True)


def _span_starts(lines: pd.DataFrame) -> np.ndarray:
    """Where each span starts among lines sorted by conversation and span."""
    name, span = lines["conversation"].to_numpy(), lines["span"].to_numpy()
    return np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (span[1:] != span[:-1])))


def canonical_turns(conversations: DataFrame) -> DataFrame:
    """The turns of all conversations: conv_id, turn, part, role, text, rendered.

    Lines of one row with the same speaker form a turn, so a row that holds
    several speakers gives several parts.  A row that names its speaker is one
    turn and keeps that role, also one the model doesn't know, such as ``tool``.
    A speaker marker is taken off only where a turn of that speaker starts, so
    no other word is lost.  ``rendered`` is the turn between role and end tags.
    An empty table gives an empty result.
    """
    lines = transcript_lines(conversations).checkpoint()
    model = fit_speakers(lines)
    key = ["conversation", "span"]

    def table(span: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"conversation": span["conversation"].iloc[:1], "span": span["span"].iloc[:1],
                             "table": [model.span_table(_ordered(span), span["first"].iloc[0]).ravel()]})

    def cuts(spans: pd.DataFrame) -> pd.DataFrame:
        """The last speaker of every span and the one before it."""
        spans = spans.sort_values("span")
        best, back = np.zeros(len(ROLES)), []
        for moves in spans["table"]:
            total = best[:, None] + np.reshape(moves, (len(ROLES), -1))
            back.append(total.argmax(0))
            best = total.max(0)
        last = [int(best.argmax())]
        for choice in back[:0:-1]:
            last.append(int(choice[last[-1]]))
        last.reverse()
        return pd.DataFrame({"conversation": spans["conversation"], "span": spans["span"], "before": [-1, *last[:-1]], "last": last})

    def turns(lines: pd.DataFrame) -> pd.DataFrame:
        """The turns of whole spans, from their lines in order."""
        starts = _span_starts(lines)
        steps, seen = model.steps(lines), model.emissions(lines)
        before = lines["before"].to_numpy()
        last = np.where(lines["spans"] == 1, -1, lines["last"])
        role = np.concatenate([model.speakers(steps[i:j], seen[i:j], before[i], last[i])
                               for i, j in zip(starts, np.append(starts[1:], len(lines)))])
        names = np.where(lines["given"].notna(), lines["given"], np.array(ROLES, object)[role])
        first = lines["line"].to_numpy() == 0
        new = np.flatnonzero(first | np.append(True, names[1:] != names[:-1]))
        text, place = lines["text"].tolist(), np.arange(len(new))
        named, size = lines["named"].to_numpy(), lines["named_size"].to_numpy()
        for i in new[named[new] >= 0]:
            if ROLES[named[i]] == names[i]:
                text[i] = text[i][size[i]:]
        return pd.DataFrame({
            "conv_id": lines["conv_id"].to_numpy()[new], "turn": lines["turn"].to_numpy()[new],
            "part": place - np.maximum.accumulate(np.where(first[new], place, 0)), "role": names[new],
            "text": ["\n".join(text[i:j]) for i, j in zip(new, np.append(new[1:], len(lines)))],
        }).astype({"conv_id": "Int64", "turn": "Int64"})

    def in_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if len(batch):
                batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
                whole = _span_starts(batch)[-1]  # the last span may go on
                rest = batch.iloc[whole:]
                if whole:
                    yield turns(batch.iloc[:whole])
        if rest is not None:
            yield turns(rest)

    # Only conversations of several spans need their cuts worked out.
    whole = Window.partitionBy("conversation")
    spans = lines.select(*key).distinct().withColumns({
        "spans": F.count("*").over(whole), "first": F.col("span") == F.min("span").over(whole)})
    long = lines.join(spans.where("spans > 1"), key)
    tables = long.groupBy(*key).applyInPandas(table, "conversation string, span long, table array<double>")
    fixed = tables.groupBy("conversation").applyInPandas(cuts, "conversation string, span long, before int, last int")
    ready = lines.join(spans, key).join(fixed, key, "left").fillna(-1, ["before", "last"])
    ordered = ready.repartition(*key).sortWithinPartitions(*key, "turn", "tie", "line")
    found = ordered.mapInPandas(in_spans, "conv_id long, turn long, part int, role string, text string")
    return found.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n")))
