"""Document quality scores: kernel ridge regression on statistics of the text.

Each text becomes a short row of statistics (letter, symbol and capital shares,
repetition, word and line lengths).  Random Fourier features approximate a
Gaussian kernel over them; every partition sums its share of the normal
equations, the sums are added up, and one small linear system gives the ridge
weights.  Isotonic regression on labelled rows kept out of that fit turns raw
scores into probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

FEATURES = 256
RIDGE = 1e-4
BANDWIDTH = 4.0
REJECT_BELOW = 0.3
# Raw scores are counted in steps of this size before calibration.
CALIBRATION_STEP = 0.005


def text_statistics(text: str | None) -> list[float]:
    """Statistics of one whole text; a null text counts as empty."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x]
    data = text.encode("utf-8", "replace")
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, w = max(len(data), 1), max(len(words), 1)
    counts = Counter(words)
    letters = codes[65:91].sum() + codes[97:123].sum() + codes[128:].sum()
    return [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(text) / w),
        codes[65:91].sum() / n, letters / n, codes[48:58].sum() / n, codes[10] / w,
        codes[[33, 63]].sum() / w, codes[124] / w, codes[[35, 36, 37, 38, 42]].sum() / w,
        len(counts) / w, max(counts.values(), default=0) / w,
        sum(a == b for a, b in zip(words, words[1:])) / w,
        len(set(lines)) / max(len(lines), 1), len(zlib.compress(data, 1)) / n,
    ]


@pandas_udf(ArrayType(DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics, na_action=None)


@dataclass(frozen=True)
class QualityModel:
    """Scores texts by their statistics; holds a few hundred numbers."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def kernel_features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, with a constant for the intercept."""
        x = np.clip((statistics - self.centre) / self.scale, -8, 8)
        z = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(z), 1))])

    def raw_score(self, statistics: np.ndarray) -> np.ndarray:
        return self.kernel_features(statistics) @ self.weights

    def score(self, texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        raw = self.raw_score(np.array([text_statistics(t) for t in texts]))
        return pd.Series(np.interp(raw, self.steps, self.chances))


def fit_quality(documents: DataFrame, labels: DataFrame, learn: Column, calibrate: Column) -> QualityModel:
    """A model of ``labels.quality`` (1: good) for the texts of ``documents``.

    ``learn`` and ``calibrate`` are conditions on doc_id that choose the labelled
    rows for the ridge fit and for calibration.  Rows with a null id or label are
    left out; an id labelled twice counts with its mean label, and repeated
    documents count each time.  Without any labels every text scores 0.5.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.avg("quality").alias("mark"))
    rows = (documents.where(learn | calibrate).select("doc_id", statistics_of("text").alias("x"))
            .join(marks, "doc_id").select("x", "mark", learn.alias("learn")).checkpoint())
    size = len(text_statistics(""))
    spread = rows.agg(*(f(F.get("x", F.lit(i))) for f in (F.avg, F.stddev) for i in range(size))).first()
    if spread[0] is None:
        spread = [0.0] * (2 * size)
    random = np.random.default_rng(0)
    model = QualityModel(
        centre=np.array(spread[:size], float),
        scale=np.array([s if s and s > 1e-9 else 1.0 for s in spread[size:]], float),
        directions=random.normal(size=(size, FEATURES)) / BANDWIDTH,
        phases=random.uniform(0, 2 * np.pi, FEATURES),
        weights=np.append(np.zeros(FEATURES), 0.5), steps=np.array([0.0, 1.0]), chances=np.array([0.0, 1.0]))
    model = _with(model, weights=_ridge_weights(rows.where("learn"), model))

    @pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(model.raw_score(np.stack(x.to_numpy())))

    counted = (rows.where("not learn").select((F.round(raw("x") / CALIBRATION_STEP) * CALIBRATION_STEP).alias("raw"), "mark")
               .groupBy(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")).alias("raw"))
               .agg(F.count("*").alias("rows"), F.sum("mark").alias("good")).orderBy("raw").collect())
    steps, chances = isotonic([(r["raw"], r["rows"], r["good"]) for r in counted])
    return _with(model, steps=steps, chances=chances)


def _with(model: QualityModel, **changes: np.ndarray) -> QualityModel:
    return QualityModel(**{**model.__dict__, **changes})


def _ridge_weights(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Ridge weights from normal equations that every partition sums for itself."""
    wide = FEATURES + 1

    def partial(batches):
        sums = np.zeros((wide, wide + 1))
        for batch in batches:
            if len(batch):
                z = model.kernel_features(np.stack(batch["x"].to_numpy()))
                sums += z.T @ np.column_stack([z, batch["mark"]])
        yield pd.DataFrame({"line": np.arange(wide), "sums": [s.tobytes() for s in sums]})

    def total(group: pd.DataFrame) -> pd.DataFrame:
        whole = np.sum([np.frombuffer(s) for s in group["sums"]], axis=0)
        return pd.DataFrame({"line": group["line"].iloc[:1], "sums": [whole.tobytes()]})

    lines = (rows.select("x", "mark").mapInPandas(partial, "line int, sums binary")
             .groupBy("line").applyInPandas(total, "line int, sums binary").orderBy("line").collect())
    sums = np.array([np.frombuffer(r["sums"]) for r in lines]).reshape(-1, wide + 1)
    if not len(sums) or not sums[-1, -2]:
        return model.weights
    penalty = np.full(wide, RIDGE * sums[-1, -2])
    penalty[-1] = 1e-9
    return np.linalg.solve(sums[:, :-1] + np.diag(penalty), sums[:, -1])


def isotonic(counted: list[tuple[float, int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Rising chance of a good label by raw score, from (raw score, rows, good rows) in order.

    Neighbours that fall are pooled.  Between pools, and out to raw scores of -1
    and 2, chances are interpolated, so a higher raw score never loses its lead.
    """
    pools: list[list[float]] = []
    for raw, n, good in counted:
        pools.append([raw * n, n, good])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    steps, chances = [p[0] / p[1] for p in pools], [p[2] / p[1] for p in pools]
    return (np.array([min(-1, steps[0]) - 1e-6, *steps, max(2, steps[-1]) + 1e-6]),
            np.array([chances[0] / 2, *chances, (1 + chances[-1]) / 2]))


def with_quality(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``documents`` with the chance, 0 to 1, that each text is good (null and empty texts too)."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.score(texts)

    return documents.withColumn(name, score("text"))


def fold(doc_id: Column) -> Column:
    """A stable fifth of all ids, 0 to 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def fit_on_folds(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learned without fold 0: folds 2 to 4 fit the weights, fold 1 calibrates them."""
    return fit_quality(documents, labels, fold(F.col("doc_id")) >= 2, fold(F.col("doc_id")) == 1)


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict for every document; rows of fold 0 were never learned from."""
    scored = with_quality(documents.select("doc_id", "text"), fit_on_folds(documents, labels))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(True)).alias("held_out"), "score",
                         (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score as poor text."""
    name = "__quality"
    return with_quality(documents, fit_on_folds(documents, labels), name).where(F.col(name) >= REJECT_BELOW).drop(name)
