"""Quality of texts, learnt from labelled documents.

A text is described by a few statistics: its length, the kinds of characters
in it, word lengths and repetition.  Random Fourier features turn a linear fit
on them into one with a Gaussian kernel.  The fit needs only sums over the
labelled rows (the normal equations), which every partition adds up for itself.
Isotonic regression then turns the fitted value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.llm.columns import others
from portlens.session import materialize

#: Kinds of bytes: letters, capitals, digits, spaces, line breaks, marks inside
#: sentences, exclamation marks, bars, other ASCII signs, bytes beyond ASCII.
KINDS = ["lower", "upper", "digit", "space", "line", "mark", "exclamation", "bar", "sign", "other"]


def kind(byte: int) -> str:
    c = chr(byte)
    if byte > 127:
        return "other"
    if c.isalpha():
        return "lower" if c.islower() else "upper"
    return "digit" if c.isdigit() else {" ": "space", "\t": "space", "\n": "line", "!": "exclamation", "|": "bar"}.get(c, "mark" if c in ".,;:?'\"()-" else "sign")


KIND_OF_BYTE = bytes(KINDS.index(kind(b)) for b in range(256))
STATISTICS = [*KINDS, "size", "word_size", "distinct_words", "distinct_lines", "line_size", "plain_words"]


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS``; all 0 for a null or empty text."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    if not data:
        return [0.0] * len(STATISTICS)
    kinds = np.bincount(np.frombuffer(data.translate(KIND_OF_BYTE), np.uint8), minlength=len(KINDS)) / len(data)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    distinct = set(words)
    return [
        *kinds.tolist(), np.log1p(len(data)), len(text) / n, len(distinct) / n, len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)),
        sum(map(str.isalpha, distinct)) / max(len(distinct), 1),
    ]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        rows = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(rows @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.hstack([waves, np.ones((len(rows), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.values, self.chances)


def solve(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Ridge weights from summed normal equations, whose last column is the right side."""
    square = sums[:, :-1]
    return np.linalg.solve(square + np.eye(len(square)) * (ridge * max(square[-1, -1], 1.0)), sums[:, -1])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    waves: int = 200,
    width: float = 4.0,
    ridge: float = 1e-4,
    seed: int = 0,
) -> QualityModel:
    """A model of ``label_col`` (0 or 1) of ``labels``, whose rows belong to documents of the same id.

    Labels that are null or belong to no document are left out; a repeated one
    counts each time.  Without any label, every text scores 0.5.  The mean and
    spread of the statistics come from all documents.
    """
    measure = F.pandas_udf(lambda texts: pd.Series([text_statistics(t) for t in texts], dtype=object), "array<double>")
    rows = materialize(docs.select(F.col(id_col).alias("id"), measure(text_col).alias("statistics")))
    moments = rows.agg(*[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]).first()
    mean, scale = np.array([m or 0.0 for m in moments]).reshape(2, -1)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean, np.maximum(scale, 1e-3), rng.normal(0, 1 / width, (len(STATISTICS), waves)), rng.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1), np.array([0.0]), np.array([0.5]),
    )
    # Two halves, so that calibration sees values of rows that a fit didn't see.
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = materialize(rows.join(known, "id").withColumn("half", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2)).cast("int")))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, waves + 1, waves + 2))
        for batch in batches:
            for half, part in batch.groupby("half"):
                features = model.features(np.stack(part["statistics"]))
                sums[half] += features.T @ np.hstack([features, part[["label"]].to_numpy()])
        for half in (0, 1):
            yield pd.DataFrame({"half": half, "i": range(waves + 1), "sums": list(sums[half])})

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"half": parts["half"].iloc[:1], "i": parts["i"].iloc[:1], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    schema = "half int, i int, sums array<double>"
    sums = np.zeros((2, waves + 1, waves + 2))
    for row in known.mapInPandas(add_up, schema).groupBy("half", "i").applyInPandas(total, schema).collect():
        sums[row["half"], row["i"]] = row["sums"]
    if not sums[:, -1, -2].sum():
        return model
    model.weights = solve(sums.sum(axis=0), ridge)
    other = [solve(sums[1 - half] if sums[1 - half, -1, -2] else sums[half], ridge) for half in (0, 1)]

    @F.pandas_udf("double")
    def fitted(statistics: pd.Series, half: pd.Series) -> pd.Series:
        features = model.features(np.stack(statistics))
        return pd.Series(np.where(half == 0, features @ other[0], features @ other[1]))

    # At most 3,001 values, with the number of labels behind each.
    step = F.round(F.least(F.greatest(fitted("statistics", "half"), F.lit(-1.0)), F.lit(2.0)), 3)
    steps = known.groupBy(step.alias("value")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("n"))
    isotonic = IsotonicRegression(featuresCol="value", labelCol="label", weightCol="n").fit(steps.coalesce(1))
    model.values, model.chances = isotonic.boundaries.toArray(), isotonic.predictions.toArray()
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, how likely the text has label 1 (0 to 1).

    Null and empty texts are scored as empty ones.  A column of ``docs`` named
    ``score`` is replaced.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))

    return docs.select(*others(docs, ["score"]), F.pandas_udf(score, "double")(text_col).alias("score"))
