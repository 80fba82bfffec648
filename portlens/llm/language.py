"""Language of a text, by the nearest of several centroids per language.

A text is a vector of its letter n-grams, weighted by how rare they are and
brought to length one.  The training texts of a language form a few clusters,
so that prose, tables and lists each have a centroid of their own.  A text
gets the language of the centroid with the largest cosine, and is marked if it
is further away than that centroid's own texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.llm.columns import others, unused
from portlens.session import materialize

DIMENSIONS = 4096
#: All ASCII characters but letters separate words.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def gram_counts(text: str, piece: int = 1 << 20) -> np.ndarray:
    """How often each of the text's two- and three-byte n-grams occurs, by hash.

    Long texts are read piece by piece, each with the two bytes before it.
    """
    data = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split()) + b" "
    counts = np.zeros(DIMENSIONS, np.int64)
    for at in range(0, len(data), piece):
        codes = np.frombuffer(data[max(0, at - 2) : at + piece], np.uint8).astype(np.uint32)
        if len(codes) < 3:
            continue
        pairs = codes[:-1] * np.uint32(256) + codes[1:]
        triples = pairs[:-1] * np.uint32(256) + codes[2:]
        for grams, factor in ((pairs[1:], 0x9E3779B1), (triples, 0x85EBCA6B)):
            counts += np.bincount((grams * np.uint32(factor)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def vectors(texts: pd.Series, weight: np.ndarray) -> np.ndarray:
    """One row of length one for each text; zeros for texts without n-grams."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, text in enumerate(texts):
        rows[i] = np.log1p(gram_counts(text or "")) * weight
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, clusters: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of ``rows`` by cosine, and how far down their members' cosines go."""
    centroids = rows[np.random.default_rng(0).choice(len(rows), min(clusters, len(rows)), replace=False)]
    for _ in range(steps):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        sums = np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosines = rows @ centroids.T
    nearest, best = np.argmax(cosines, axis=1), cosines.max(axis=1)
    reach = [np.quantile(best[nearest == k], 0.01) * 0.8 if (nearest == k).any() else 1.0 for k in range(len(centroids))]
    return centroids, np.array(reach)


@dataclass
class LanguageModel:
    weight: np.ndarray
    languages: list[str] = field(default_factory=list)
    centroids: np.ndarray | None = None
    reach: np.ndarray | None = None


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 1000, clusters: int = 4, seed: int = 0
) -> LanguageModel:
    """Centroids for each language in ``docs``; rows without text or language are left out.

    How rare an n-gram is comes from all texts.  The centroids come from a
    random sample of about ``texts_per_language`` texts of each language.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(has_letter(F.col("text")) & F.col("lang").isNotNull())

    def document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs_with, languages = np.zeros(DIMENSIONS, np.int64), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                docs_with += gram_counts(text) > 0
                languages[lang] = languages.get(lang, 0) + 1
        sizes = pd.DataFrame({"lang": pd.Series(list(languages), dtype=object), "gram": -1, "n": list(languages.values())})
        yield pd.concat([sizes, pd.DataFrame({"lang": pd.Series([None] * DIMENSIONS, dtype=object), "gram": np.arange(DIMENSIONS), "n": docs_with})])

    counts = materialize(rows.mapInPandas(document_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    seen = np.zeros(DIMENSIONS)
    for row in counts.filter("gram >= 0").collect():
        seen[row["gram"]] = row["n"]
    sizes = counts.filter("gram < 0").select("lang", (F.lit(float(texts_per_language)) / F.col("n")).alias("share"))
    total = counts.filter("gram < 0").agg(F.sum("n")).first()[0] or 0
    model = LanguageModel(np.log((total + 1) / (seen + 1)).astype(np.float32) + 0.1)
    weight = model.weight

    def centroids(texts: pd.DataFrame) -> pd.DataFrame:
        centres, reach = cluster(vectors(texts["text"], weight), clusters)
        return pd.DataFrame({"lang": pd.Series([texts["lang"].iloc[0]] * len(reach), dtype=object), "centre": list(centres), "reach": reach})

    sample = rows.join(sizes, "lang").filter(F.rand(seed) < F.col("share")).select("lang", "text")
    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, centre array<float>, reach double").collect()
    found.sort(key=lambda row: (row["lang"], row["centre"]))
    if found:
        model.languages = [row["lang"] for row in found]
        model.centroids = np.array([row["centre"] for row in found], np.float32)
        model.reach = np.array([row["reach"] for row in found])
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``far``.

    ``far`` marks texts that are further from every centroid than nearly all
    training texts were; their language is only the least unlikely one.  Null
    texts, texts without a letter, and all texts if the model knows no language
    get ``und`` and score 0.  Columns of ``docs`` with these names are replaced.
    """
    (near,) = unused(docs, "near")

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for i in range(0, len(texts), 500):
                cosines = vectors(texts[i : i + 500], model.weight) @ model.centroids.T
                best = np.argmax(cosines, axis=1)
                top = cosines[np.arange(len(best)), best].astype(float)
                languages = pd.Series([model.languages[k] for k in best], dtype=object)
                found.append(pd.DataFrame({"lang": languages, "score": np.clip(top, 0, 1), "far": top < model.reach[best]}))
            yield pd.concat(found) if found else pd.DataFrame({"lang": pd.Series(dtype=object), "score": pd.Series(dtype=float), "far": pd.Series(dtype=bool)})

    made = "struct<lang string, score double, far boolean>"
    guess = F.pandas_udf(nearest, made)(text_col) if model.languages else F.lit(None).cast(made)
    known = has_letter(F.col(text_col)) & F.col(near).isNotNull()
    return docs.withColumn(near, guess).select(
        *others(docs, ["lang_pred", "score", "far"]),
        F.when(known, F.col(near)["lang"]).otherwise("und").alias("lang_pred"),
        F.when(known, F.col(near)["score"]).otherwise(0.0).alias("score"),
        F.when(known, F.col(near)["far"]).otherwise(True).alias("far"),
    )
