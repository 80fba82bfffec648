"""Licence notices in documents: an exact set-similarity join of text windows and templates.

A window is a run of as many words as the template has.  It matches if it holds
a given share of the template's different words.  Words are ordered by how
often they occur in all documents, rarest first.  A window that matches holds
one of the template's first few words in that order (prefix filter), so only
the surroundings of those words are looked at, and only if enough other words
are there (length and positional filter).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.llm.columns import ascii_lower, others, unused
from portlens.llm.contamination import split_words

OUTPUT = ["n_words", "notices"]
FOUND = "struct<n_words long, notices array<struct<template string, label string, start long, words int, share double, verbatim boolean>>>"

#: Signs of UTF-8 texts that stand between words, as a pattern for Spark.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template:
    """One template as word ranks: ``words`` in order, ``sorted`` each once and rarest first."""

    def __init__(self, name: str, label: str, words: list[int], containment: float):
        self.name, self.label, self.words = name, label, np.array(words)
        self.sorted = np.unique(self.words)
        self.need = max(1, math.ceil(containment * len(self.sorted) - 1e-9))
        self.prefix = self.sorted[: len(self.sorted) - self.need + 1]

    def may_match(self, ranks: np.ndarray, at: int) -> bool:
        """Whether enough words stand around the prefix word at ``at``: the
        rarer ones of the template and, nearby, words that are not rarer."""
        near = ranks[max(0, at - len(self.words) + 1) : at + len(self.words)]
        return np.searchsorted(self.sorted, ranks[at]) + np.count_nonzero(near >= ranks[at]) >= self.need

    def windows(self, ranks: np.ndarray) -> Iterator[tuple[int, float, bool]]:
        """Start, share and whether word for word, of the matching windows.

        Of adjoining windows that match, those that hold the template word for
        word are given, or else the first one with the largest share.
        """
        size, shared = len(self.words), np.flatnonzero(np.isin(ranks, self.sorted))
        # A word counts for all windows in which it is the last of its kind before the end.
        order = np.lexsort((shared, ranks[shared]))
        before = np.full(len(shared), -size)
        same = ranks[shared[order][1:]] == ranks[shared[order][:-1]]
        before[order[1:][same]] = shared[order[:-1][same]]
        steps = np.zeros(len(ranks) + 1, np.int64)
        np.add.at(steps, np.maximum(np.maximum(before, shared - size) + 1, 0), 1)
        np.add.at(steps, shared + 1, -1)
        counts = np.cumsum(steps)[:-1]
        starts = np.flatnonzero(counts >= self.need)
        if not len(starts):
            return
        full = starts[starts <= len(ranks) - size]
        exact = set(full[(ranks[full[:, None] + np.arange(size)] == self.words).all(axis=1)].tolist())
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
            best = [s for s in run.tolist() if s in exact] or [int(run[np.argmax(counts[run])])]
            yield from ((s, float(counts[s] / len(self.sorted)), s in exact) for s in best)


class TemplateIndex:
    """Templates by the words of their prefixes."""

    def __init__(self, templates: list[tuple[str, str, str]], frequency: dict[str, int], containment: float):
        texts = [(name, label, split_words(text)) for name, label, text in templates]
        known = {w for _, _, words in texts for w in words}
        self.ranks = {w: i for i, w in enumerate(sorted(known, key=lambda w: (frequency.get(w.decode(), 0), w)))}
        self.by_word: dict[int, list[Template]] = defaultdict(list)
        for name, label, words in texts:
            if words:
                template = Template(name, label, [self.ranks[w] for w in words], containment)
                for rank in template.prefix.tolist():
                    self.by_word[rank].append(template)
        self.in_prefix = np.zeros(len(self.ranks) + 1, bool)
        self.in_prefix[list(self.by_word)] = True

    def search(self, text: str | None) -> tuple[int, list[tuple]]:
        """The number of words of a text and its notices in order."""
        words = split_words(text)
        ranks = np.fromiter(map(self.ranks.get, words, repeat(-1)), np.int64, len(words))
        near: dict[str, Template] = {}
        for at in np.flatnonzero(self.in_prefix[ranks]).tolist():
            for template in self.by_word[int(ranks[at])]:
                if template.name not in near and template.may_match(ranks, at):
                    near[template.name] = template
        found = [(start, t.name, t.label, len(t.words), share, exact) for t in near.values() for start, share, exact in t.windows(ranks)]
        return len(words), [(name, label, start, size, share, exact) for start, name, label, size, share, exact in sorted(found)]


def matcher(templates: list[tuple[str, str, str]], frequency: dict[str, int], containment: float):
    """A function for Spark that joins the texts it is given with ``templates``."""
    fields = ("template", "label", "start", "words", "share", "verbatim")

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(templates, frequency, containment)
        for texts in batches:
            found = [index.search(text) for text in texts]
            notices = [[dict(zip(fields, n, strict=True)) for n in notices] for _, notices in found]
            yield pd.DataFrame({"n_words": [n for n, _ in found], "notices": pd.Series(notices, dtype=object)})

    return F.pandas_udf(search, FOUND)


def word_frequencies(texts: DataFrame, templates: DataFrame, text_col: str = "text") -> dict[str, int]:
    """How often all ``texts`` hold each word of ``templates``, which are few enough to send to all executors."""
    words = lambda rows, text: rows.select(F.explode(F.split(text, BETWEEN_WORDS)).alias("word")).select(ascii_lower(F.col("word")).alias("word"))
    wanted = words(templates, "text").filter("word <> ''").distinct()
    return dict(words(texts, text_col).join(F.broadcast(wanted), "word", "left_semi").groupBy("word").count().collect())


def find_notices(
    docs: DataFrame,
    templates: DataFrame,
    containment: float = 0.8,
    text_col: str = "text",
    bytes_per_search: int = 4_000_000,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``, the places where a template occurs.

    ``templates`` has ``template`` (a unique name), ``label`` and ``text``.  A
    notice is a window of as many words as the template has (fewer at the end
    of a text) that holds at least the share ``containment`` of its different
    words, whatever their order; ``verbatim`` says that it is the template word
    for word.  Of adjoining windows only the best ones are given, but every
    verbatim one.  Words are runs of letters, digits and characters beyond
    ASCII; A-Z count as a-z.

    Null and empty texts have no words and no notices.  Templates without a
    name, label or word match nothing.  Repeated rows of ``docs`` are each
    judged.  Columns of ``docs`` named ``n_words`` or ``notices`` are replaced.

    The documents stay where they are.  The templates travel to them, at most
    ``bytes_per_search`` of text at a time; more templates make more searches.
    """
    templates = templates.select("template", "label", "text").dropna().distinct()
    size = templates.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // bytes_per_search + 1
    kept = others(docs, OUTPUT)
    names = unused(docs, *[f"found_{i}" for i in range(parts)])
    searched = docs
    for part, name in enumerate(names):
        some = templates.filter(F.pmod(F.xxhash64("template"), F.lit(parts)) == part)
        rows = [tuple(row) for row in some.collect()]
        searched = searched.withColumn(name, matcher(rows, word_frequencies(docs, some, text_col), containment)(text_col))
    notices = F.concat(*[F.col(name)["notices"] for name in names])
    return searched.select(*kept, F.col(names[0])["n_words"].alias("n_words"), notices.alias("notices"))
