"""Test items that occur word for word in training documents.

Documents are read in shards.  Of each shard's words a suffix array is built
(the starting points of all word sequences, in the sequences' order), in which
a binary search finds every place where a sequence of a test item occurs.
Hits that continue each other are joined into the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.llm.columns import others, unused

OUTPUT = ["n_words", "matches"]
FOUND = "struct<n_words long, matches array<struct<item string, item_start int, start int, words int>>>"

#: ASCII letters in lower case, digits and all other bytes of UTF-8 texts make words.
WORD_BYTES = bytes(
    ord(c.lower()) if (c := chr(b)).isalnum() or b > 127 else 32 for b in range(128)
) + bytes(range(128, 256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class TestSequences:
    """Every run of ``window`` words of the items; of a shorter item, all its words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.ids, rows = window, {}, []
        self.items = [item for item, _ in items]
        for k, (_, text) in enumerate(items):
            numbers = [self.ids.setdefault(word, len(self.ids) + 1) for word in split_words(text)]
            rows += [(k, i, numbers[i : i + window]) for i in range(max(1, len(numbers) - window + 1)) if numbers]
        self.item = np.array([k for k, _, _ in rows], dtype=np.int64)
        self.offset = np.array([i for _, i, _ in rows], dtype=np.int64)
        self.size = np.array([len(words) for _, _, words in rows], dtype=np.int64)
        self.first = self.keys(np.array([words + [0] * (window - len(words)) for _, _, words in rows], dtype=np.int64).reshape(-1, window))
        self.last = self.keys(np.array([words + [2**32 - 1] * (window - len(words)) for _, _, words in rows], dtype=np.int64).reshape(-1, window))

    def keys(self, numbers: np.ndarray) -> np.ndarray:
        """Sequences of word numbers as byte strings of the same order."""
        return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def search(self, texts: list[str | None]) -> list[tuple[int, list[tuple]]]:
        """Of each text the number of words and the longest matches."""
        numbers, counts = [], []
        for text in texts:
            words = split_words(text)
            counts.append(len(words))
            numbers += [np.fromiter(map(self.ids.get, words, repeat(0)), np.int64, len(words)), np.zeros(1, np.int64)]
        found: list[list[tuple]] = [[] for _ in texts]
        if not len(self.item) or not texts:
            return list(zip(counts, found, strict=True))
        corpus = np.concatenate([*numbers, np.zeros(self.window, np.int64)])
        begins = np.cumsum([0] + [n + 1 for n in counts])
        # Suffixes that begin with words which no item has can't match.
        known, least = np.concatenate([[0], np.cumsum(corpus > 0)]), int(self.size.min())
        suffixes = np.flatnonzero(known[least:-1] - known[: -least - 1] == least)
        suffixes = suffixes[suffixes < begins[-1]]
        keys = self.keys(corpus[suffixes[:, None] + np.arange(self.window)])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low, high = np.searchsorted(keys, self.first), np.searchsorted(keys, self.last, side="right")
        hits = high - low
        sequence = np.repeat(np.arange(len(hits)), hits)
        at = suffixes[np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)]
        # Hits of one item that follow each other in both texts are one match.
        item, diagonal = self.item[sequence], at - self.offset[sequence]
        order = np.lexsort((at, diagonal, item))
        sequence, at, item, diagonal = sequence[order], at[order], item[order], diagonal[order]
        new = np.ones(len(at), bool)
        new[1:] = (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (at[1:] != at[:-1] + 1)
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(at))) - 1 + self.size[sequence[starts]]
        docs = np.searchsorted(begins, at[starts], side="right") - 1
        for doc, i, start, size in zip(docs, starts, at[starts] - begins[docs], sizes, strict=True):
            found[doc].append((self.items[item[i]], int(self.offset[sequence[i]]), int(start), int(size)))
        return list(zip(counts, found, strict=True))


def searcher(items: list[tuple[str, str]], window: int, docs_per_shard: int = 2000):
    """A function for Spark that searches the documents it is given for ``items``."""

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tests, names = TestSequences(items, window), ("item", "item_start", "start", "words")
        for texts in batches:
            found = []
            for i in range(0, len(texts), docs_per_shard):
                found += tests.search(list(texts[i : i + docs_per_shard]))
            matches = [[dict(zip(names, m, strict=True)) for m in matches] for _, matches in found]
            yield pd.DataFrame({"n_words": [n for n, _ in found], "matches": pd.Series(matches, dtype=object)})

    return F.pandas_udf(search, FOUND)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    bytes_per_search: int = 16_000_000,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the places where text of ``items`` occurs.

    A match is a longest run of at least ``window`` words that the document
    shares with an item (of a shorter item: all its words), as item, start in
    the item, start in the document and length in words.  Words are runs of
    letters, digits and characters beyond ASCII; A-Z count as a-z.  Null and
    empty texts have no words; rows of ``items`` without id or words match
    nothing.  Repeated items are found once.  Columns of ``docs`` named
    ``n_words`` or ``matches`` are replaced.

    The documents stay where they are.  The items travel to them, at most
    ``bytes_per_search`` of text at a time; more items make more searches.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // bytes_per_search + 1
    kept = others(docs, OUTPUT)
    names = unused(docs, *[f"found_{i}" for i in range(parts)])
    for part, name in enumerate(names):
        some = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        docs = docs.withColumn(name, searcher([tuple(row) for row in some], window)(text_col))
    matches = F.concat(*[F.col(name)["matches"] for name in names])
    return docs.select(*kept, F.col(names[0])["n_words"].alias("n_words"), matches.alias("matches"))


def hit_words(matches: Column) -> Column:
    """How many words of the document lie in any match."""
    places = F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["words"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which no item occurs, unchanged."""
    found = find_items(docs.select(F.struct("*").alias("doc"), F.col(options.pop("text_col", "text")).alias("text")), items, **options)
    return found.filter(F.size("matches") == 0).select("doc.*")
