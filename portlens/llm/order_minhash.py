"""Near-duplicate documents, by an order-aware MinHash.

A text is the sequence of its runs of five words, each labelled with how often
it has occurred before.  One entry of a text's sketch takes the few runs with
the smallest hashes and keeps them in text order.  Two texts thus agree in an
entry only if they share these runs and have them in the same order, which
follows how much would have to be edited.  Texts that agree in an entry are
aligned, and linked if the alignment covers enough of both.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.llm.columns import unused
from portlens.operators.components import connected_components, follow, shuffled
from portlens.llm.contamination import split_words
from portlens.session import materialize

RUN = 5
ENTRIES, KEPT = 20, 4
#: Texts of so few runs also meet by what is left without some of their runs.
FEW = 14
#: Orders in which texts are compared with the first of their group.
TURNS = [0, *(0x1F3D5B79A8C6E42 * k % 2**62 for k in range(1, 8))]
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Numbers of 64 bits that mark which runs a text has.
MARKS = 16
SKETCH = "struct<copy binary, words binary, sketch array<long>, runs int, marks array<long>, rests array<long>>"


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """A hash of each run of five words with its label."""
    words = words.astype(np.uint64) + np.uint64(1)
    runs = np.zeros(len(words) - RUN + 1, np.uint64)
    for i in range(RUN):
        runs = (runs ^ (runs >> np.uint64(31))) * MIX + words[i : len(words) - RUN + i + 1]
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if not new.all():
        place = np.arange(len(runs))
        runs[order] += (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    runs = (runs ^ (runs >> np.uint64(32))) * MIX
    return runs ^ (runs >> np.uint64(29))


def sequence_hashes(runs: np.ndarray) -> np.ndarray:
    """One hash for each row of runs, which depends on their order."""
    hashes = np.zeros(len(runs), np.uint64)
    for column in runs.T:
        hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX + column
    return hashes


def rest_hashes(runs: np.ndarray) -> np.ndarray:
    """Hashes of a text of few runs without each choice of up to a fifth of them, none for longer texts.

    Two texts of which 0.8 align leave out a fifth of their runs at most, so
    they have a hash in common.
    """
    n = len(runs)
    if n > FEW:
        return np.zeros(0, np.int64)
    rests = [sequence_hashes(runs[np.array(list(combinations(range(n), n - k)))]) for k in range(n // 5 + 1)]
    return np.concatenate(rests).view(np.int64)


def order_sketch(runs: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One hash for each multiplier, of the runs it makes smallest, in text order."""
    kept, entries = min(KEPT, len(runs)), []
    at_once = max(1, 2_000_000 // len(runs))
    for i in range(0, len(multipliers), at_once):
        hashes = runs[None, :] * multipliers[i : i + at_once, None]
        smallest = np.sort(np.argpartition(hashes, kept - 1, axis=1)[:, :kept], axis=1)
        entries.append(sequence_hashes(runs[smallest]))
    return np.concatenate(entries).view(np.int64)


def run_marks(runs: np.ndarray) -> np.ndarray:
    """Bits that each run flips one of, so that two texts differ in as many runs as bits at least."""
    flips = np.bincount((runs % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS) % 2
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def alignment_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Labelled runs that the best alignment of two texts pairs up, as a share of all runs of both.

    Texts that reach ``least`` leave few runs unpaired, and no pair can be
    shifted by more than those.  Only this band is searched, so a share below
    ``least`` may come out as too small, and is 0 if the lengths rule it out.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(left - right) <= total * (1 - least) / (1 + least) + 1
    right = right[near][np.argsort(left[near])]
    if len(right) < least * (total - len(right)) or (np.diff(right) > 0).all():
        return len(right) / (total - len(right))
    ends: list[int] = []  # of increasing sequences, by length
    for place in right.tolist():
        k = bisect_left(ends, place)
        ends[k : k + 1] = [place]
    return len(ends) / (total - len(ends))


def sketch_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    multipliers = np.random.default_rng(1).integers(1, 2**63, ENTRIES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for texts in batches:
        rows = []
        for text in texts:
            words = split_words(text)
            if not words:
                rows.append((None,) * 6)
                continue
            copy = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
            if len(words) < RUN:
                rows.append((copy, *(None,) * 5))
                continue
            # Two bytes a word are enough: five words in a row are compared.
            numbers = np.fromiter(map(crc32, words), np.uint32, len(words)).astype("<u2")
            runs = labelled_runs(numbers)
            rows.append((copy, numbers.tobytes(), order_sketch(runs, multipliers), len(runs), run_marks(runs), rest_hashes(runs)))
        yield pd.DataFrame(rows, columns=["copy", "words", "sketch", "runs", "marks", "rests"], dtype=object)


def is_near(least: float):
    def compare(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        # The pairs of one text follow each other, and large groups share their first texts.
        runs = lru_cache(16)(lambda words: labelled_runs(np.frombuffer(words, "<u2")))
        for left, right in pairs:
            yield pd.Series([alignment_share(runs(a), runs(b), least) >= least for a, b in zip(left, right, strict=True)], dtype=bool)

    return F.pandas_udf(compare, "boolean")


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``class_id``, the smallest id of the near duplicates that a document belongs to.

    Two texts are linked if at least ``similarity`` of their runs of five words
    align; a class holds all that links connect.  Case, punctuation and white
    space don't count.  Null texts and texts without words are alone in their
    class; texts of fewer than five words are linked only if they are equal.  A row comes back for each row of ``docs``.

    Equal texts take part once.  Of the texts that agree in an entry, all are
    first compared with the one of the smallest id, which joins most of a large
    group at the cost of one comparison a text.  Texts that are then still
    apart from others of their group meet again in smaller groups, of those
    that agree in two entries: first with one other text of each, then, if they
    are apart even so, with several.  In the end all texts that agree in an
    entry and are still apart are compared with each other, unless they differ
    in too many runs.  So a link is lost only if its two texts agree in no entry
    and no chain of other links joins them.  Short texts have more entries, by
    which all pairs of a similarity of 0.8 meet.
    """
    sketch = F.pandas_udf(sketch_texts, SKETCH)
    rows = materialize(docs.select(F.col(id_col).alias("id"), sketch(text_col).alias("s")).select("id", "s.*"))
    copies = materialize(rows.filter("copy is not null").groupBy("copy").agg(F.min("id").alias("text")))
    texts = rows.filter("sketch is not null").join(shuffled(copies), (rows["copy"] == copies["copy"]) & (rows["id"] == copies["text"])).select("id", "words", "sketch", "runs", "marks", "rests")

    single = F.transform("sketch", lambda entry, i: F.xxhash64(entry, i))
    sketched = F.slice("entries", 1, ENTRIES)
    double = F.flatten(F.transform(sketched, lambda x, i: F.transform(F.slice(sketched, i + 2, ENTRIES), lambda y: F.xxhash64(x, y))))
    members = materialize(texts.select("id", F.col("id").alias("root"), F.concat(single, "rests").alias("entries"), "runs", "marks"))
    pairs = materialize(pairs_with_firsts(members, F.col("entries"), TURNS[:1]))
    # Only texts that share an entry with another one are looked at again.
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    words = materialize(texts.join(shuffled(involved), "id").select("id", "words"))
    members = members.join(shuffled(words.select("id")), "id", "left_semi")

    def join_linked(members: DataFrame, pairs: DataFrame) -> DataFrame:
        """``members`` with one root for all classes that the near ones of ``pairs`` link."""
        a, b = (words.select(F.col("id").alias(c), F.col("words").alias(f"{c}_words")) for c in "ab")
        near = shuffled(pairs).join(a, "a").join(shuffled(b), "b").filter(is_near(similarity)("a_words", "b_words"))
        roots = connected_components(near.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
        return materialize(follow(members, "root", roots).select(members.columns))

    members = join_linked(members, pairs)
    for turns in (TURNS[:1], TURNS[1:]):
        more = materialize(pairs_with_firsts(members, double, turns).join(shuffled(pairs), ["a", "b"], "left_anti"))
        members = join_linked(members, more)
        pairs = pairs.unionByName(more)
    members = join_linked(members, materialize(pairs_apart(members, similarity)))
    found = rows.join(shuffled(copies), "copy", "left").select("id", F.coalesce("text", "id").alias("class_id"))
    classes = members.select(F.col("id").alias("node"), "root")
    return follow(found, "class_id", classes).select(F.col("id").alias(id_col), "class_id")


def pairs_with_firsts(members: DataFrame, keys: Column, turns: list[int]) -> DataFrame:
    """Pairs (a, b) of each text with the first text of each of its groups, if their roots differ.

    ``members`` has each text's ``id`` and ``root``; ``keys`` are its groups.
    Each of ``turns`` gives another order of the ids, and so another first
    text, by flipping the same bits of all of them.
    """
    keyed = members.select("id", "root", F.explode(keys).alias("key"))
    firsts = [F.min(F.col("id").bitwiseXOR(F.lit(turn))).alias(f"first_{i}") for i, turn in enumerate(turns)]
    led = keyed.groupBy("key").agg(*firsts, F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    ids = F.array(*[F.col(f"first_{i}").bitwiseXOR(F.lit(turn)) for i, turn in enumerate(turns)])
    # The roots of the first texts are looked up once for a group, not once for each member.
    lookup = members.select(F.col("id").alias("first"), F.col("root").alias("first_root"))
    leaders = led.select("key", F.explode(F.array_distinct(ids)).alias("first")).join(shuffled(lookup), "first")
    leaders = leaders.groupBy("key").agg(F.collect_set(F.struct("first", "first_root")).alias("leaders"))
    apart = F.filter("leaders", lambda leader: leader["first_root"] != F.col("root"))
    pairs = keyed.join(shuffled(leaders), "key").select("id", "root", F.explode(apart).alias("leader")).select("id", "root", "leader.*")
    return pairs.select(
        F.greatest("id", "first").alias("a"), F.least("id", "first").alias("b"),
        F.greatest("root", "first_root").alias("a_root"), F.least("root", "first_root").alias("b_root"),
    ).distinct()


def pairs_apart(members: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of texts that share an entry, have different roots and may be near.

    Left out are only pairs whose ``runs`` and ``marks`` show that they differ
    in more runs than texts can that reach ``least``.
    """
    keyed = members.select("id", "root", "runs", "marks", F.explode("entries").alias("key"))
    mixed = keyed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    keyed = materialize(keyed.join(shuffled(mixed), "key", "left_semi"))
    a, b = (keyed.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "root", "runs", "marks")]) for side in "ab")
    most = (F.col("a_runs") + F.col("b_runs")) * ((1 - least) / (1 + least)) + 0.001  # for rounding
    flipped = sum((F.bit_count(F.col("a_marks")[i].bitwiseXOR(F.col("b_marks")[i])) for i in range(MARKS)), F.lit(0))
    may_be_near = (F.abs(F.col("a_runs") - F.col("b_runs")) <= most) & (flipped <= most)
    pairs = a.join(shuffled(b), (a["key"] == b["key"]) & (F.col("a_root") > F.col("b_root")) & may_be_near)
    return pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), "a_root", "b_root").distinct()


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each class, that of the smallest id; rows of equal id count as copies.

    Rows without an id take part by their text: equal texts count as copies, and
    a near duplicate with an id below 2^62 is kept before them.
    """
    (key,) = unused(docs, "key")
    # From 2^62 on, so that ids that were counted up are smaller.
    of_text = F.shiftrightunsigned(F.xxhash64(text_col), 2).bitwiseOR(F.lit(2**62))
    keyed = docs.withColumn(key, F.coalesce(F.col(id_col).cast("long"), of_text))
    classes = near_duplicate_classes(keyed, id_col=key, text_col=text_col, **options)
    firsts = classes.filter(F.col(key) == F.col("class_id")).select(key).distinct()
    return keyed.join(shuffled(firsts), key, "left_semi").dropDuplicates([key]).select(docs.columns)
