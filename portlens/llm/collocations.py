"""Phrases whose words belong together, mined by joins of occurrence relations.

Texts are cut into pieces at punctuation.  A relation lists every place where a
phrase of one length occurs, as piece, position and words.  They begin with
pairs of neighbours.  A relation is sorted by piece and position and merged
with itself: a phrase grows by one word where the next position begins a phrase
too.  After each length the places are counted by phrase, and only those of
frequent phrases go on.

Equal pieces are kept once with their number, so that copies of a text or a
line that stands in a third of all documents cost one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlens.llm.columns import ascii_lower
from portlens.operators.items import global_rank
from portlens.session import discard, materialize

#: Signs that end a piece, and blanks between its words, as patterns for Spark.
PIECE_END = r"[.,;:!?\x0A-\x0D]"
BLANKS = r"[\x20\x09]+"


def small_side(table: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """A written ``table`` of short rows, marked for broadcast if it has at most ``most_rows``."""
    return F.broadcast(table) if table.count() <= most_rows else table


def text_pieces(docs: DataFrame, group: Column, text: Column) -> DataFrame:
    """Each different piece once: ``piece`` (a number), ``group``, ``words`` and ``copies``."""
    pieces = docs.select(group.alias("group"), F.explode(F.split(text, PIECE_END)).alias("piece"))
    pieces = pieces.select("group", ascii_lower(F.trim("piece")).alias("piece")).filter("piece <> ''").groupBy("group", "piece").agg(F.count("*").alias("copies"))
    words = F.array_remove(F.split("piece", BLANKS), "")
    return pieces.select(F.monotonically_increasing_id().alias("piece"), "group", words.alias("words"), "copies")


def neighbours(pieces: DataFrame, frequent: DataFrame) -> DataFrame:
    """The places of pairs of frequent words, as numbers that stand for a word and
    its group.  A piece holds its words in order, so no join has to find the next one."""
    both = F.arrays_zip(F.col("words").alias("first"), F.slice("words", F.lit(2), F.size("words")).alias("second"))
    pairs = pieces.filter(F.size("words") > 1).select("piece", "copies", "group", F.posexplode(both).alias("at", "pair"))
    pairs = pairs.select("*", "pair.*").filter("second is not null")
    for word, number in (("first", "w1"), ("second", "w2")):
        pairs = pairs.join(frequent.select("group", F.col("word").alias(word), F.col("number").alias(number)), ["group", word])
    return pairs.select("piece", "at", "w1", "w2", "copies")


def grown(places: DataFrame, words: list[str]) -> DataFrame:
    """The places of phrases one word longer: those whose next place in the piece is one word on.

    Both places hold frequent phrases, and every part of a frequent phrase is frequent, so none
    is lost.  The relation is shuffled and sorted once; a join with itself would take it twice.
    """
    ahead = F.lead(F.struct("at", F.col(words[-1]).alias("word"))).over(Window.partitionBy("piece").orderBy("at"))
    both = places.select("piece", "at", *words, "copies", ahead.alias("ahead")).filter(F.col("ahead.at") == F.col("at") + 1)
    return both.select("piece", "at", *words, F.col("ahead.word").alias(f"w{len(words) + 1}"), "copies")


def count_phrases(places: DataFrame, words: list[str], least: int) -> DataFrame:
    """``f``, the number of places, of each phrase with ``least`` or more."""
    return materialize(places.groupBy(*words).agg(F.sum("copies").alias("f")).filter(F.col("f") >= least))


def frequent_phrases(docs: DataFrame, group: Column, text: Column, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in their
    group (``group``, ``words``, ``f``), and the number of words of each group (``group``, ``n``)."""
    pieces = materialize(text_pieces(docs, group, text))
    counts = materialize(pieces.select("group", F.explode("words").alias("word"), "copies").groupBy("group", "word").agg(F.sum("copies").alias("f")))
    # Frequent words have small numbers, which take little room in the relations.
    frequent = materialize(global_rank(counts.filter(F.col("f") >= least), [F.desc("f"), F.col("group"), F.col("word")], "number"))
    found, words = [frequent.select(F.col("number").alias("w1"), "f")], ["w1", "w2"]
    places = written = materialize(neighbours(pieces, small_side(frequent)))
    discard(pieces)
    while True:
        found.append(count_phrases(places, words, least))
        if len(words) == longest:
            break
        places, words = grown(places.join(small_side(found[-1]), words, "left_semi"), words), [*words, f"w{len(words) + 1}"]
        # The longest phrases are only counted, so a list of their places is never written.
        if len(words) < longest:
            places = materialize(places)
            discard(written)
            written = places
    discard(written)
    return spelled(found, frequent), counts.groupBy("group").agg(F.sum("f").alias("n"))


def spelled(found: list[DataFrame], frequent: DataFrame) -> DataFrame:
    """Phrases of word numbers as ``group``, ``words`` and ``f``."""
    names, out = small_side(frequent), []
    for size, phrases in enumerate(found, 1):
        for i in range(1, size + 1):
            group = ["group"] if i == 1 else []
            phrases = phrases.join(names.select(F.col("number").alias(f"w{i}"), F.col("word").alias(f"t{i}"), *group), f"w{i}")
        out.append(phrases.select("group", F.array(*[f"t{i}" for i in range(1, size + 1)]).alias("words"), "f"))
    return materialize(reduce(DataFrame.unionByName, out))


def weakest_cuts(phrases: DataFrame, scale: int) -> DataFrame:
    """Phrases of two or more words with ``a``, their count, and ``l``, ``r`` and
    ``score`` of the cut into two parts that scores lowest (of equal ones the first)."""
    whole = phrases.filter(F.size("words") > 1).select("group", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = whole.select("*", F.slice("words", 1, F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select("group", F.col("words").alias(part), F.col("f").alias(count)), ["group", part])
    # Decimals, since the product may pass 64 bits.
    cut = cut.withColumn("score", F.expr(f"{scale}bd * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)"))
    best = cut.groupBy("group", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("group", "words", "a", "cut.l", "cut.r", "cut.score")


def inside_longer(phrases: DataFrame) -> DataFrame:
    """The phrases of two or more words inside longer ones, with the count of the most frequent longer one."""
    size = F.size("words")
    starts = phrases.filter(size > 2).select("words", "group", "f", F.explode(F.sequence(F.lit(2), size - 1)).alias("n"))
    starts = starts.select("*", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("start"))
    return starts.groupBy("group", F.slice("words", F.col("start"), F.col("n")).alias("words")).agg(F.max("f").alias("longer"))


def find_collocations(
    docs: DataFrame,
    group: Column,
    text_col: str = "text",
    longest: int = 4,
    least: int = 30,
    top: int = 2000,
    scale: int = 2_000_000,
    absorbed_percent: int = 80,
    unnamed: str = "und",
) -> DataFrame:
    """The ``top`` phrases of each ``group`` whose words keep together most.

    Candidates are phrases of two to ``longest`` words that occur at least
    ``least`` times within pieces, overlapping places included.  Their ``score``
    is ``scale`` times their count ``a`` by the counts ``l`` and ``r`` of the two
    parts that they are cut into, rounded down, at the cut where it is lowest.
    A candidate is left out if a longer one holds it that has at least
    ``absorbed_percent`` of its places.  Returned are group, rank (from 1), phrase,
    a, l, r, n (all words of the group) and score, ordered by score, then a,
    both falling, then phrase.

    A-Z count as a-z.  Texts that are null, empty or without words have no
    phrases; rows with a null ``group`` belong to the group ``unnamed``.
    Repeated rows count each.  Other columns of ``docs`` play no part.
    """
    phrases, sizes = frequent_phrases(docs, F.coalesce(group, F.lit(unnamed)), F.col(text_col), longest, least)
    scored = weakest_cuts(phrases, scale).join(inside_longer(phrases), ["group", "words"], "left")
    own = scored.filter(F.expr(f"longer is null or 100bd * cast(longer as decimal(20)) < {absorbed_percent}bd * cast(a as decimal(20))"))
    phrase = own.select("group", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "score")
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrase.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(sizes, "group").select("group", "rank", "phrase", "a", "l", "r", "n", "score")
