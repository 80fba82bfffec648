"""The item sets that best tell labelled entities from others.

A set's difference is the share of labelled entities that hold it less the share of
the others that do.  Sets grow level by level.  Adding items can only lose holders, so
no larger set has a greater difference than the labelled share of a set: those whose
share doesn't beat the sets already found stop growing.

Only free sets grow, those that lose holders with any item taken away.  All others
have the holders of a smaller set and are put back at the end, so a toolkit of a
thousand ports that always come together costs a thousand sets, not 2^1000.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.operators.itemsets import trim_to
from portlens.operators.set_counts import basket_chunks, block_of, count_with_items
from portlens.session import discard, materialize

CONTRAST_SCHEMA = "rank int, items array<string>, labelled bigint, others bigint, difference double, significant boolean"


def by_chance(labelled: int, holders: int, all_labelled: int, everyone: int, at_most: float) -> bool:
    """Whether ``labelled`` or more of ``holders`` carry one of ``all_labelled`` labels, dealt
    at random among ``everyone``, with a probability above exp(``at_most``).

    ``labelled`` is at least the expected number, so that the terms of the sum fall.
    """

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    first = log_choose(holders, labelled) + log_choose(everyone - holders, all_labelled - labelled) - log_choose(everyone, all_labelled)
    total = term = 1.0
    for x in range(labelled, min(holders, all_labelled)):
        if first + math.log(total) > at_most or term < total * 1e-17:
            break
        term *= (holders - x) * (all_labelled - x) / ((x + 1) * (everyone - holders - all_labelled + x + 1))
        total += term
    return first + math.log(total) > at_most


def _exact(n: Column | int) -> Column:
    return (F.lit(n) if isinstance(n, int) else n).cast("decimal(19,0)")


class _Search:
    """The labelled and other baskets, cut to the items worth a look and stored for counting."""

    def __init__(self, weighted: DataFrame, singles: DataFrame, labelled: int, others: int, least: int, k: int):
        self.k, self.least = k, least
        self.reach = _exact(F.col("a")) * _exact(others)
        self.gain = self.reach - _exact(F.col("b")) * _exact(labelled)
        self.singles = materialize(singles.where(self.reach > F.lit(Decimal(least))))
        self.items = [r.item for r in self.singles.select("item").orderBy("item").collect()]
        self.names = F.lit(self.items)
        self.tables = [self.singles]
        if self.items:
            self.chunks = [
                basket_chunks(trim_to(weighted.where(F.col(n) > 0).select("items", F.col(n).alias("weight")), self.singles, 0), self.items)
                for n in ("a", "b")
            ]
            self.tables += self.chunks

    def counts(self, sets: DataFrame) -> DataFrame:
        """For each set (``up``, ``core``) and item: holders of both, labelled (``a``) and others (``b``)."""
        a, b = (count_with_items(c, sets, len(self.items)).withColumnRenamed("n", n) for c, n in zip(self.chunks, "ab", strict=True))
        return a.join(b, ["up", "core", "item"], "left").fillna(0, ["b"])

    def best(self, level: DataFrame) -> list[tuple]:
        """The first sets of a level by rank: (-gain, size, items, labelled, others)."""
        named = level.select(self.gain.alias("gain"), F.transform("items", lambda i: F.get(self.names, i)).alias("items"), "a", "b")
        first = named.where("gain > 0").orderBy(F.desc("gain"), "items").limit(self.k).collect()
        return [(-int(r.gain), len(r["items"]), tuple(r["items"]), r.a, r.b) for r in first]

    def free_sets(self) -> list[tuple]:
        """The first k free sets with a gain above ``least``, and maybe others."""
        if not self.items:
            return []
        number = F.array_position(self.names, F.col("item")).cast("int") - 1
        level = materialize(self.singles.select(F.array(number).alias("items"), "a", "b", F.monotonically_increasing_id().alias("up")))
        found = self.best(level)
        while True:
            self.tables.append(level)
            # Larger sets come after these on equal gains, so they must beat the last one.
            least = max(self.least, -found[-1][0]) if len(found) == self.k else self.least
            hopeful = self.reach > F.lit(Decimal(least))
            growing = level.where(hopeful)
            n = growing.count()
            if n < 2:
                return found
            sets = growing.select("up", F.element_at("items", -1).alias("core"), "items", block_of(n, "up"))
            grown = self.counts(sets).where((F.col("item") > F.col("core")) & hopeful).join(sets.select("up", "items"), "up")
            grown = materialize(grown.select(F.concat("items", F.array("item")).alias("items"), "a", "b"))
            # Each set with one item less must be of this level, and have more holders.
            smaller = grown.select("items", (F.col("a") + F.col("b")).alias("n"), F.explode("items").alias("left_out"))
            smaller = smaller.select(F.col("items").alias("larger"), "n", F.array_remove("items", F.col("left_out")).alias("items"))
            more = growing.select("items", (F.col("a") + F.col("b")).alias("before"))
            free = smaller.join(more, "items").where("before > n").groupBy(F.col("larger").alias("items")).agg(F.count("*").alias("smaller"))
            free = free.where(F.col("smaller") == F.size("items")).select("items")
            self.tables.append(grown)
            level = materialize(grown.join(free, "items").select("items", "a", "b", F.monotonically_increasing_id().alias("up")))
            found = sorted(found + self.best(level))[: self.k]

    def with_equals(self, found: list[tuple]) -> list[tuple]:
        """The first k sets of any kind: sets with the same holders as a smaller one join it.

        Such a set without one of its items ranks before it, so adding one item at a
        time to the sets that are among the first k reaches all that belong there.
        """
        spark, place = self.singles.sparkSession, {item: i for i, item in enumerate(self.items)}
        rows = [(up, -1, [place[i] for i in s[2]], 0) for up, s in enumerate(found) if all(i in place for i in s[2])]
        if not rows:
            return found
        asked = spark.createDataFrame(rows, "up long, core int, items array<int>, block int")
        holders = spark.createDataFrame([(up, s[3], s[4]) for up, s in enumerate(found)], "up long, all_a long, all_b long")
        same = self.counts(asked).where("item >= 0").join(holders, "up").where("a = all_a and b = all_b")
        # Items are numbered by text; the first ones are enough, as each set takes in fewer than k.
        longest = 2 * self.k + max(s[1] for s in found)
        along = {r.up: [self.items[i] for i in r["with"]] for r in same.groupBy("up").agg(F.slice(F.sort_array(F.collect_list("item")), 1, longest).alias("with")).collect()}
        ranked = {s[:3]: (s[3:], along.get(up, [])) for up, s in enumerate(found)}
        grown: set[tuple] = set()
        while new := [key for key in ranked if key not in grown]:
            for gain, size, items in new:
                grown.add((gain, size, items))
                counts, others = ranked[gain, size, items]
                for item in [i for i in others if i not in items][: self.k]:
                    ranked.setdefault((gain, size + 1, tuple(sorted((*items, item)))), (counts, others))
            ranked = {key: ranked[key] for key in sorted(ranked)[: self.k]}
        return [(*key, *counts) for key, (counts, _) in ranked.items()]


def contrast_itemsets(baskets: DataFrame, k: int = 50, items_col: str = "ports", label_col: str = "mirai", error: float = 0.05) -> DataFrame:
    """The ``k`` item sets, of any size, with the greatest positive difference.

    ``baskets`` has one row per entity with an item set (each item once, maybe none)
    and a label; rows without a label are left out.  Returns ``rank``, ``items`` (text
    order), the ``labelled`` and ``others`` that hold all items, ``difference`` and
    ``significant``: whether so many labelled holders come by chance with a probability
    of at most ``error`` divided by the number of sets of that size.  Differences are
    compared exactly; ties go to fewer items, then by text.  The result is empty if all
    labels are equal.

    The search begins with a high bound on the difference and lowers it until ``k``
    sets lie above.  Items whose labelled share is above the bound pass through the
    driver: at most the mean size of labelled baskets divided by the bound.
    """
    spark, label = baskets.sparkSession, F.col(label_col)
    weighted = baskets.where(label.isNotNull()).groupBy(F.col(items_col).alias("items"))
    weighted = materialize(weighted.agg(F.count_if(label).alias("a"), F.count_if(~label).alias("b")))
    labelled, others = (n or 0 for n in weighted.agg(F.sum("a"), F.sum("b")).first())
    if not labelled or not others:
        return spark.createDataFrame([], CONTRAST_SCHEMA)
    singles = materialize(weighted.select(F.explode("items").alias("item"), "a", "b").groupBy("item").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    gain = _exact(F.col("a")) * _exact(others) - _exact(F.col("b")) * _exact(labelled)
    first = singles.select("item", "a", "b", gain.alias("gain")).where("gain > 0").orderBy(F.desc("gain"), "item").limit(k).collect()
    found = [(-int(r.gain), 1, (r["item"],), r.a, r.b) for r in first]
    # The k best single items stand already, so nothing below the last of them counts.
    floor = -found[-1][0] if len(found) == k else 0
    least = max(floor, -found[0][0] // 2) if found else 0
    while True:
        search = _Search(weighted, singles, labelled, others, least, k)
        sets = search.with_equals(sorted({*search.free_sets(), *found})[:k])
        for table in search.tables:
            discard(table)
        if least == floor or len(sets) == k and -sets[-1][0] > least:
            break
        least = max(floor, least // 4)
    items = singles.count()
    for table in (weighted, singles):
        discard(table)

    def row(rank: int, found: tuple) -> tuple:
        gain, size, names, a, b = found
        choices = math.lgamma(items + 1) - math.lgamma(size + 1) - math.lgamma(items - size + 1)
        chance = by_chance(a, a + b, labelled, labelled + others, math.log(error) - choices)
        return rank, list(names), a, b, -gain / (labelled * others), not chance

    return spark.createDataFrame([row(rank, s) for rank, s in enumerate(sets, 1)], CONTRAST_SCHEMA)
