"""Frequent itemsets (level-wise, bounded size) and association rules.

Support is an absolute count of entities.  The miner follows the level-wise
scheme of Agrawal and Srikant (1994), re-expressed as DataFrame aggregations:

1. identical item sets are collapsed into one weighted row (a partial
   aggregation, so a set held by a third of all rows costs one row per task);
2. item supports are summed and the infrequent items are removed from every
   set with ``array_intersect``, then sets are re-collapsed;
3. items are numbered by support.  Of the ``COMMON`` most frequent ones, the
   frequent sets of each size are counted with every later item over chunks of
   sets (see ``set_counts``), so no basket lists its pairs or triples, however
   many frequent items it holds;
4. sets with a rarer item are counted where the baskets with their rarest item
   meet: these are few, and no count has to be summed over tasks;
5. only sets that were frequent at size s extend to size s+1.

Unlike FP-growth this keeps the stated size bound: thousands of rows sharing
forty items would otherwise imply 2^40 frequent sets.
"""

from __future__ import annotations

import math
from fractions import Fraction
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.operators.set_counts import basket_chunks, block_of, count_with_items, sets_with_rare_items
from portlens.session import materialize

ITEMSET_SCHEMA = "items array<string>, size int, support bigint"
#: The most frequent items, whose sets are counted over chunks of all baskets.
COMMON = 200


def percent_min_count(n: int, percent: float = 1.0) -> int:
    """Smallest support that is at least ``percent``% of ``n`` entities.

    Exact rational arithmetic: ceil(7/100 * 100) must be 7, not 8.
    """
    return max(1, math.ceil(Fraction(n) * Fraction(str(percent)) / 100))


def weighted_sets(baskets: DataFrame, items_col: str = "ports", weight_col: str | None = None) -> DataFrame:
    """(items, weight): identical item sets collapsed into one weighted row.

    Empty sets are kept (as one row) so that the weights sum to the number of
    entities without another pass over the input.  With ``weight_col`` the
    input rows are already weighted (e.g. a running count per set).
    """
    weight = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    return baskets.groupBy(F.col(items_col).alias("items")).agg(weight.cast("bigint").alias("weight"))


def item_supports(weighted: DataFrame) -> DataFrame:
    """(item, support) over a weighted set table."""
    return (
        weighted.select(F.explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(F.sum("weight").alias("support"))
    )


def trim_to(weighted: DataFrame, keep_items: DataFrame, min_len: int) -> DataFrame:
    """Remove items not in ``keep_items`` from every set; re-collapse.

    The items to keep travel as one array.  With a relative threshold there are at
    most 100 / percent times the mean set size of them, however many rows there are.
    """
    keep = keep_items.agg(F.collect_list("item")).scalar()
    trimmed = weighted.select(F.sort_array(F.array_intersect("items", keep)).alias("items"), "weight")
    return trimmed.where(F.size("items") >= min_len).groupBy("items").agg(F.sum("weight").alias("weight"))


@dataclass
class MiningResult:
    """Frequent itemsets plus what they were measured against.

    ``by_support``: items (by single-item support descending, then text), size,
    support.  ``supports``: every frequent single item with its support
    (``n_frequent`` rows).  ``n``: number of entities.  ``min_count``: the
    support threshold used.
    """

    by_support: DataFrame
    supports: DataFrame
    n_frequent: int
    n: int
    min_count: int

    @property
    def itemsets(self) -> DataFrame:
        """Itemsets with items in text order."""
        return self.by_support.withColumn("items", F.sort_array("items"))

    def ordered(self) -> DataFrame:
        """Itemsets with items ordered by single-item support, then text."""
        return self.by_support


def mine_itemsets(baskets: DataFrame, min_count: int | None = None, min_percent: float | None = None,
                  max_size: int = 3, min_size: int = 2, items_col: str = "ports",
                  weight_col: str | None = None) -> MiningResult:
    """Every item set of ``min_size``..``max_size`` items with enough support.

    ``baskets`` has one row per entity and an item set (each item once) in
    ``items_col``.  Give either an absolute ``min_count`` or ``min_percent``
    of the entities (rounded up).  A set is kept when support >= threshold.
    """
    if (min_count is None) == (min_percent is None):
        raise ValueError("give exactly one of min_count and min_percent")
    spark = baskets.sparkSession
    weighted = materialize(weighted_sets(baskets, items_col, weight_col))
    n = int(weighted.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])
    if min_count is None:
        min_count = percent_min_count(n, min_percent)
    supports = materialize(item_supports(weighted).where(F.col("support") >= min_count))
    n_frequent = supports.count()

    levels = []
    if min_size <= 1:
        levels.append(
            supports.select(F.array("item").alias("items"), F.lit(1).alias("size"), "support")
        )
    if max_size >= 2 and n_frequent >= 2:
        names = [r["item"] for r in supports.orderBy(F.desc("support"), "item").collect()]
        trimmed, common = trim_to(weighted, supports, 2), names[:COMMON]
        if len(names) > len(common):
            trimmed = materialize(trimmed)
            levels += [
                sets_with_rare_items(trimmed, names, len(common), size, max(1, min_count)).select("items", F.lit(size).alias("size"), "support")
                for size in range(max(2, min_size), max_size + 1)
            ]
            trimmed = trim_to(trimmed, supports.orderBy(F.desc("support"), "item").limit(len(common)), 2)
        chunks = basket_chunks(trimmed, common)
        found = spark.range(len(common)).select(F.col("id").alias("up"), F.col("id").cast("int").alias("core"))
        found, n_sets = found.select("*", F.array("core").alias("items")), len(common)
        for size in range(2, max_size + 1):
            counts = count_with_items(chunks, found.select("*", block_of(n_sets, "up")), len(common))
            counts = counts.where((F.col("item") > F.col("core")) & (F.col("n") >= min_count))
            found = materialize(counts.join(found.select("up", F.col("items").alias("before")), "up").select(
                F.monotonically_increasing_id().alias("up"), F.col("item").alias("core"),
                F.concat("before", F.array("item")).alias("items"), F.col("n").alias("support"),
            ))
            if size >= min_size:
                items = F.transform("items", lambda i: F.get(F.lit(common), i))
                levels.append(found.select(items.alias("items"), F.lit(size).alias("size"), "support"))
            n_sets = found.count()
            if n_sets == 0:
                break
    if levels:
        out = levels[0]
        for lv in levels[1:]:
            out = out.unionByName(lv)
        out = out.select(F.col("items").cast("array<string>"), F.col("size").cast("int"),
                         F.col("support").cast("bigint"))
    else:
        out = spark.createDataFrame([], ITEMSET_SCHEMA)
    return MiningResult(out, supports, n_frequent, n, min_count)


def association_rules(itemsets: DataFrame, n: int, min_confidence: float = 0.8) -> DataFrame:
    """Single-consequent rules A -> c from frequent sets of size >= 2.

    ``itemsets`` must hold every frequent set of sizes 1..max with text-sorted
    ``items`` (the antecedent of a frequent set is frequent, so its support is
    always found).  confidence = support(S)/support(A); lift =
    confidence / (support({c}) / n).
    """
    multi = itemsets.where(F.col("size") >= 2)
    rules = multi.select(
        F.col("items").alias("set_items"),
        F.col("support"),
        F.explode("items").alias("consequent"),
    ).select(
        F.array_remove("set_items", F.col("consequent")).alias("antecedent"),
        "consequent",
        "support",
    )
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("ante_support"))
    single = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("cons_support")
    )
    out = rules.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("support") / F.col("ante_support")
    out = out.select(
        "antecedent",
        "consequent",
        "support",
        conf.alias("confidence"),
        (conf / (F.col("cons_support") / F.lit(float(n)))).alias("lift"),
    )
    return out.where(F.col("confidence") >= min_confidence)


def pair_counts(baskets: DataFrame, items_col: str = "ports") -> DataFrame:
    """(a, b, together) for every pair co-occurring in some row's ordered set.

    Pairs keep the order the items have in the row (a before b), so callers
    pass sets already ordered the way they want pairs oriented.
    """
    weighted = weighted_sets(baskets.where(F.size(items_col) >= 2), items_col)
    first = weighted.select("weight", "items", F.posexplode("items").alias("p", "a"))
    pairs = first.select(
        "weight", "a",
        F.explode(F.slice("items", F.col("p") + 2, F.greatest(F.size("items"), F.lit(1)))).alias("b"),
    )
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("together"))


def grouped_frequent_pairs(baskets: DataFrame, group_col: str, min_percent: float = 1.0,
                           items_col: str = "ports") -> DataFrame:
    """Per group, the pairs held by at least ``min_percent``% of that group's rows.

    Same scheme as ``mine_itemsets`` with every step keyed by the group as
    well: sets are collapsed per (group, set), per-group thresholds come from
    the collapsed weights, each set is cut to the frequent items of its
    group, and pairs are generated inside rows.  Result: group, items
    (text order), support.
    """
    frac = Fraction(str(min_percent)) / 100
    num, den = frac.numerator, frac.denominator
    weighted = materialize(
        baskets.groupBy(group_col, F.col(items_col).alias("items")).agg(F.count(F.lit(1)).alias("weight"))
    )
    thresholds = weighted.groupBy(group_col).agg(F.sum("weight").alias("n")).select(
        group_col,
        F.greatest(F.lit(1), ((F.col("n") * num + (den - 1)) / den).cast("bigint")).alias("min_count"),
    )
    thresholds = materialize(thresholds)
    supports = (
        weighted.select(group_col, "weight", F.explode("items").alias("item"))
        .groupBy(group_col, "item").agg(F.sum("weight").alias("support"))
        .join(thresholds, group_col)
        .where(F.col("support") >= F.col("min_count"))
        .groupBy(group_col)
        .agg(F.collect_list("item").alias("keep"))
    )
    trimmed = (
        weighted.join(materialize(supports), group_col)
        .select(group_col, "weight", F.sort_array(F.array_intersect("items", "keep")).alias("trimmed"))
        .where(F.size("trimmed") >= 2)
        .groupBy(group_col, "trimmed")
        .agg(F.sum("weight").alias("weight"))
    )
    first = trimmed.select(group_col, "weight", "trimmed", F.posexplode("trimmed").alias("p", "a"))
    pairs = first.select(
        group_col, "weight", "a",
        F.explode(F.slice("trimmed", F.col("p") + 2, F.greatest(F.size("trimmed"), F.lit(1)))).alias("b"),
    )
    counted = pairs.groupBy(group_col, "a", "b").agg(F.sum("weight").alias("support"))
    return (
        counted.join(thresholds, group_col)
        .where(F.col("support") >= F.col("min_count"))
        .select(group_col, F.array("a", "b").alias("items"), F.col("support").cast("bigint"))
    )
