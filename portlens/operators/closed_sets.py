"""Closed itemsets of any size: those that can't grow without losing support.

They are found level by level, each once, by the extension rule of Uno et al.'s
LCM: a closed set P grows by an item k after the one it was last grown by, and all
items that come along in every basket join it.  The result is kept if none of these
comes before k; otherwise another set leads to it.

Neither the length of a basket nor that of a set matters (see ``set_counts``), while
listing the subsets of a basket with a thousand frequent items would never end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.operators.itemsets import ITEMSET_SCHEMA, item_supports, percent_min_count, trim_to, weighted_sets
from portlens.operators.set_counts import basket_chunks, block_of, count_with_items
from portlens.session import discard, materialize


def closed_itemsets(baskets: DataFrame, min_percent: float = 1.0, items_col: str = "ports") -> DataFrame:
    """Every closed item set held by at least ``min_percent``% of the rows (rounded up).

    ``baskets`` has one row per entity with an item set (each item once, maybe none)
    in ``items_col``.  Returns ``items`` (text order), ``size`` and ``support``.  The
    support of any other frequent set is the highest among the closed sets holding it.

    The frequent items pass through the driver: at most 100 / ``min_percent`` times the
    mean basket size.  Sets and baskets don't.
    """
    weighted = materialize(weighted_sets(baskets, items_col))
    min_count = percent_min_count(weighted.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0], min_percent)
    supports = materialize(item_supports(weighted).where(F.col("support") >= min_count))
    # Rare items first: what comes along with an item is mostly more frequent than it.
    items = [r.item for r in supports.orderBy("support", "item").select("item").collect()]
    if not items:
        return baskets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)
    chunks = basket_chunks(trim_to(weighted, supports, 0), items)

    none = F.array().cast("array<int>")
    sets = baskets.sparkSession.range(1).select(F.col("id").alias("up"), F.lit(-1).alias("core"), none.alias("closed"), none.alias("items"), F.lit(0).alias("block"))
    levels = []
    while True:
        counts = count_with_items(chunks, sets, len(items)).groupBy("up", "core").agg(
            F.max(F.when(F.col("item") < 0, F.col("n"))).alias("support"),
            F.sort_array(F.collect_list(F.when(F.col("item") >= 0, F.struct("item", "n")))).alias("with"),
        )
        grown = counts.join(sets.select("up", "core", F.col("closed").alias("before")), ["up", "core"]).select(
            "core", "before", "support",
            F.transform(F.filter("with", lambda x: x.n == F.col("support")), lambda x: x.item).alias("closed"),
            F.transform(F.filter("with", lambda x: (x.n < F.col("support")) & (x.n >= min_count) & (x.item > F.col("core"))), lambda x: x.item).alias("next"),
        )
        had, has = (F.filter(c, lambda x: x < F.col("core")) for c in ("before", "closed"))
        found = materialize(grown.where(had == has).select("closed", "support", "next", F.monotonically_increasing_id().alias("up")))
        levels.append(found.select("closed", "support"))
        more = found.agg(F.sum(F.size("next"))).first()[0] or 0
        if not more:
            break
        sets = found.select("up", "closed", F.explode("next").alias("core")).select(
            "up", "core", "closed", F.concat("closed", F.array("core")).alias("items"), block_of(more, "up", "core")
        )
    for table in (weighted, supports, chunks):
        discard(table)
    closed = levels[0]
    for level in levels[1:]:
        closed = closed.union(level)
    names = F.lit(items)
    named = closed.where(F.size("closed") > 0).select(F.sort_array(F.transform("closed", lambda k: F.get(names, k))).alias("items"), "support")
    return named.select("items", F.size("items").alias("size"), "support")
