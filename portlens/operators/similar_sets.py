"""Pairs of similar item sets, and density clusters over them.

The similarity of two sets is the share of their items that both hold
(Jaccard).  Similar pairs come from an exact join: items are ordered from the
rarest to the most common, and two sets that are similar enough share one of
their first few items in that order, so only those items are join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.operators.components import connected_components
from portlens.session import materialize


def rare_first(sets: DataFrame) -> DataFrame:
    """``sets`` (node, items) with the items of each in order of the number of sets that hold them."""
    items = sets.select("node", F.explode("items").alias("item"))
    held = items.groupBy("item").agg(F.count("*").alias("held"))
    ordered = F.array_sort(F.collect_list(F.struct("held", "item")))
    return items.join(held, "item").groupBy("node").agg(F.transform(ordered, lambda x: x["item"]).alias("items"))


def similar_pairs(sets: DataFrame, share: tuple[int, int] = (2, 3)) -> DataFrame:
    """Pairs of nodes ``a`` < ``b`` whose sets share at least the fraction ``share`` of their items.

    ``sets`` has ``node`` (unique) and ``items`` (each once); empty sets are
    similar to none.  With a similarity of p/q, sets of x and y items share at
    least p(x + y)/(p + q) of them.  That bounds the sizes that can meet, the
    number of items by which a set must be looked up (prefix), and the places
    that the first common item can have in both (positional filter).
    """
    p, q = share
    sets = materialize(rare_first(sets))
    size = F.size("items")
    prefix = size - F.ceil(size * p / q).cast("int") + 1
    keys = materialize(sets.select("node", size.alias("size"), F.posexplode(F.slice("items", F.lit(1), prefix)).alias("at", "item")))
    a, b = keys.alias("a"), keys.alias("b")
    left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    may = (
        (F.col("a.item") == F.col("b.item")) & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.size") * q >= F.col("b.size") * p) & (F.col("b.size") * q >= F.col("a.size") * p)
        & (left * (p + q) >= (F.col("a.size") + F.col("b.size")) * p)
    )
    pairs = a.join(b, may).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("items").alias(f"{end}_items")), end)
    both = F.size(F.array_intersect("a_items", "b_items"))
    return pairs.filter(both * (p + q) >= (F.size("a_items") + F.size("b_items")) * p).select("a", "b")


def density_clusters(sets: DataFrame, least: int, share: tuple[int, int] = (2, 3)) -> DataFrame:
    """``cluster`` and ``core`` of each node of ``sets`` (node, items, weight).

    A node is core if it and the nodes similar to it weigh ``least`` or more.
    Core nodes joined by a chain of similar core nodes form a cluster, named by
    its smallest core node.  Other nodes similar to a core node belong to its
    cluster, to that of the smallest name if there are several; the rest have
    none.  Nodes with an empty set are never core.
    """
    pairs = materialize(similar_pairs(sets.filter(F.size("items") > 0), share))
    ends = materialize(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    weights = sets.select("node", "weight")
    near = ends.join(weights.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("near"))
    full = F.coalesce("near", F.lit(0)) + F.col("weight") >= least
    nodes = materialize(sets.join(near, "node", "left").select("node", (full & (F.size("items") > 0)).alias("core")))
    core = nodes.filter("core").select("node")
    among = pairs.join(core.withColumnRenamed("node", "a"), "a", "left_semi").join(core.withColumnRenamed("node", "b"), "b", "left_semi")
    named = materialize(core.join(connected_components(among), "node", "left").select("node", F.coalesce("root", "node").alias("cluster")))
    edge = ends.join(core.withColumnRenamed("node", "a"), "a", "left_anti").join(named.withColumnRenamed("node", "b"), "b")
    joined = named.unionByName(edge.groupBy(F.col("a").alias("node")).agg(F.min("cluster").alias("cluster")))
    return nodes.join(joined, "node", "left").select("node", "cluster", "core")
