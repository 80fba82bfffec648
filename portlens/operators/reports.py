"""Cluster reports: label ratios, flagged clusters, breakdowns, notable items.

All of them are one grouped aggregation over the assigned rows; the
per-cluster tables they produce are k-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_ratio(assigned: DataFrame, label_col: str = "mirai", cluster_col: str = "cluster",
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Per non-empty cluster: size, label_count (label true) and label_ratio.

    A null label counts in the size only.  Every cluster is reported,
    whatever its id.
    """
    g = assigned.groupBy(*keys, cluster_col).agg(
        F.count(F.lit(1)).alias("size"), F.count_if(F.col(label_col)).alias("label_count")
    )
    return g.withColumn("label_ratio", F.col("label_count") / F.col("size"))


def flag_clusters(ratios: DataFrame, centers: DataFrame, min_ratio: float = 0.2,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Clusters whose label ratio is strictly above ``min_ratio``, with their centre.

    ``centers`` has the key columns, ``cluster`` and ``center``.  Both sides
    have one row per cluster, so the join is k-sized.
    """
    flagged = ratios.where(F.col("label_ratio") > min_ratio)
    return flagged.join(F.broadcast(centers), [*keys, "cluster"])


def breakdown(assigned: DataFrame, by, count_col: str = "members", cluster_col: str = "cluster",
              keys: tuple[str, ...] = ()) -> DataFrame:
    """Member counts per (cluster, ``by``); one pass with map-side combining."""
    return assigned.groupBy(*keys, cluster_col, by).agg(F.count(F.lit(1)).alias(count_col))


def notable_items(assigned: DataFrame, items_col: str = "ports", min_share: float = 0.5, top: int = 3,
                  cluster_col: str = "cluster", keys: tuple[str, ...] = (), weight_col: str | None = None) -> DataFrame:
    """Per cluster, up to ``top`` items held by at least ``min_share`` of its members.

    With ``weight_col`` each row stands for that many members.  share = members holding the item / members.  Ranked by share descending,
    then item text; the window runs over the few items that pass the share
    test in each cluster.
    """
    weight = (F.col(weight_col) if weight_col else F.lit(1)).alias("_members")
    sizes = assigned.groupBy(*keys, cluster_col).agg(F.sum(weight).alias("_size"))
    per_item = (
        assigned.select(*keys, cluster_col, weight, F.explode(items_col).alias("port"))
        .groupBy(*keys, cluster_col, "port")
        .agg(F.sum("_members").alias("_holders"))
    )
    shares = per_item.join(sizes, [*keys, cluster_col]).select(
        *keys, cluster_col, "port", (F.col("_holders") / F.col("_size")).alias("share")
    ).where(F.col("share") >= min_share)
    w = Window.partitionBy(*keys, cluster_col).orderBy(F.col("share").desc(), F.col("port"))
    ranked = shares.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(*keys, cluster_col, F.col("rank").cast("int"), "port", "share")
