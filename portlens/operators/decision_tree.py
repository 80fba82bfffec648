"""A small decision tree that tells groups apart by the items their members hold.

Each level takes one aggregation for all its nodes; rows carry the answers given so
far, so no node's rows are gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlens.session import materialize


def _questions(rows: DataFrame) -> DataFrame:
    """For each node (``holds``, ``lacks``) the item whose presence lowers the impurity most, if any does.

    With w members of a group among W in a node, the Gini impurity times W is
    W - sum(w^2) / W; so the best question has the greatest sum of such terms
    over both answers.
    """
    node = ["holds", "lacks"]
    groups = rows.groupBy(*node, "group").agg(F.sum("weight").cast("double").alias("w"))
    held = rows.select(*node, "group", "weight", F.explode("items").alias("item")).groupBy(*node, "group", "item")
    held = held.agg(F.sum("weight").cast("double").alias("h")).join(groups, [*node, "group"])
    nodes = groups.groupBy(*node).agg(F.sum("w").alias("all"), F.sum(F.col("w") * F.col("w")).alias("squares"))
    # Groups of which nobody holds the item are in the node's squares already.
    items = held.groupBy(*node, "item").agg(
        F.sum("h").alias("with"), F.sum(F.col("h") * F.col("h")).alias("yes"), F.sum(F.col("h") * (2 * F.col("w") - F.col("h"))).alias("less")
    )
    asked = items.join(nodes, node).where("with < all")
    score = F.col("yes") / F.col("with") + (F.col("squares") - F.col("less")) / (F.col("all") - F.col("with"))
    useful = asked.withColumn("score", score).where(F.col("score") > F.col("squares") / F.col("all") * (1 + 1e-12))
    first = F.row_number().over(Window.partitionBy(*node).orderBy(F.desc("score"), "item"))
    return useful.withColumn("place", first).where("place = 1").select(*node, F.col("item").alias("question"))


def explain_groups(members: DataFrame, items_col: str, group_col: str, weight_col: str, depth: int = 5) -> DataFrame:
    """The leaves of a tree that asks up to ``depth`` times whether a member holds an item.

    Every question is the one that lowers the Gini impurity most.  ``members`` has the
    items to ask for (each once), the group and how many members the row stands for.
    Returns one row per leaf: ``holds`` and ``lacks`` (text order), its members, their
    most frequent group (ties to the lowest) and how many are in that group.
    """
    none = F.array().cast("array<string>")
    rows = members.groupBy(F.col(items_col).alias("items"), F.col(group_col).alias("group")).agg(F.sum(weight_col).alias("weight"))
    rows = materialize(rows.select("*", none.alias("holds"), none.alias("lacks")))
    for _ in range(depth):
        asked = rows.join(_questions(rows), ["holds", "lacks"], "left")
        yes = F.array_contains("items", F.col("question"))
        with_item = [F.sort_array(F.array_append(c, F.col("question"))) for c in ("holds", "lacks")]
        rows = materialize(asked.select(
            "items", "group", "weight",
            F.when(yes, with_item[0]).otherwise(F.col("holds")).alias("holds"),
            F.when(~yes, with_item[1]).otherwise(F.col("lacks")).alias("lacks"),
        ))
    groups = rows.groupBy("holds", "lacks", "group").agg(F.sum("weight").alias("n"))
    most = F.max(F.struct("n", F.negative("group").alias("group"))).alias("most")
    leaves = groups.groupBy("holds", "lacks").agg(F.sum("n").alias("members"), most)
    return leaves.select("holds", "lacks", "members", F.negative("most.group").alias("group"), F.col("most.n").alias("matching"))
