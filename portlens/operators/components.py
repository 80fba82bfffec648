"""Connected components of a graph of links, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of ``links`` (a, b).

    Each round points every root at the smallest root that it is linked to,
    then follows pointers to their end, and goes on with the links between
    what is still apart.  Components shrink by half at least in each round.
    A node that is linked only to itself has no row.
    """
    links = materialize(downward(links))
    steps: list[DataFrame] = []
    while not links.isEmpty():
        # A larger node may point at a smaller one only, so pointers can't form a circle.
        step = materialize(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
        while True:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            if step.join(shuffled(further), "root", "left_semi").isEmpty():
                break
            step = materialize(step.join(shuffled(further), "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        steps.append(step)
        links = materialize(downward(follow(follow(links, "a", step), "b", step)))
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    nodes = steps[0]
    for step in steps[1:]:
        nodes = follow(nodes, "root", step).unionByName(step)
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())


def downward(links: DataFrame) -> DataFrame:
    """Each link between two nodes once, from the larger node to the smaller."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def shuffled(table: DataFrame) -> DataFrame:
    """``table``, to be joined by a shuffle.

    Spark judges a stored table by its compressed files.  One that looks small enough
    to be sent to all executors can be many times as large in the driver's memory.
    """
    return table.hint("merge")


def follow(rows: DataFrame, column: str, step: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by their roots in ``step``."""
    found = step.select(F.col("node").alias(column), F.col("root").alias("root_found"))
    return rows.join(shuffled(found), column, "left").withColumn(column, F.coalesce("root_found", column)).drop("root_found")
