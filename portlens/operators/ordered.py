"""Looking at earlier and later rows of a key that may hold a large share of all rows.

A window over a key puts all its rows into one task.  Here rows are dealt out
by ranges of (key, order) instead, so that a large key is cut into several
parts.  Windows run within the parts, and the few keys that were cut get what
they need to know of their other parts from a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlens.session import materialize


def in_parts(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``rows`` dealt out by ranges of ``key`` and ``order``, with the number of their ``part``."""
    return materialize(rows.repartitionByRange(key, *order).withColumn("part", F.spark_partition_id()))


def cut_keys(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """For each key in several parts, ``parts``: the aggregate ``value`` of each part.

    A part begins in the middle of one key at most, so this table has fewer
    rows than there are parts and may be sent to all executors.
    """
    each = rows.groupBy(key, "part").agg(value.alias("value"))
    parts = each.groupBy(key).agg(F.collect_list(F.struct("part", "value")).alias("parts"))
    return F.broadcast(parts.filter(F.size("parts") > 1))


def with_next(rows: DataFrame, key: str, order: Sequence[str], column: str, name: str) -> DataFrame:
    """``rows`` with the ``column`` of the next row of the same ``key`` as ``name``, null for the last.

    ``order`` must tell the rows of a key apart, and ``column`` must not be null.
    """
    rows = in_parts(rows, key, order)
    firsts = cut_keys(rows, key, F.min_by(column, F.struct(*order)))
    later = F.array_min(F.filter("parts", lambda p: p["part"] > F.col("part")))["value"]
    within = F.lead(column).over(Window.partitionBy(key, "part").orderBy(*order))
    return rows.withColumn(name, within).join(firsts, key, "left").withColumn(name, F.coalesce(name, later)).drop("part", "parts")


def with_running_max(rows: DataFrame, key: str, order: Sequence[str], column: str, name: str) -> DataFrame:
    """``rows`` with the largest ``column`` up to and including each row of the same ``key`` as ``name``."""
    rows = in_parts(rows, key, order)
    tops = cut_keys(rows, key, F.max(column))
    earlier = F.array_max(F.transform(F.filter("parts", lambda p: p["part"] < F.col("part")), lambda p: p["value"]))
    within = F.max(column).over(Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn(name, within).join(tops, key, "left").withColumn(name, F.greatest(name, earlier)).drop("part", "parts")
