"""Single-item statistics: frequency, rank, vocabulary, membership.

Input tables have one row per entity and an ``array<string>`` item set that
holds each item once (see ``portlens.functions.basket``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def explode_items(baskets: DataFrame, items_col: str = "ports", item_col: str = "port",
                  keep: Sequence[str] = ("id",)) -> DataFrame:
    """One row per (entity, item); entities with an empty set have no row."""
    return baskets.select(*keep, F.explode(items_col).alias(item_col))


def item_frequency(baskets: DataFrame, items_col: str = "ports", item_col: str = "port",
                   count_col: str = "profiles") -> DataFrame:
    """Number of entities holding each item.

    ``explode`` + ``groupBy().count()``: Spark aggregates partially on the
    map side, so a hot item costs one row per task in the shuffle.
    """
    return (
        baskets.select(F.explode(items_col).alias(item_col))
        .groupBy(item_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def rank_order(count_col: str = "profiles", item_col: str = "port") -> list:
    """Rank order: count descending, ties by item text ascending."""
    return [F.col(count_col).desc(), F.col(item_col).asc()]


def global_rank(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """1-based consecutive positions of all rows in a total ``order``, computed
    without gathering the rows in one task.

    The rows are range-partitioned and sorted, then written once with their
    partition id and an increasing id so every later pass sees the same
    layout.  Each partition's offset is the cumulative row count of the
    partitions before it (a window over one row per partition), and rows are
    numbered within their own partition.  ``order`` must be total (break
    ties), or equal rows get an arbitrary order.
    """
    from portlens.session import materialize

    laid_out = materialize(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    within = F.row_number().over(Window.partitionBy("_pid").orderBy("_mid"))
    return (
        laid_out.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_off") + within).cast("int"))
        .drop("_pid", "_mid", "_off")
    )


def ranked_items(freq: DataFrame, count_col: str = "profiles", item_col: str = "port",
                 rank_col: str = "rank") -> DataFrame:
    """Every item with its 1-based position in rank order (count descending,
    ties by item text), ranked without moving the item table into one task."""
    return global_rank(freq, rank_order(count_col, item_col), rank_col)


def top_items(freq: DataFrame, k: int = 50, count_col: str = "profiles", item_col: str = "port",
              rank_col: str = "rank") -> DataFrame:
    """The first ``k`` items in rank order, ranked 1..k (fewer if fewer exist).

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps k
    rows), so only k rows per task reach the final merge.
    """
    top = freq.orderBy(*rank_order(count_col, item_col)).limit(k)
    w = Window.orderBy(*rank_order(count_col, item_col))
    return top.withColumn(rank_col, F.row_number().over(w))


def vocabulary(top: DataFrame, item_col: str = "port", rank_col: str = "rank") -> list[str]:
    """Collect a top-k table to an ordered Python list (k is small by design)."""
    return [r[0] for r in top.orderBy(rank_col).select(item_col).collect()]


def containing(baskets: DataFrame, items: Sequence[str], items_col: str = "ports") -> DataFrame:
    """Rows whose item set holds every one of ``items``."""
    cond = F.lit(True)
    for it in items:
        cond = cond & F.array_contains(items_col, it)
    return baskets.where(cond)


def indicators(items: str | F.Column, vocab: Sequence[str], dtype: str = "int") -> F.Column:
    """Array of 0/1 membership flags, one per vocabulary item in order.

    A batch of rows is looked up in the vocabulary at once.  One ``array_contains``
    per item would make a method too long for the JVM to compile.
    """
    if not vocab:
        return F.array().cast(f"array<{dtype}>")
    vocab, number = list(vocab), np.dtype({"int": "int32", "double": "float64"}[dtype])

    @F.arrow_udf(f"array<{dtype}>")
    def flags(sets: pa.Array) -> pa.Array:
        held = pc.index_in(sets.flatten(), pa.array(vocab, sets.type.value_type))
        rows, known = pc.list_parent_indices(sets).to_numpy(zero_copy_only=False), held.is_valid().to_numpy(zero_copy_only=False)
        out = np.zeros((len(sets), len(vocab)), number)
        out[rows[known], held.drop_null().to_numpy()] = 1
        return pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * len(vocab), out.ravel())

    return flags(items)
