"""Categorical encodings: frequency index, one-hot, multi-hot, preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def frequency_index(df: DataFrame, col: str, index_col: str = "index") -> tuple[DataFrame, int]:
    """(category, index) table: categories by count descending, ties by text,
    numbered from 0 (MLlib StringIndexer's frequencyDesc order).  Nulls are
    not a category.  Returns the cached table and its row count.

    The ranking is distributed (``global_rank``).
    """
    from portlens.operators.items import global_rank

    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_rank(counts, [F.col("_n").desc(), F.col(col)], "_r")
    table = ranked.select(col, (F.col("_r") - 1).cast("int").alias(index_col)).cache()
    return table, table.count()


def one_hot_vector(index: Column, n_categories: int) -> Column:
    """array<double> of length n-1 with 1.0 at ``index`` (the last category is
    all zeros, OneHotEncoder's default ``dropLast``); null index gives null."""
    width = max(n_categories - 1, 0)
    zeros = F.array_repeat(F.lit(0.0), width) if width else F.array().cast("array<double>")
    return F.when(index.isNotNull(),
                  F.transform(zeros, lambda _v, i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0))))


def one_hot(df: DataFrame, col: str, index_col: str = "index", vector_col: str = "one_hot") -> DataFrame:
    """Add a frequency index and its one-hot vector for categorical ``col``."""
    table, n = frequency_index(df, col, index_col)
    out = df.join(table, col, "left")
    return out.withColumn(vector_col, one_hot_vector(F.col(index_col), n))


def multi_hot(df: DataFrame, items_col: str, vocab: Sequence[str], prefix: str = "Port") -> DataFrame:
    """One boolean column per vocabulary item, named ``prefix + item``, added in
    one projection.  A row may set none or many of them."""
    return df.select("*", *[F.array_contains(items_col, v).alias(prefix + v) for v in vocab])


def preview(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-n), so a
    preview is the same on every run."""
    return df.orderBy(*order_by).limit(n)
