"""Column profiling: summaries, guarded correlations, histograms, buckets.

Each statistic family is a single aggregation pass (all columns at once),
then a small unpivot; no statistic runs its own job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.functions.columns import HISTOGRAM_EDGES


def _unpivot(wide: DataFrame, structs: list) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, count, mean, stddev, min, max) over non-null values, as doubles.

    stddev is the sample deviation (n-1), null below two values; min and max
    are null when a column has no value.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    return _unpivot(
        wide,
        [
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__n").cast("bigint").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in cols
        ],
    )


def pearson(x: str, y: str) -> F.Column:
    """Pearson r over rows where both are non-null; null when undefined.

    Undefined means fewer than two pairs or a constant side.  Constancy is
    tested exactly (min == max over the pairs): the running sums of a
    constant column need not come out exactly zero.  Built from regression
    sums with ``try_divide`` so no input raises, and clamped to [-1, 1]
    against rounding.
    """
    xx, yy = F.col(x).cast("double"), F.col(y).cast("double")
    both = xx.isNotNull() & yy.isNotNull()
    x_varies = F.min(F.when(both, xx)) < F.max(F.when(both, xx))
    y_varies = F.min(F.when(both, yy)) < F.max(F.when(both, yy))
    r = F.try_divide(F.regr_sxy(yy, xx), F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx)))
    return F.when((F.regr_count(yy, xx) >= 2) & x_varies & y_varies,
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(x, y, pairs, r) for each column pair, all in one aggregation."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        aggs += [
            F.regr_count(F.col(y).cast("double"), F.col(x).cast("double")).alias(f"p{i}__n"),
            pearson(x, y).alias(f"p{i}__r"),
        ]
    wide = df.agg(*aggs)
    return _unpivot(
        wide,
        [
            F.struct(
                F.lit(x).alias("x"), F.lit(y).alias("y"),
                F.col(f"p{i}__n").cast("bigint").alias("pairs"), F.col(f"p{i}__r").alias("r"),
            )
            for i, (x, y) in enumerate(pairs)
        ],
    )


def histogram(df: DataFrame, col: str, edges: Sequence[float] = HISTOGRAM_EDGES,
              count_col: str = "profiles") -> DataFrame:
    """(bin, lower, upper, count) over explicit edges; [lo, hi), the last closed.

    Null, NaN and out-of-range values fall in no bin.  Every bin is listed,
    empty ones with 0.
    """
    v = F.col(col).cast("double")
    n = len(edges) - 1
    aggs = []
    for i in range(n):
        upper_ok = v <= edges[i + 1] if i == n - 1 else v < edges[i + 1]
        aggs.append(F.count_if((v >= edges[i]) & upper_ok).alias(f"b{i}"))
    wide = df.agg(*aggs)
    return _unpivot(
        wide,
        [
            F.struct(
                F.lit(i).alias("bin"), F.lit(float(edges[i])).alias("lower"),
                F.lit(float(edges[i + 1])).alias("upper"), F.col(f"b{i}").cast("bigint").alias(count_col),
            )
            for i in range(n)
        ],
    )


def bucket_counts(df: DataFrame, bucket_col: str, n_buckets: int, count_col: str = "profiles") -> DataFrame:
    """(bucket, count) for every bucket 0..n-1 (zeros included) plus null if present.

    Counted in one pass with conditional counts, so the listing of empty
    buckets needs no join.
    """
    b = F.col(bucket_col)
    aggs = [F.count_if(b == i).alias(f"b{i}") for i in range(n_buckets)]
    aggs.append(F.count_if(b.isNull()).alias("bnull"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("bucket"), F.col(f"b{i}").alias(count_col)) for i in range(n_buckets)]
    rows.append(F.struct(F.lit(None).cast("int").alias("bucket"), F.col("bnull").alias(count_col)))
    out = _unpivot(wide, rows)
    return out.where(F.col("bucket").isNotNull() | (F.col(count_col) > 0))
