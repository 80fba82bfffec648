"""Uniform shuffle of a table into shards of exact size.

A random permutation of n rows, cut into shards, sends from each partition a
number of rows to each shard that follows a multivariate hypergeometric law.
The order is turned round here: those counts are drawn first, from the
partition sizes alone.  Every partition then permutes its own rows and deals
them out by the counts, and every shard permutes what it received.  The result
is distributed like one global random permutation, yet the rows cross the
network once and no step needs a global sort.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlens.llm.columns import others, unused
from portlens.session import materialize

OUTPUT = ["shard", "slot"]


def hypergeometric(rng: np.random.Generator, good: int, total: int, draws: int) -> int:
    """How many of ``draws`` rows, taken from ``total``, are among the ``good`` ones.

    Inverts the distribution over 14 standard deviations round its mean, from
    the ratios of neighbouring probabilities, so any population size works.
    """
    low, high = max(0, draws - (total - good)), min(good, draws)
    if low == high:
        return low
    share = good / total
    spread = 14 * (draws * share * (1 - share) * (total - draws) / max(total - 1, 1)) ** 0.5 + 20
    low, high = max(low, int(draws * share - spread)), min(high, int(draws * share + spread))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (total - good - draws + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def communication_matrix(sizes: list[int], capacities: list[int], seed: int) -> list[list[int]]:
    """Rows each partition sends to each shard; the sums match both arguments exactly."""
    rng, room, matrix = np.random.default_rng(seed), list(capacities), []
    for size in sizes:
        left, total, row = size, sum(room), []
        for space in room:
            row.append(hypergeometric(rng, space, total, left) if left else 0)
            total -= space
            left -= row[-1]
        room = [space - sent for space, sent in zip(room, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, rows_per_sort: int = 1_000_000
) -> DataFrame:
    """``rows`` in uniform random order, as ``shard`` (from 0) and ``slot`` (from 0, gapless).

    Shard sizes differ by one row at most; with fewer rows than shards the
    last shards stay empty.  Every row is placed, repeated and null ones too.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced.  Only the
    row counts of partitions reach the driver.  ``rows_per_sort`` bounds
    (up to chance) how many rows of a shard one task sorts.
    """
    spark = rows.sparkSession
    rows = rows.select(*others(rows, OUTPUT))
    kept = others(rows, [])
    at, order = unused(rows, "at", "order")
    # The id that Spark gives a row holds its partition and its position there,
    # which is random after the local sort.  Written down once, both stay the
    # same whatever is computed again later.
    placed = materialize(
        rows.withColumn(order, F.xxhash64(F.rand(seed), F.lit(seed)))
        .sortWithinPartitions(order)
        .withColumn(at, F.monotonically_increasing_id())
    )
    part, position = F.shiftright(at, 33), F.col(at).bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    total = sum(n for _, n in sizes)
    capacities = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([n for _, n in sizes], capacities, seed)
    source, ends = unused(placed, "source", "ends")
    deals = materialize(
        spark.createDataFrame(
            [(p, np.cumsum(row).tolist()) for (p, _), row in zip(sizes, matrix, strict=True)],
            f"{source} long, {ends} array<long>",
        )
    )
    chunks = max(1, -(-capacities[0] // rows_per_sort))
    chunk, first = unused(deals.join(placed), "chunk", "first")
    dealt = placed.join(deals, part == F.col(source)).select(
        *kept,
        order,
        at,
        F.size(F.filter(ends, lambda end: end <= position)).alias("shard"),
        F.pmod(F.xxhash64(order, F.lit(seed + 1)), F.lit(chunks)).alias(chunk),
    )
    if chunks == 1:
        dealt = dealt.withColumn(first, F.lit(0).cast("long"))
    else:
        before = Window.partitionBy("shard").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
        counts = dealt.groupBy("shard", chunk).agg(F.count("*").alias(first))
        starts = materialize(counts.withColumn(first, F.coalesce(F.sum(first).over(before), F.lit(0))))
        dealt = dealt.join(starts, ["shard", chunk])
    again = Window.partitionBy("shard", chunk).orderBy(F.xxhash64(order, F.lit(seed + 2)), at)
    return dealt.select(*kept, "shard", (F.col(first) + F.row_number().over(again) - 1).alias("slot"))
