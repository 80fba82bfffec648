"""Nearest vectors by inner product, through binary codes.

A rotation learnt from a sample turns each vector into a code of signs, such
that near vectors differ in few bits.  Codes are cut into substrings, each with
an index of its own.  Two codes that differ in at most r bits agree in at
least one of m substrings up to r/m bits (the pigeonhole principle), so looking
up each substring with that tolerance finds every code within r bits.  What is
found is ranked by the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits in which two bytes differ.
DIFFERENCE = np.array([[(a ^ b).bit_count() for b in range(256)] for a in range(256)], np.uint8)


def usable(vector: Column) -> Column:
    """Not null, not all zeros, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_rotations(sample: np.ndarray, tables: int, steps: int = 20, seed: int = 0) -> np.ndarray:
    """Rotations after which the signs lose as little of the sample as possible.

    Each starts at random, and in turn sets the signs and turns the vectors
    towards them.  Vectors are brought to length one first.
    """
    rng, size = np.random.default_rng(seed), sample.shape[1]
    rows = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    found = []
    for _ in range(tables):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(rows.T @ np.sign(rows @ turn))
            turn = left @ right
        found.append(turn)
    return np.hstack(found)


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """One row of bytes for each vector."""
    return np.packbits(vectors @ rotations > 0, axis=1)


def differing_bits(code: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """In how many bits each row of ``stored`` differs from ``code``, both as 64-bit words."""
    return np.bitwise_count(stored ^ code).sum(axis=1, dtype=np.int64)


def words_of(codes_: np.ndarray) -> np.ndarray:
    """Codes as rows of 64-bit words, filled up with zeros."""
    return np.ascontiguousarray(np.pad(codes_, ((0, 0), (0, -codes_.shape[1] % 8)))).view(np.uint64)


def substring_index(stored: np.ndarray, tolerance: int) -> np.ndarray:
    """For each byte of the codes and each value that a query may have there, a
    bitmap of the stored codes whose byte differs from it in at most ``tolerance`` bits."""
    parts = []
    for part in stored.T:
        held = np.packbits(part == np.arange(256)[:, None], axis=1)
        parts.append([np.bitwise_or.reduce(held[near], axis=0) for near in DIFFERENCE <= tolerance])
    return np.array(parts)


def within_radius(query: np.ndarray, index: np.ndarray, stored: np.ndarray, radius: int) -> np.ndarray:
    """Which of the ``stored`` codes (as 64-bit words) differ from the ``query`` code in at most ``radius`` bits."""
    reached = np.bitwise_or.reduce(index[np.arange(len(query)), query], axis=0)
    found = np.flatnonzero(np.unpackbits(reached, count=len(stored)))
    return found[differing_bits(words_of(query[None, :]), stored[found]) <= radius]


def best_scores(near: np.ndarray, scores: np.ndarray, rows: np.ndarray, vector: np.ndarray, ids: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``near`` by inner product, ties by id, and their exact scores.

    ``scores`` come from a matrix product, whose rounding depends on the rows
    around; so whatever is about as good as the last one wanted is scored anew.
    """
    if len(near) > neighbours:
        last = np.partition(scores[near], -neighbours)[-neighbours]
        near = near[scores[near] >= last - 1e-9 * (1 + abs(last))]
    exact = (rows[near] * vector).sum(axis=1)
    best = np.lexsort((ids[near], -exact))[:neighbours]
    return ids[near][best], exact[best]


def search(
    queries: DataFrame,
    vectors: DataFrame,
    neighbours: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 4,
    radius_share: float = 0.46,
    sample_rows: int = 20_000,
    rows_per_block: int = 8192,
    queries_per_block: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """For each query its nearest found vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the inner product of the original vectors in double precision;
    ties go to the smaller id.  A query's own id is no neighbour of it.  Vectors
    that are null, all zeros, or hold null or non-finite components take no
    part; so do those of another length than most.  The codes have ``tables``
    bits for each dimension, learnt from about ``sample_rows`` vectors.  Codes
    that differ in more than ``radius_share`` of the bits are not looked at,
    unless a block has fewer than ``neighbours`` others.

    Queries and vectors are dealt into blocks; every block of queries meets
    every block of vectors once, and passes on its nearest ones only.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(usable(F.col("vector")))

    stored, asked = clean(vectors), clean(queries)
    sizes = stored.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    stored, asked = (rows.filter(F.size("vector") == sizes["size"]) for rows in (stored, asked))
    sample = stored.filter(F.rand(seed) < sample_rows / sizes["count"]).limit(2 * sample_rows).toPandas()["vector"]
    sample = np.stack(sample) if len(sample) else np.eye(sizes["size"])
    rotations = learn_rotations(sample, tables, seed=seed)
    radius = int(radius_share * tables * sizes["size"])

    def nearest(asked_rows: pd.DataFrame, stored_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked_rows) and len(stored_rows):
            ids, rows = stored_rows["id"].to_numpy(), np.stack(stored_rows["vector"])
            held = codes(rows, rotations)
            index, held = substring_index(held, radius // held.shape[1]), words_of(held)
            for at in range(0, len(asked_rows), 256):
                some = asked_rows.iloc[at : at + 256]
                wanted = np.stack(some["vector"])
                for query, vector, code, scores in zip(some["id"], wanted, codes(wanted, rotations), wanted @ rows.T, strict=True):
                    near = within_radius(code, index, held, radius)
                    near = near[ids[near] != query]
                    if len(near) < neighbours:
                        near = np.flatnonzero(ids != query)
                    found_ids, exact = best_scores(near, scores, rows, vector, ids, neighbours)
                    found.append(pd.DataFrame({"query_id": query, "vec_id": found_ids, "score": exact}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    blocks = -(-sizes["count"] // rows_per_block)
    query_blocks = -(-asked.count() // queries_per_block) or 1

    def deal(rows: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        """Rows in blocks, repeated for each block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(other, F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, other_parts - 1)))))

    left = deal(asked, "q", query_blocks, "v", blocks).groupBy("q", "v")
    right = deal(stored, "v", blocks, "q", query_blocks).groupBy("q", "v")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        left.cogroup(right).applyInPandas(nearest, schema)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )
