"""Counting many item sets over many baskets.

Sets are counted where the baskets lie, a block of sets and a chunk of baskets at a
time, by matrix products.  Only counts are shuffled, so a basket with thousands of
items costs no more than its row of the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.session import materialize

#: Cells of the largest matrix a task builds.
CELLS = 4_000_000
#: Sets that travel as one block.
BLOCK = 1000
#: Groups that rare items are dealt into; a basket travels to each at most once.
SHARDS = 200


def block_of(n_sets: int, *keys: str) -> Column:
    """Deals ``n_sets`` sets into blocks of about ``BLOCK``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_sets // BLOCK + 1)).alias("block")


def basket_chunks(weighted: DataFrame, items: list[str]) -> DataFrame:
    """The baskets as rows of up to ``CELLS`` / items baskets: item numbers, sizes and weights."""
    number, most = {item: k for k, item in enumerate(items)}, max(1, CELLS // len(items))

    def chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), most):
                part = batch.iloc[at : at + most]
                held = [np.array([number[item] for item in basket], np.int32) for basket in part["items"]]
                sizes, weights = np.array([len(h) for h in held], np.int64), part["weight"].to_numpy(np.int64)
                yield pd.DataFrame({"held": [np.concatenate(held).tobytes()], "sizes": [sizes.tobytes()], "weights": [weights.tobytes()]})

    return materialize(weighted.mapInPandas(chunk, "held binary, sizes binary, weights binary"))


def count_with_items(chunks: DataFrame, sets: DataFrame, n_items: int) -> DataFrame:
    """For each set (``up``, ``core``) and item the weight of baskets that hold both; item -1: the set alone."""

    def matrix(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        out = np.zeros(shape)
        out[rows, columns] = 1
        return out

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes, weights = np.frombuffer(row.sizes, np.int64), np.frombuffer(row.weights, np.int64)
                baskets = matrix(np.repeat(np.arange(len(sizes)), sizes), np.frombuffer(row.held, np.int32), (len(sizes), n_items))
                step = max(1, CELLS // max(len(sizes), n_items))
                for at in range(0, len(row.sets), step):
                    part = row.sets[at : at + step]
                    lengths = np.array([len(s["items"]) for s in part])
                    members = np.concatenate([np.asarray(s["items"], np.int64) for s in part])
                    asked = matrix(np.repeat(np.arange(len(part)), lengths), members, (len(part), n_items))
                    # Sums of ones and of weights stay far below 2^53, so they are exact.
                    inside = (asked @ baskets.T == lengths[:, None]) * weights.astype(float)
                    found = np.column_stack([inside.sum(axis=1), inside @ baskets])
                    s, item = np.nonzero(found)
                    up, core = (np.array([x[name] for x in part], np.int64)[s] for name in ("up", "core"))
                    yield pd.DataFrame({"up": up, "core": core, "item": item - 1, "n": found[s, item].astype(np.int64)})

    blocks = sets.groupBy("block").agg(F.collect_list(F.struct("up", "core", "items")).alias("sets")).drop("block")
    # Every set must meet every basket; Spark broadcasts the blocks only while they are small.
    counted = chunks.crossJoin(blocks).mapInPandas(count, "up long, core int, item int, n long")
    return counted.groupBy("up", "core", "item").agg(F.sum("n").alias("n"))


def sets_with_rare_items(weighted: DataFrame, items: list[str], common: int, size: int, min_count: int) -> DataFrame:
    """(items, support): the sets of ``size`` items in ``min_count`` baskets that hold a rare item.

    ``items`` is ordered by support, and those from number ``common`` on are rare.  Every set
    is counted at its rarest item, where all baskets with that item meet, so its count is
    final there.  Found sets are exploded last: until then those that differ only in their
    most frequent item are one row.
    """
    number = {item: k for k, item in enumerate(items)}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["shard", "held", "weight"]
        for batch in batches:
            rows, cells = [], 0
            for basket, weight in zip(batch["items"], batch["weight"]):
                held = np.sort(np.array([number[item] for item in basket], np.int32))
                rare = np.flatnonzero(held >= common)
                # A shard needs the basket up to the last of its own items.
                ends = dict(zip((held[rare] % SHARDS).tolist(), (rare + 1).tolist()))
                rows += [(shard, held[:end].tobytes(), weight) for shard, end in ends.items()]
                cells += sum(ends.values())
                if cells > CELLS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, cells = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes, weights = [], [], []
        for batch in batches:
            baskets = batch.column("held").to_pylist()
            held.append(np.frombuffer(b"".join(baskets), np.int32))
            sizes.append(np.array([len(basket) // 4 for basket in baskets]))
            weights.append(batch.column("weight").to_numpy())
        held, weights = np.concatenate(held), np.concatenate(weights).astype(float)
        row = np.repeat(np.arange(len(weights)), np.concatenate(sizes))
        own = np.unique(held)
        for item in own[(own >= common) & (own % SHARDS == key[0].as_py())]:
            yield from _grow([item], *_baskets_with(item, held, row, weights), size, min_count)

    dealt = weighted.mapInPandas(deal, "shard int, held binary, weight long").repartition(SHARDS, "shard")
    found = dealt.groupBy("shard").applyInArrow(count, "rest array<int>, more array<int>, n array<long>")
    names, rest = F.lit(items), [f"rest{k}" for k in range(size - 1)]
    found = found.select("n", *[F.get(names, F.get("rest", F.lit(k))).alias(r) for k, r in enumerate(rest)], F.posexplode("more").alias("at", "item"))
    return found.select(F.array(F.get(names, "item"), *rest).alias("items"), F.get("n", "at").alias("support"))


def _baskets_with(item: int, held: np.ndarray, row: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The baskets that hold ``item``, cut to the items before it: items, row numbers and weights."""
    rows = row[held == item]
    number = np.full(len(weights), -1)
    number[rows] = np.arange(len(rows))
    keep = (number[row] >= 0) & (held < item)
    return held[keep], number[row[keep]], weights[rows]


def _grow(rest: list[int], held: np.ndarray, row: np.ndarray, weights: np.ndarray, size: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """The frequent sets of ``size`` items that end in ``rest``, which all these baskets hold."""
    # Sums of weights stay far below 2^53, so they are exact.
    n = np.bincount(held, weights[row])
    often = np.flatnonzero(n >= min_count)
    if len(rest) + 1 == size:
        yield _found(np.array([rest]), np.zeros(len(often), int), often, n[often])
    elif len(rest) + 2 < size:
        for item in often:
            yield from _grow([item, *rest], *_baskets_with(item, held, row, weights), size, min_count)
    elif len(often):
        column = np.full(len(n), -1)
        column[often] = np.arange(len(often))
        row, column = row[column[held] >= 0], column[held][column[held] >= 0]
        step = max(1, CELLS // len(often))
        for at in range(0, len(often), step):
            together = np.zeros((len(often[at : at + step]), len(often)))
            for top in range(0, len(weights), step):
                part = slice(*np.searchsorted(row, [top, top + step]))
                baskets = np.zeros((len(weights[top : top + step]), len(often)))
                baskets[row[part] - top, column[part]] = 1
                together += (baskets[:, at : at + step] * weights[top : top + step, None]).T @ baskets
            second, first = np.nonzero(np.tril(together, at - 1) >= min_count)
            stems = np.column_stack([often[at : at + step], np.tile(rest, (len(together), 1))])
            yield _found(stems, second, often[first], together[second, first])


def _found(stems: np.ndarray, stem: np.ndarray, more: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row for each of ``stems``, with the items that extend it and the counts of these sets."""
    def lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values.astype(np.int64), kind))

    ends = np.cumsum(np.bincount(stem, minlength=len(stems)))
    return pa.RecordBatch.from_arrays([
        lists(stems.ravel(), np.arange(1, len(stems) + 1) * stems.shape[1], pa.int32()),
        lists(more, ends, pa.int32()), lists(n, ends, pa.int64()),
    ], ["rest", "more", "n"])
