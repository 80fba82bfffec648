"""Items taken up one after another: frequent sequences over the rows of each key.

Whether a key follows a sequence is found from the left: the first row with the first
item, then the next later row with the second, and so on.  For up to three items only
the order relative to each item's first and last row matters.  So all rows of a key
between two such ends count as one place, and a key with a third of all rows is as
small as its number of items allows before anything is gathered by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.operators.itemsets import percent_min_count
from portlens.session import materialize

#: Cells of the largest matrix a task builds, keys of a batch times sequences.
CELLS = 4_000_000
#: Sequences that travel as one block.
BLOCK = 10_000


def _chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Writes the keys of a batch as one row, so that a block of sequences meets them all at once."""
    for batch in batches:
        if len(batch):
            sizes = batch["numbers"].map(len).to_numpy(np.int64)
            number, place = (np.concatenate(batch[c].to_list()).astype(np.int64) for c in ("numbers", "places"))
            yield pd.DataFrame({"sizes": [sizes.tobytes()], "numbers": [number.tobytes()], "places": [place.tobytes()]})


def _places(rows: DataFrame, ends: DataFrame, items: list[str]) -> DataFrame:
    """For each key with more than one place the (item number, place) pairs of its rows, in chunks."""
    marks = ends.groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("first", "last"))))).alias("marks"))
    frequent = rows.select("key", "at", F.array_intersect("items", F.lit(items)).alias("items")).where(F.size("items") > 0)
    before = F.size(F.filter("marks", lambda mark: mark < F.col("at")))
    place = 2 * before + F.array_contains("marks", F.col("at")).cast("int")
    placed = frequent.join(marks.where(F.size("marks") > 1), "key").select("key", place.alias("place"), "items")
    held = placed.select("key", "place", F.explode("items").alias("item")).distinct()
    number = (F.array_position(F.lit(items), F.col("item")) - 1).cast("int")
    pairs = F.collect_list(F.struct(number.alias("number"), "place"))
    gathered = held.groupBy("key").agg(pairs.alias("pairs")).select(F.col("pairs.number").alias("numbers"), F.col("pairs.place").alias("places"))
    return gathered.mapInPandas(_chunk, "sizes binary, numbers binary, places binary")


def _followers(keys: DataFrame, sequences: DataFrame, min_count: int) -> DataFrame:
    """The ``sequence`` rows (arrays of item numbers) that enough keys follow, with their ``support``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes, number, place = (np.frombuffer(x, np.int64) for x in (row.sizes, row.numbers, row.places))
                asked, n = np.array([list(s) for s in row.sequences], np.int64), len(sizes)
                width = int(place.max()) + 2
                # All places by item, key and order: the next one of an item is found by bisection.
                known = np.sort((number * n + np.repeat(np.arange(n), sizes)) * width + place + 1)
                # First and last places by item and key, for keys without the item none that can follow or be followed.
                held, ends = known // width, known % width
                new = np.flatnonzero(np.diff(held, prepend=-1))
                shape = (max(number.max(), asked.max()) + 1, n)
                first, last = np.full(shape, width), np.zeros(shape, np.int64)
                first.flat[held[new]], last.flat[held[new]] = ends[new], ends[np.append(new[1:], len(held)) - 1]
                step, support = max(1, CELLS // n), []
                for part in np.split(asked, range(step, len(asked), step)):
                    # Sequences that differ in their last item only are followed together up to it.
                    starts, start = np.unique(part[:, :-1], axis=0, return_inverse=True)
                    reached = first[starts[:, 0]]
                    for item in starts.T[1:]:
                        base = (item[:, None] * n + np.arange(n)) * width
                        found = known[np.minimum(np.searchsorted(known, base + reached, side="right"), len(known) - 1)] - base
                        reached = np.where((found > reached) & (found < width), found, width)
                    support.append((reached[start.ravel()] < last[part[:, -1]]).sum(axis=1))
                support = np.concatenate(support)
                yield pd.DataFrame({"sequence": list(asked[support > 0].astype(np.int32)), "support": support[support > 0]})

    blocks = sequences.groupBy("block").agg(F.collect_list("sequence").alias("sequences")).drop("block")
    # Every sequence must meet every key; Spark broadcasts the blocks only while they are small.
    counted = keys.crossJoin(blocks).mapInPandas(count, "sequence array<int>, support long")
    return materialize(counted.groupBy("sequence").agg(F.sum("support").alias("support")).where(F.col("support") >= min_count))


def _in_blocks(sequences: DataFrame, n: int) -> DataFrame:
    return sequences.select("sequence", F.pmod(F.xxhash64("sequence"), F.lit(n // BLOCK + 1)).alias("block"))


def frequent_sequences(rows: DataFrame, key: str, order: list[str], items_col: str = "ports", min_percent: float = 1.0) -> DataFrame:
    """Sequences of two or three items that at least ``min_percent``% of keys follow.

    The rows of a ``key`` come in the order of the columns ``order``, which tell them
    apart.  A key follows a sequence if its items lie in different rows, each later than
    the one before; an item may recur.  Returns ``items`` in order and ``support``.

    The frequent items pass through the driver: at most 100 / ``min_percent`` times the
    mean number of items of a key.
    """
    # Numbers in the order of all rows: they are compared and aggregated faster than the columns they stand for.
    placed = rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id())
    rows = materialize(placed.select(F.col(key).alias("key"), "at", F.col(items_col).alias("items")))
    min_count = percent_min_count(rows.agg(F.count_distinct("key")).first()[0], min_percent)
    ends = materialize(rows.select("key", "at", F.explode("items").alias("item")).groupBy("key", "item").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    items = sorted(r.item for r in ends.groupBy("item").count().where(F.col("count") >= min_count).collect())
    keys = materialize(_places(rows, ends.where(F.array_contains(F.lit(items or [""]), F.col("item"))), items or [""]))

    numbers = rows.sparkSession.range(len(items)).select(F.col("id").cast("int").alias("item"))
    every = numbers.crossJoin(numbers.withColumnRenamed("item", "then")).select(F.array("item", "then").alias("sequence"))
    pairs = _followers(keys, _in_blocks(every, len(items) ** 2), min_count)
    a, b, c = (pairs.select(F.col("sequence")[0].alias(x), F.col("sequence")[1].alias(y)) for x, y in ("ab", "bc", "ac"))
    longer = materialize(a.join(b, "b").join(c, ["a", "c"]).select(F.array("a", "b", "c").alias("sequence")))
    found = pairs.union(_followers(keys, _in_blocks(longer, longer.count()), min_count))
    return found.select(F.transform("sequence", lambda k: F.get(F.lit(items or [""]), k)).alias("items"), "support")
