"""The level-wise miner against brute force, FP-growth and its laws."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from portlens.operators import itemsets
from portlens.operators.itemsets import grouped_frequent_pairs, mine_itemsets, pair_counts

ITEMS = ["1", "2", "3", "4", "5", "6", "023", "80"]


def brute_force(baskets, min_count, max_size):
    counts = Counter()
    for b in baskets:
        s = sorted(set(b))
        for k in range(1, max_size + 1):
            counts.update(combinations(s, k))
    return {c: n for c, n in counts.items() if n >= min_count}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    baskets=st.lists(st.lists(st.sampled_from(ITEMS), max_size=6), min_size=1, max_size=40),
    min_count=st.integers(min_value=1, max_value=6),
)
def test_equals_brute_force(spark, baskets, min_count):
    df = spark.createDataFrame([(sorted(set(b)),) for b in baskets], "ports array<string>")
    res = mine_itemsets(df, min_count=min_count, max_size=3, min_size=1)
    got = {tuple(r["items"]): r["support"] for r in res.itemsets.collect()}
    assert got == brute_force(baskets, min_count, 3)
    for items, support in got.items():
        for k in range(1, len(items)):
            for sub in combinations(items, k):
                assert got[sub] >= support  # support never grows with the set


def test_matches_fpgrowth(spark):
    from pyspark.ml.fpm import FPGrowth

    rows = [(["1", "2", "3"],), (["1", "2"],), (["2", "3"],), (["1", "3", "4"],), (["1", "2", "3", "4"],),
            (["4"],), ([],), (["2", "4"],)]
    df = spark.createDataFrame(rows, "ports array<string>")
    min_count = 3
    res = mine_itemsets(df, min_count=min_count, max_size=4, min_size=1)
    mine = {tuple(sorted(r["items"])): r["support"] for r in res.itemsets.collect()}
    fp = FPGrowth(itemsCol="ports", minSupport=(min_count - 0.5) / len(rows)).fit(df)
    ref = {tuple(sorted(r["items"])): r["freq"] for r in fp.freqItemsets.collect()}
    assert mine == ref


def test_wide_basket_and_order_independence(spark):
    wide = [str(i) for i in range(300)]
    rows = [(sorted(wide),)] * 3 + [(["1", "2"],)] * 2
    df = spark.createDataFrame(rows, "ports array<string>")
    res = mine_itemsets(df, min_count=4, max_size=3, min_size=2)
    assert {tuple(r["items"]): r["support"] for r in res.itemsets.collect()} == {("1", "2"): 5}
    shuffled = mine_itemsets(df.repartition(3).orderBy("ports"), min_count=4, max_size=3, min_size=2)
    assert sorted(map(tuple, shuffled.itemsets.collect())) == sorted(map(tuple, res.itemsets.collect()))


def test_a_basket_with_thousands_of_frequent_items(spark):
    # Made-up profiles: one tries all 3,000 ports, of which each other one scans two.
    ports = [f"{i:05}" for i in range(3000)]
    rows = [(ports,)] + [(ports[i : i + 2],) for i in range(0, 3000, 2)]
    found = mine_itemsets(spark.createDataFrame(rows, "ports array<string>"), min_count=2, max_size=3).itemsets.collect()
    assert sorted(r["items"] for r in found) == [b for b, in rows[1:]] and {r.support for r in found} == {2}


def test_weighted_input(spark):
    df = spark.createDataFrame([(["1", "2"], 3), (["1"], 2), ([], 5)], "ports array<string>, weight bigint")
    res = mine_itemsets(df, min_percent=30, max_size=2, min_size=1, weight_col="weight")
    assert res.n == 10 and res.min_count == 3
    assert {tuple(r["items"]): r["support"] for r in res.itemsets.collect()} == {("1",): 5, ("2",): 3, ("1", "2"): 3}


def test_pair_counts_and_groups(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a", "b"],), (["b"],)], "ports array<string>")
    got = {(r.a, r.b): r.together for r in pair_counts(df).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}
    g = spark.createDataFrame(
        [(1, ["a", "b"]), (1, ["a", "b"]), (1, ["a"]), (2, ["a", "c"]), (2, ["b", "c"])],
        "day int, ports array<string>",
    )
    res = {(r.day, tuple(r["items"])): r.support for r in grouped_frequent_pairs(g, "day", 50).collect()}
    assert res == {(1, ("a", "b")): 2, (2, ("a", "c")): 1, (2, ("b", "c")): 1}


def test_sets_with_rare_items_equal_brute_force(spark, monkeypatch):
    # Made-up profiles of up to nine of twelve ports; only the two most scanned ports count as common.
    monkeypatch.setattr(itemsets, "COMMON", 2)
    chance = random.Random(5)
    rows = [(sorted(chance.sample([f"{i}" for i in range(12)], chance.randint(0, 9))),) for _ in range(60)]
    expected = brute_force([b for b, in rows], 9, 4)
    found = mine_itemsets(spark.createDataFrame(rows, "ports array<string>"), min_count=9, max_size=4, min_size=1)
    got = [(tuple(r["items"]), r["support"]) for r in found.itemsets.collect()]
    assert len(got) == len(expected) and dict(got) == expected and max(map(len, expected)) == 4
    for r in found.ordered().collect():
        assert r["items"] == sorted(r["items"], key=lambda port: (-expected[port,], port))


def test_found_sets_are_not_shuffled(spark):
    # Made-up profiles: ten scan the same 250 ports, which makes 2,573,000 sets of three.
    rows = [([f"{i:03}" for i in range(250)],)] * 10
    found = mine_itemsets(spark.createDataFrame(rows, "ports array<string>"), min_count=10, min_size=3).ordered()
    # Only the baskets travel, once.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.distinct().count() == 250 * 249 * 248 // 6
