"""Closed port sets against a plain search, with very long baskets."""

from __future__ import annotations

import random

import pytest

from portlens.operators import closed_sets, set_counts
from portlens.operators.itemsets import mine_itemsets, percent_min_count
from portlens.plans import mining
from portlens.plans.common import baskets
from tests.conftest import data_dir


def plain_closed_sets(rows: list[set], least: int) -> dict[tuple, int]:
    """Closed sets are what some baskets have in common: all intersections of baskets."""
    common: set[frozenset] = set()
    for row in {frozenset(r) for r in rows}:
        common |= {row} | {row & other for other in common}
    support = {c: sum(c <= r for r in rows) for c in common if c}
    return {tuple(sorted(c)): n for c, n in support.items() if n >= least}


@pytest.mark.parametrize("block", [1000, 7])
def test_closed_sets_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(set_counts, "BLOCK", block)
    rng = random.Random(block)
    kits = [rng.sample(range(40), n) for n in (2, 3, 7, 12)]
    rows = [{str(p) for p in rng.choice(kits)[: rng.randint(0, 12)] + rng.sample(range(12), rng.randint(0, 3))} for _ in range(150)]
    # Made-up profiles that scan a thousand ports and more.
    rows += [{str(p) for p in range(1000, 2000 + k % 3)} | {"3"} for k in range(8)]
    table = spark.createDataFrame([(sorted(r),) for r in rows], "ports array<string>").repartition(3)
    found = closed_sets.closed_itemsets(table, 2).collect()
    assert {tuple(r["items"]): r.support for r in found} == plain_closed_sets(rows, percent_min_count(len(rows), 2))
    assert len({tuple(r["items"]) for r in found}) == len(found) and all(r["size"] == len(r["items"]) for r in found)


def test_closed_sets_of_no_and_of_empty_baskets(spark):
    for rows in ([], [([],)] * 3):
        assert closed_sets.closed_itemsets(spark.createDataFrame(rows, "ports array<string>")).count() == 0
    everywhere = spark.createDataFrame([(["22", "23"],)] * 3, "ports array<string>")
    assert [tuple(r) for r in closed_sets.closed_itemsets(everywhere).collect()] == [(["22", "23"], 2, 3)]


def test_closed_port_sets_give_the_support_of_every_frequent_set(spark):
    tables = data_dir("sf0.01")
    closed = [(set(r["items"]), r.support) for r in mining.closed_port_sets(spark, tables).collect()]
    frequent = mine_itemsets(baskets(spark, tables), min_percent=1, max_size=3, min_size=1).itemsets.collect()
    assert frequent and all(max(n for c, n in closed if c.issuperset(r["items"])) == r.support for r in frequent)
