"""Sets that tell labelled baskets from others, against a search through all sets."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from math import comb

import pytest

from portlens.operators.contrast_sets import contrast_itemsets
from portlens.plans import mining
from tests.conftest import data_dir


def plain_search(rows: list[tuple[set, bool]], k: int) -> list[tuple]:
    """Every subset of every labelled basket, with exact shares and probabilities."""
    m, n, items = sum(label for _, label in rows), len(rows), {i for s, _ in rows for i in s}
    sets = {c for s, label in rows if label for size in range(1, len(s) + 1) for c in combinations(sorted(s), size)}
    ranked = []
    for c in sets:
        holders = [label for s, label in rows if s.issuperset(c)]
        a, b = sum(holders), len(holders) - sum(holders)
        difference = Fraction(a, m) - Fraction(b, n - m)
        if difference > 0:
            chance = Fraction(sum(comb(a + b, x) * comb(n - a - b, m - x) for x in range(a, min(a + b, m) + 1)), comb(n, m))
            ranked.append((-difference, len(c), list(c), a, b, chance <= Fraction(5, 100 * comb(len(items), len(c)))))
    return [(rank, c, a, b, float(-d), sure) for rank, (d, _, c, a, b, sure) in enumerate(sorted(ranked)[:k], 1)]


@pytest.mark.parametrize("seed, k", [(1, 50), (2, 7), (3, 400)])
def test_contrast_sets_match_a_search_through_all_sets(spark, seed, k):
    rng = random.Random(seed)
    kits = [rng.sample(range(14), size) for size in (2, 4, 6)]
    rows = []
    for _ in range(120):
        label = rng.random() < 0.4
        kit = kits[0] if label and rng.random() < 0.6 else rng.choice(kits)
        rows.append(({str(p) for p in kit[: rng.randint(0, 9)] + rng.sample(range(14), rng.randint(0, 2))}, label))
    table = spark.createDataFrame([(sorted(s), label) for s, label in rows] + [(["99"], None)], "ports array<string>, mirai boolean")
    found = [tuple(r) for r in contrast_itemsets(table.repartition(3), k).orderBy("rank").collect()]
    wanted = plain_search(rows, k)
    assert [f[:4] + f[5:] for f in found] == [w[:4] + w[5:] for w in wanted]
    assert [f[4] for f in found] == pytest.approx([w[4] for w in wanted])


def test_a_thousand_ports_that_come_together(spark):
    # Made-up scanners: a fifth of the labelled ones try the same thousand ports.
    wide = [str(p) for p in range(1000, 2000)]
    rows = [(["23"], True)] * 8 + [(wide, True)] * 2 + [(wide, False)] + [(["80"], False)] * 9
    found = contrast_itemsets(spark.createDataFrame(rows, "ports array<string>, mirai boolean"), 1003).orderBy("rank").collect()
    assert [r["items"] for r in found[:3]] == [["23"], ["1000"], ["1001"]]
    assert [r["items"] for r in found[1001:]] == [["1000", "1001"], ["1000", "1002"]]


def test_one_label_only_and_no_rows(spark):
    for rows in ([], [(["23"], True)], [(["23"], False), ([], None)]):
        assert contrast_itemsets(spark.createDataFrame(rows, "ports array<string>, mirai boolean")).count() == 0
    empty = spark.createDataFrame([([], True), (["23"], False)], "ports array<string>, mirai boolean")
    assert contrast_itemsets(empty).count() == 0


def test_mirai_contrast_port_sets(spark):
    found = mining.mirai_contrast_port_sets(spark, data_dir("sf0.01")).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 51)) and any(r.significant for r in found)
    assert all(x.difference >= y.difference > 0 for x, y in zip(found, found[1:]))
