"""Port sequences against a plain search."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from portlens.operators import sequences
from portlens.operators.itemsets import percent_min_count
from portlens.plans import behaviour
from portlens.plans.common import baskets
from tests.conftest import data_dir


def plain_sequences(rows: list[tuple], percent: float) -> dict[tuple, int]:
    """``rows`` are (address, time, id, ports): all pairs and triples of each address's sessions."""
    support: dict[tuple, int] = {}
    addresses = {r[0] for r in rows}
    for address in addresses:
        sessions = [r[3] for r in sorted((r for r in rows if r[0] == address), key=lambda r: r[1:3])]
        followed = {s for size in (2, 3) for chosen in itertools.combinations(sessions, size) for s in itertools.product(*chosen)}
        for s in followed:
            support[s] = support.get(s, 0) + 1
    return {s: n for s, n in support.items() if n >= percent_min_count(len(addresses), percent)}


@pytest.mark.parametrize(("percent", "block", "cells"), [(4, 10_000, 4_000_000), (10, 5, 100)])
def test_sequences_match_a_plain_search(spark, monkeypatch, percent, block, cells):
    monkeypatch.setattr(sequences, "BLOCK", block)
    monkeypatch.setattr(sequences, "CELLS", cells)
    rng = random.Random(percent)
    # Made-up sessions, many at the same time; a third are of one address.
    rows = [("hot" if i % 3 == 0 and i < 120 else f"a{rng.randint(0, 50)}", rng.randint(0, 9), i, rng.sample("abcdefgh", rng.randint(0, 3))) for i in range(260)]
    table = spark.createDataFrame(rows, "src string, t int, id int, ports array<string>").repartition(3)
    found = sequences.frequent_sequences(table, "src", ["t", "id"], min_percent=percent).collect()
    want = plain_sequences(rows, percent)
    assert {tuple(r["items"]): r.support for r in found} == want and len(found) == len(want)
    assert {len(s) for s in want} == {2, 3}


def test_no_sequences_without_sessions(spark):
    for rows in ([], [("a", 1, [])], [("a", 1, ["22"]), ("b", 2, ["22"])]):
        assert sequences.frequent_sequences(spark.createDataFrame(rows, "src string, t int, ports array<string>"), "src", ["t"]).count() == 0


def test_places_are_numbers_whatever_orders_the_rows(spark, monkeypatch):
    written, write = [], sequences.materialize
    monkeypatch.setattr(sequences, "materialize", lambda table: written.append(dict(table.dtypes)) or write(table))
    rows = spark.createDataFrame([("a", "x", 1, ["22"]), ("a", "x", 2, ["23"])], "src string, t string, id int, ports array<string>")
    assert [tuple(r) for r in sequences.frequent_sequences(rows, "src", ["t", "id"]).collect()] == [(["22", "23"], 1)]
    assert {kind for table in written for name, kind in table.items() if name in ("at", "first", "last")} == {"bigint"}


def test_port_sequences_of_odd_profiles(spark):
    tables = data_dir("odd")
    places: dict[str, dict[str, list[int]]] = {}
    for k, r in enumerate(sorted(baskets(spark, tables, "src_ip", "first_seen").collect(), key=lambda r: (r.first_seen, r.id))):
        own = places.setdefault(r.src_ip, {})
        for port in r.ports:
            own.setdefault(port, []).append(k)
    least = percent_min_count(len(places), 1)
    held = Counter(port for own in places.values() for port in own)
    pairs, triples = Counter(), Counter()
    for own in places.values():
        frequent = [port for port in own if held[port] >= least]
        pairs.update((a, b) for a in frequent for b in frequent if own[a][0] < own[b][-1])
    pairs = {s: n for s, n in pairs.items() if n >= least}
    for own in places.values():
        for a, b in pairs:
            if a in own and b in own and (after := next((k for k in own[b] if k > own[a][0]), None)) is not None:
                triples.update((a, b, c) for c in own if own[c][-1] > after)
    found = behaviour.port_sequences(spark, tables).collect()
    assert {tuple(r.ports): r.support for r in found} == pairs | {s: n for s, n in triples.items() if n >= least} and pairs
