"""k-means fitting and nearest-centre scoring: laws and brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from portlens.operators.clustering import (
    Centres, assign, attach, nearest_centre, prepare, score_patterns, with_positions,
)

VOCAB = ["23", "2323", "80", "8080", "22"]


@pytest.fixture(scope="module")
def profiles(spark):
    # Profiles made up for the tests: three port families plus noise.
    rnd = random.Random(3)
    families = [["23", "2323"], ["80", "8080"], ["22"], []]
    rows = []
    for i in range(300):
        ports = list(families[i % 4]) + ([rnd.choice(["5555", "80"])] if rnd.random() < 0.2 else [])
        rows.append((i, sorted(set(ports)), rnd.choice([1, 5, 40, 900, None]), rnd.random() < 0.3))
    return spark.createDataFrame(rows, "id bigint, ports array<string>, Packets bigint, mirai boolean").cache()


def _sq(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def test_nearest_centre_brute_force_and_ties(spark):
    centres = Centres(["Packets_B10", "Port23", "Port80"], [0, 1, 2, 3],
                      [[2.0, 1.0, 0.0], [2.0, 1.0, 0.0], [0.0, 0.0, 1.0], [5.0, 0.5, 0.5]])
    rows = [(i, p, n) for i, (p, n) in enumerate([(["23"], 9), (["80"], 1), ([], 50), (["23", "80"], 1000), (["23"], None)])]
    df = spark.createDataFrame(rows, "id bigint, ports array<string>, Packets bigint")
    got = {r.id: r.cluster for r in assign(df, centres).collect()}
    assert 4 not in got  # null Packets is left out
    from portlens.functions.columns import bucketize

    buckets = {r.id: r.b for r in df.select("id", bucketize("Packets").alias("b")).collect()}
    for i, ports, _ in rows[:4]:
        x = [float(buckets[i]), 1.0 if "23" in ports else 0.0, 1.0 if "80" in ports else 0.0]
        d = [(_sq(x, v), c) for c, v in zip(centres.clusters, centres.values)]
        assert got[i] == min(d)[1]
    assert got[0] == 0  # identical centres 0 and 1: the lower id wins


def test_scoring_by_key_equals_row_scoring(profiles):
    centres = Centres(["Packets_B10"] + ["Port" + p for p in VOCAB], [0, 1, 2],
                      [[1.0, 1, 1, 0, 0, 0], [3.0, 0, 0, 1, 1, 0], [0.0, 0, 0, 0, 0, 1]])
    prepared = prepare(profiles, centres.features)
    keys = score_patterns(prepared, centres).cache()
    by_key = {r.id: r.cluster for r in attach(prepared, keys).collect()}
    by_row = {r.id: r.cluster for r in assign(profiles, centres).collect()}
    assert by_key == by_row
    assert keys.agg(F.sum("_n")).first()[0] == len(by_row)


def test_positions_follow_vocabulary(spark):
    df = spark.createDataFrame([(["8080", "23", "9"],)], "ports array<string>")
    feats = ["Port" + p for p in VOCAB]
    r = with_positions(prepare(df, feats), feats).first()
    assert r["_hp"] == ["23", "8080"] and r["_held"] == [0, 3]
    assert nearest_centre is not None


def test_relabel_by_size(spark):
    from portlens.operators.clustering import relabel_by_size

    centers = spark.createDataFrame(
        [(7, 5, [0.0, 1.0]), (2, 9, [1.0, 0.0]), (4, 5, [0.0, 0.5])], "cluster int, size bigint, center array<double>"
    )
    got = {r.cluster: r.label for r in relabel_by_size(centers).collect()}
    assert got == {2: 0, 4: 1, 7: 2}
