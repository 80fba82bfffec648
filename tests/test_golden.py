"""Hand-checked values on the ten-row table and the edge cases of each operator."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from portlens.functions.columns import basket, bucketize
from portlens.operators.clustering import silhouette_score, prepare
from portlens.operators.items import item_frequency, ranked_items, top_items
from portlens.operators.itemsets import association_rules, mine_itemsets, percent_min_count
from portlens.operators.reports import breakdown, flag_clusters, label_ratio, notable_items
from portlens.operators.stats import bucket_counts, correlations, describe, histogram
from tests.fixtures import GOLDEN_ROWS, GOLDEN_SCHEMA

PORTS4 = ["Port23", "Port80", "Port2323", "Port8080"]


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame(GOLDEN_ROWS, GOLDEN_SCHEMA)
    return df.withColumn("ports", basket("ports_scanned_str")).cache()


def test_ranked_items(golden):
    r = ranked_items(item_frequency(golden)).orderBy("rank").collect()
    assert [(x.port, x.profiles, x.rank) for x in r] == [
        ("23", 6, 1), ("80", 6, 2), ("2323", 5, 3), ("8080", 3, 4), ("22", 2, 5), ("3389", 1, 6), ("445", 1, 7)
    ]
    top = top_items(item_frequency(golden), 3).orderBy("rank").collect()
    assert [x.port for x in top] == ["23", "80", "2323"]


def test_frequent_sets_include_last_ranked_item(golden):
    res = mine_itemsets(golden.select("ports"), min_count=3, max_size=3, min_size=1)
    got = {tuple(r["items"]): r["support"] for r in res.ordered().collect()}
    assert got == {
        ("23",): 6, ("80",): 6, ("2323",): 5, ("8080",): 3,
        ("23", "2323"): 5, ("23", "80"): 4, ("80", "2323"): 3, ("80", "8080"): 3,
        ("23", "80", "2323"): 3,
    }
    assert res.n == 10 and res.min_count == 3


def test_support_exactly_min_count_is_kept(golden):
    res = mine_itemsets(golden.select("ports"), min_count=5, max_size=2, min_size=2)
    assert [(r["items"], r["support"]) for r in res.ordered().collect()] == [(["23", "2323"], 5)]


def test_no_frequent_sets_keeps_schema(golden):
    res = mine_itemsets(golden.select("ports"), min_count=100, max_size=3)
    out = res.ordered()
    assert out.count() == 0
    assert out.columns == ["items", "size", "support"]


def test_percent_threshold_is_exact():
    assert percent_min_count(100, 7) == 7
    assert percent_min_count(1473) == 15
    assert percent_min_count(1500) == 15
    assert percent_min_count(1501) == 16


def test_association_rules(golden):
    res = mine_itemsets(golden.select("ports"), min_count=3, max_size=3, min_size=1)
    rules = association_rules(res.itemsets, res.n, 0.8).collect()
    got = {(tuple(r.antecedent), r.consequent): (r.support, round(r.confidence, 6), round(r.lift, 6)) for r in rules}
    assert got == {
        (("2323",), "23"): (5, 1.0, 1.666667),
        (("23",), "2323"): (5, 0.833333, 1.666667),
        (("8080",), "80"): (3, 1.0, 1.666667),
        (("2323", "80"), "23"): (3, 1.0, 1.666667),
    }


def test_packet_buckets_and_histogram(golden):
    got = [r[0] for r in golden.orderBy("id").select(bucketize("Packets")).collect()]
    assert got == [0, 1, 1, 2, 3, 3, 4, 5, 7, 9]
    h = histogram(golden, "Packets").orderBy("bin").collect()
    assert [r.profiles for r in h] == [3, 3, 1, 1, 0, 1, 0, 1]
    assert h[0].lower == 0.0 and h[7].upper == 1e8
    counts = bucket_counts(golden.select(bucketize("Packets").alias("b")), "b", 10).orderBy("bucket").collect()
    assert [r.profiles for r in counts] == [1, 2, 1, 2, 1, 1, 0, 1, 0, 1]


def test_describe(golden):
    r = describe(golden, ["numports"]).first()
    assert r["count"] == 10 and r["mean"] == pytest.approx(2.4)
    assert r["stddev"] == pytest.approx(0.699206, abs=1e-6)
    assert (r["min"], r["max"]) == (1.0, 3.0)


def test_describe_small_and_empty(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a bigint, b bigint")
    rows = {r.column: r for r in describe(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 1 and rows["a"]["stddev"] is None
    assert rows["b"]["count"] == 0 and rows["b"]["min"] is None and rows["b"]["mean"] is None


def test_correlations(golden):
    pairs = [("Packets", "Bytes"), ("lifetime", "Packets"), ("lifetime", "numports"), ("numports", "MinUniqueDests")]
    got = [round(r.r, 6) for r in correlations(golden, pairs).collect()]
    assert got == [1.0, 0.522701, -0.157459, 0.737453]


def test_correlation_nulls_and_constants(spark):
    df = spark.createDataFrame([(1, 2, 5), (2, 4, 5), (3, 7, 5), (None, 100, 5)], "x bigint, y bigint, c bigint")
    r = {(row.x, row.y): row for row in correlations(df, [("x", "y"), ("x", "c")]).collect()}
    assert r[("x", "y")].pairs == 3 and r[("x", "y")].r == pytest.approx(0.993399, abs=1e-6)
    assert r[("x", "c")].r is None


@pytest.fixture(scope="module")
def given_clusters(golden):
    cluster = F.when(F.col("id") <= 5, 0).when(F.col("id") <= 8, 1).otherwise(2)
    return prepare(golden.withColumn("cluster", cluster.cast("int")), PORTS4).cache()


def test_centroids_and_silhouette(given_clusters):
    from portlens.operators.clustering import centroids

    c = {r.cluster: [round(v, 6) for v in r.centroid] for r in centroids(given_clusters, PORTS4).collect()}
    assert c == {0: [1.0, 0.6, 1.0, 0.0], 1: [0.333333, 1.0, 0.0, 1.0], 2: [0.0, 0.0, 0.0, 0.0]}
    n, s = silhouette_score(given_clusters, PORTS4)
    assert n == 10 and s == pytest.approx(0.777083, abs=1e-6)


def test_label_reports(spark, given_clusters):
    ratios = {r.cluster: (r.size, r.label_count, round(r.label_ratio, 6)) for r in label_ratio(given_clusters).collect()}
    assert ratios == {0: (5, 4, 0.8), 1: (3, 1, 0.333333), 2: (2, 0, 0.0)}
    centers = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [3.0])], "cluster int, center array<double>")
    flagged = flag_clusters(label_ratio(given_clusters), centers, 0.2)
    assert sorted(r.cluster for r in flagged.collect()) == [0, 1]
    assert flag_clusters(label_ratio(given_clusters), centers, 0.8).count() == 0
    countries = {(r.cluster, r.Country): r.members for r in breakdown(given_clusters, "Country").collect()}
    assert countries[(0, "BR")] == 3 and countries[(0, "CN")] == 1 and countries[(2, "DE")] == 1


def test_notable_items(given_clusters):
    got = {(r.cluster, r.rank): (r.port, round(r.share, 6)) for r in notable_items(given_clusters).collect()}
    assert got[(0, 1)] == ("23", 1.0) and got[(0, 2)] == ("2323", 1.0) and got[(0, 3)] == ("80", 0.6)
    assert got[(1, 1)] == ("80", 1.0) and got[(1, 2)] == ("8080", 1.0)
    assert got[(2, 1)] == ("22", 1.0) and got[(2, 2)] == ("3389", 0.5) and got[(2, 3)] == ("445", 0.5)


def test_silhouette_numeric_points(spark):
    df = spark.createDataFrame([(0.0, 0), (2.0, 0), (10.0, 1), (12.0, 1), (30.0, 2)], "x double, cluster int")
    n, s = silhouette_score(prepare(df, ["x"]), ["x"])
    assert n == 5 and s == pytest.approx(0.767373, abs=1e-6)
    one = spark.createDataFrame([(0.0, 0), (2.0, 0)], "x double, cluster int")
    assert silhouette_score(prepare(one, ["x"]), ["x"])[1] is None


def test_silhouette_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.random() * 5, float(rnd.random() < 0.5), rnd.randrange(4)) for _ in range(60)]
    df = spark.createDataFrame(rows, "x double, y double, cluster int")
    _, s = silhouette_score(prepare(df, ["x", "y"]), ["x", "y"])
    total = 0.0
    for i, (xi, yi, ci) in enumerate(rows):
        by = {}
        for j, (xj, yj, cj) in enumerate(rows):
            if i != j:
                by.setdefault(cj, []).append((xi - xj) ** 2 + (yi - yj) ** 2)
        own = by.get(ci, [])
        if not own:
            continue
        a = sum(own) / len(own)
        b = min(sum(v) / len(v) for c, v in by.items() if c != ci)
        total += 0.0 if a == b else (1 - a / b if a < b else b / a - 1)
    assert s == pytest.approx(total / len(rows), abs=1e-9)
    assert -1.0 <= s <= 1.0
    assert not math.isnan(s)


def test_encodings(spark, golden):
    from portlens.operators.encoding import frequency_index, multi_hot, one_hot, preview

    table, n = frequency_index(golden, "Country")
    assert n == 4 and {r.Country: r["index"] for r in table.collect()} == {"BR": 0, "US": 1, "CN": 2, "DE": 3}
    enc = {r.id: r.one_hot for r in one_hot(golden, "Country").collect()}
    assert enc[1] == [1.0, 0.0, 0.0] and enc[10] == [0.0, 0.0, 0.0]
    mh = multi_hot(golden, "ports", ["23", "8080"]).where("id = 8").first()
    assert mh["Port23"] is True and mh["Port8080"] is True
    assert [r.id for r in preview(golden, 3, "id").collect()] == [1, 2, 3]


def test_plans_have_no_python_workers(spark, golden):
    from portlens.operators.itemsets import mine_itemsets

    res = mine_itemsets(golden.select("ports"), min_count=3)
    plan = res.ordered()._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
