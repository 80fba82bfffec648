"""Distributed ranking and top-k against a local sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from portlens.operators.items import global_rank, indicators, top_items


def test_global_rank_matches_local_sort(spark):
    rnd = random.Random(11)
    rows = [(f"p{i:04d}", rnd.randrange(20)) for i in range(800)]
    df = spark.createDataFrame(rows, "port string, profiles bigint").repartition(7)
    got = {r.port: r["rank"] for r in global_rank(df, [F.col("profiles").desc(), F.col("port")]).collect()}
    want = {p: i + 1 for i, (p, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_top_items_ties_settled_by_text(spark):
    df = spark.createDataFrame([("9", 5), ("10", 5), ("8", 7), ("7", 1)], "port string, profiles bigint")
    top = top_items(df, 2).orderBy("rank").collect()
    assert [(r.port, r["rank"]) for r in top] == [("8", 1), ("10", 2)]


def test_indicators_take_one_lookup_for_the_whole_vocabulary(spark):
    df = spark.createDataFrame([(1, ["9", "23"]), (2, []), (3, ["80", "9", "7"])], "id int, ports array<string>").repartition(2)
    for dtype in ("int", "double"):
        flags = df.select("id", indicators("ports", ["80", "23", "9"], dtype).alias("flags"))
        assert {r.id: r.flags for r in flags.collect()} == {1: [0, 1, 1], 2: [0, 0, 0], 3: [1, 0, 1]}
        assert dict(flags.dtypes)["flags"] == f"array<{dtype}>"
        assert "array_contains" not in flags._jdf.queryExecution().toString()
    assert df.select(indicators("ports", []).alias("flags")).first().flags == []
