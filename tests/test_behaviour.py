"""Density clusters, sessions at two telescopes and moves between clusters."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from portlens.operators.ordered import with_next, with_running_max
from portlens.operators.similar_sets import similar_pairs
from portlens.plans import behaviour
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from tests.fixtures import full_profile


def plain_density(ports: dict[int, set], least: int) -> dict[int, tuple]:
    """Cluster and core mark of each profile, by comparing all pairs."""
    near = {i: [j for j in ports if ports[i] and 3 * len(ports[i] & ports[j]) >= 2 * len(ports[i] | ports[j])] for i in ports}
    core = {i for i in ports if len(near[i]) >= least}
    cluster = {}
    for i in sorted(core):
        reached = [i] if i not in cluster else []
        while reached:
            j = reached.pop()
            if j not in cluster:
                cluster[j] = i
                reached += [k for k in near[j] if k in core]
    found = {i: min((cluster[j] for j in near[i] if j in core), default=None) for i in ports}
    return {i: (cluster.get(i, found[i]), i in core) for i in ports}


def test_density_clusters_match_all_pairs(spark, scratch_dir):
    rng = random.Random(2)
    common = ["23", "2323", "80", "8080", "443", "22"]
    texts = ["-".join(rng.sample(common, rng.randint(1, 5)) + [str(rng.randint(1, 9))] * rng.randint(0, 2)) for _ in range(1500)]
    texts += [None, "", "-", "9999", " 023"] + ["-".join(str(p) for p in range(k, 1000 + k)) for k in (0, 100, 150, 400)]
    rows = [full_profile(i, t) for i, t in enumerate(texts, 10)]
    spark.createDataFrame(rows + rows[:50], spark.read.parquet(data_dir("sf0.001") + "/scanner_profiles.parquet").schema).write.parquet(f"{scratch_dir}/scanner_profiles.parquet")
    ports = {i: {p.strip() for p in (t or "").split("-")} - {""} for i, t in enumerate(texts, 10)}
    clusters, edges = [], 0
    for per_mille in (3, 12):
        found = {r.id: (r.cluster, r.core) for r in behaviour.density_clusters(spark, scratch_dir, per_mille).collect()}
        assert found == plain_density(ports, -(-len(texts) * per_mille // 1000))
        clusters.append(len({c for c, _ in found.values()}))
        edges += sum(c is not None and not core for c, core in found.values())
    assert min(clusters) > 3 and edges > 10


def test_similar_pairs_of_other_shares(spark):
    rng = random.Random(4)
    sets = {i: rng.sample("abcdefghij", rng.randint(1, 8)) for i in range(150)}
    rows = spark.createDataFrame(list(sets.items()), "node long, items array<string>")
    for p, q in ((1, 2), (4, 5), (1, 1)):
        want = {(a, b) for a in sets for b in sets if a < b and q * len({*sets[a]} & {*sets[b]}) >= p * len({*sets[a]} | {*sets[b]})}
        found = [tuple(r) for r in similar_pairs(rows, (p, q)).collect()]
        assert len(found) == len(want) and set(found) == want


def test_a_key_cut_into_parts_keeps_its_order(spark):
    rng = random.Random(6)
    rows = [("hot" if i % 3 else f"k{i % 7}", i // 4, i, rng.randint(0, 10**6)) for i in range(4000)]
    table = spark.createDataFrame(rows, "key string, t int, id int, v int").repartition(4)
    after = {r.id: r.n for r in with_next(table, "key", ["t", "id"], "v", "n").collect()}
    top = {r.id: r.n for r in with_running_max(table, "key", ["t", "id"], "v", "n").collect()}
    for key in {r[0] for r in rows}:
        own = sorted((r[1:] for r in rows if r[0] == key))
        assert [after[i] for _, i, _ in own] == [v for *_, v in own[1:]] + [None]
        assert [top[i] for _, i, _ in own] == [max(v for *_, v in own[: k + 1]) for k in range(len(own))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [("match_second_telescope", "MATCH_SECOND_TELESCOPE_SQL"), ("cluster_transitions", "CLUSTER_TRANSITIONS_SQL")])
def test_matches_reference(spark, scale, job, sql):
    tables = data_dir(scale)
    rows = getattr(behaviour, job)(spark, tables).collect()
    assert_same_rows(rows, duck(tables).execute(getattr(behaviour, sql)).fetchall())


def test_steps_are_profiles_without_the_last_of_each_address(spark):
    tables = data_dir("sf0.01")
    found = behaviour.cluster_transitions(spark, tables)
    profiles = spark.read.parquet(f"{tables}/scanner_profiles.parquet")
    n, addresses = profiles.select(F.count_distinct("id"), F.count_distinct("src_ip")).first()
    assert found.agg(F.sum("steps")).first()[0] == n - addresses
    assert all(abs(r[1] - 1) < 1e-9 for r in found.groupBy("from_cluster").agg(F.sum("share")).collect())
