"""Refitting the saved model, and the tree that explains its clusters."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from portlens.operators.clustering import load_centres
from portlens.operators.decision_tree import explain_groups
from portlens.plans import refresh, saved_model
from portlens.sources.tables import PROFILE_SCHEMA
from tests.conftest import data_dir
from tests.fixtures import full_profile


def impurity(groups: Counter) -> float:
    """Gini impurity times the number of members."""
    n = sum(groups.values())
    return n - sum(c * c for c in groups.values()) / n if n else 0.0


def plain_tree(members: list[tuple[frozenset, int, int]], depth: int) -> float:
    """Total impurity of the leaves when every question is the best one."""

    def split(item):
        return [[m for m in members if (item in m[0]) == yes] for yes in (True, False)]

    def total(part):
        groups = Counter()
        for _, group, n in part:
            groups[group] += n
        return impurity(groups)

    best = min(sorted(set().union(*(m[0] for m in members))), key=lambda i: sum(map(total, split(i))), default=None)
    if not depth or best is None or sum(map(total, split(best))) >= total(members) - 1e-9:
        return total(members)
    return sum(plain_tree(part, depth - 1) for part in split(best))


def test_tree_over_clusters_is_the_greedy_one(spark):
    tables = data_dir("sf0.01")
    leaves = refresh.cluster_decision_tree(spark, tables).collect()
    scored = saved_model._scored(spark, tables, ("ports_v1",))[1]["ports_v1"].collect()
    members = [(frozenset(r["_hp"]), r["cluster"], r["_n"]) for r in scored]
    reached = {}
    for items, cluster, n in members:
        fits = [i for i, leaf in enumerate(leaves) if items.issuperset(leaf.holds) and not items & set(leaf.lacks)]
        assert len(fits) == 1
        reached.setdefault(fits[0], Counter())[cluster] += n
    assert len(reached) == len(leaves) and all(len(leaf.holds) + len(leaf.lacks) <= 5 for leaf in leaves)
    for i, leaf in enumerate(leaves):
        most = max(reached[i].values())
        assert (leaf.profiles, leaf.matching) == (sum(reached[i].values()), most)
        assert leaf.cluster == min(c for c, n in reached[i].items() if n == most)
    assert sum(map(impurity, reached.values())) <= 1.05 * plain_tree(members, 5) + 1e-6


def test_tree_without_members_and_without_items(spark):
    schema = "items array<string>, group int, n long"
    assert explain_groups(spark.createDataFrame([], schema), "items", "group", "n").count() == 0
    rows = explain_groups(spark.createDataFrame([([], 2, 3), ([], 1, 3)], schema), "items", "group", "n").collect()
    assert [tuple(r) for r in rows] == [([], [], 6, 1, 3)]


def test_refreshed_model_fits_its_training_no_worse(spark, scratch_dir):
    rows = {r.model: r for r in refresh.refresh_saved_model(spark, data_dir("sf0.01"), out_dir=scratch_dir).collect()}
    saved, new = rows["saved"], rows["new"]
    assert new.train_cost <= saved.train_cost and len(new.centers) == len(saved.centers)
    assert new.chosen == (new.test_cost < saved.test_cost) and saved.chosen != new.chosen
    written = load_centres(spark.read.parquet(os.path.join(scratch_dir, "saved_centres.parquet")), "bucketed_v1")
    assert written.values == (new if new.chosen else saved).centers


@pytest.mark.parametrize("days, models", [((0, 3, 6), ["saved"]), ((0, 1, 9), ["new", "saved"])])
def test_refresh_with_few_profiles(spark, scratch_dir, days, models):
    # Made-up profiles; with two vectors to learn from, both become centres.
    profiles = [full_profile(i, "23" if i % 2 else "80", day=day) for i, day in enumerate(days)]
    spark.createDataFrame(profiles, PROFILE_SCHEMA).write.parquet(os.path.join(scratch_dir, "scanner_profiles.parquet"))
    spark.read.parquet(os.path.join(data_dir("sf0.01"), "saved_centres.parquet")).write.parquet(os.path.join(scratch_dir, "saved_centres.parquet"))
    rows = refresh.refresh_saved_model(spark, scratch_dir, out_dir=os.path.join(scratch_dir, "out")).orderBy("model").collect()
    assert [r.model for r in rows] == models and sum(r.chosen for r in rows) == 1
    if models == ["saved"]:
        assert rows[0].train_cost is None and rows[0].test_cost is not None
    else:
        assert rows[0].train_cost == pytest.approx(0, abs=1e-9) and len(rows[0].centers) == 2


def test_missing_centres_are_the_farthest_vectors(spark):
    keys = spark.createDataFrame([([], [0.0]), (["23"], [1.0]), (["23"], [9.0])], "_hp array<string>, _num array<double>")
    assert refresh.with_farthest(keys, ["Port23", "Packets"], [[0.0, 0.0]], 2).values == [[0.0, 0.0], [1.0, 9.0]]
