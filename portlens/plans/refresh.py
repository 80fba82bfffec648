"""Renewing a saved k-means model, and explaining its clusters to people."""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.functions.columns import session_day
from portlens.operators.clustering import Centres, assign_prepared, centres_from_rows, centroids, feature_vector, fit_rows, prepare
from portlens.operators.decision_tree import explain_groups
from portlens.plans.clustering import DEFAULT_SEED
from portlens.plans.common import baskets
from portlens.plans.saved_model import BUCKETED_MODEL, PORTS_MODEL, _scored, load_models
from portlens.session import materialize, run_dir
from portlens.sources.sinks import write_table

REFRESH_SCHEMA = "model string, train_cost double, test_cost double, chosen boolean, centers array<array<double>>"


def _nearest(keys: DataFrame, centres: Centres) -> DataFrame:
    return assign_prepared(keys, centres, keep_prepared=True, distance_col="distance")


def mean_cost(keys: DataFrame, centres: Centres, weight_col: str) -> float | None:
    """Mean squared distance to the nearest centre over the profiles that ``keys`` stand for."""
    weight = F.col(weight_col)
    return _nearest(keys.where(weight > 0), centres).agg(F.sum(F.col("distance") * weight) / F.sum(weight)).first()[0]


def with_farthest(keys: DataFrame, features: list[str], centres: list[list[float]], k: int) -> Centres:
    """``centres``, and if they are fewer than ``k`` also the vectors farthest from all of them."""
    found = centres_from_rows(features, dict(enumerate(centres)))
    if len(centres) >= k:
        return found
    far = _nearest(keys, found).orderBy(F.desc("distance"), "_hp", "_num").limit(k - len(centres))
    more = [r.vector for r in far.select(feature_vector(features).alias("vector")).collect()]
    return centres_from_rows(features, dict(enumerate(centres + more)))


def _fit(rows: DataFrame, keys: DataFrame, saved: Centres, seed: int, rounds: int) -> Centres:
    """As many centres as ``saved`` has, fitted to ``rows`` (profiles; ``keys`` counts them as ``train``), at no greater cost.

    MLlib may find fewer centres than asked for, so these are filled up.  Should the fit be poorer than the saved centres, these are
    moved to the means of what they attract instead, which can't raise the cost.
    """
    keys, features, k = keys.where("train > 0"), saved.features, len(saved.clusters)
    vector = feature_vector(features).alias("vector")
    few = keys.select(vector).limit(k + 1).collect()
    if len(few) <= k:
        return centres_from_rows(features, dict(enumerate(sorted(r.vector for r in few))))
    vectors = fit_rows(rows, keys, "train").select(array_to_vector(feature_vector(features)).alias("features"), "weight")
    model = KMeans(k=k, seed=seed, weightCol="weight").fit(vectors)
    fitted = with_farthest(keys, features, [list(map(float, c)) for c in model.clusterCenters()], k)
    if mean_cost(keys, fitted, "train") <= mean_cost(keys, saved, "train"):
        return fitted
    moved = dict(zip(saved.clusters, saved.values, strict=True))
    for _ in range(rounds):
        means = centroids(_nearest(keys, centres_from_rows(features, moved)), features, weight_col="train")
        moved |= {r.cluster: r.centroid for r in means.collect()}
    return centres_from_rows(features, moved)


def refresh_saved_model(spark: SparkSession, tables_dir: str, days: int = 7, seed: int = DEFAULT_SEED, rounds: int = 20,
                        out_dir: str | None = None) -> DataFrame:
    """Refit the saved bucketed model on newer profiles and keep whichever fits the last ``days`` better.

    One row for the ``saved`` centres and one for the ``new`` ones, fitted to the
    profiles before those UTC dates: mean squared distances to the nearest centre
    (``train_cost``, ``test_cost``), ``chosen`` and ``centers``.  Equal costs keep
    the saved model; so does a table without earlier profiles, which has no ``new``
    row.  Profiles without a packet bucket (Packets null or below -1) take no part.

    The chosen centres are written as a table like the one they came from
    (``saved_centres.parquet``), which all scoring jobs can read.
    """
    saved = load_models(spark, tables_dir, (BUCKETED_MODEL,))[BUCKETED_MODEL]
    rows = prepare(baskets(spark, tables_dir, "Packets", "first_seen"), saved.features)
    rows = materialize(rows.select("_hp", "_num", session_day("first_seen").alias("day")))
    recent = F.col("day") > F.date_sub(F.lit(rows.agg(F.max("day")).first()[0]), days)
    keys = materialize(rows.groupBy("_hp", "_num").agg(F.count_if(~recent).alias("train"), F.count_if(recent).alias("test")))
    models = {"saved": saved}
    if not keys.where("train > 0").isEmpty():
        models["new"] = _fit(rows.where(~recent), keys, saved, seed, rounds)
    costs = {name: (mean_cost(keys, m, "train"), mean_cost(keys, m, "test")) for name, m in models.items()}
    best = "new" if "new" in costs and costs["new"][1] < costs["saved"][1] else "saved"

    chosen = models[best]
    coordinates = [(BUCKETED_MODEL, c, p, f, v) for c, centre in zip(chosen.clusters, chosen.values) for p, (f, v) in enumerate(zip(chosen.features, centre))]
    table = spark.createDataFrame(coordinates, "model string, cluster int, position int, feature string, value double")
    write_table(table, os.path.join(run_dir(spark, "refresh_saved_model", out_dir), "saved_centres.parquet"))
    return spark.createDataFrame([(name, *costs[name], name == best, m.values) for name, m in models.items()], REFRESH_SCHEMA)


def cluster_decision_tree(spark: SparkSession, tables_dir: str, depth: int = 5) -> DataFrame:
    """Explain the clusters of the saved ports model by up to five questions about ports.

    One row per leaf: the ports its profiles hold and lack, how many there are, the
    cluster most of them are in and how many are in it.
    """
    _, scored = _scored(spark, tables_dir, (PORTS_MODEL,))
    leaves = explain_groups(scored[PORTS_MODEL], "_hp", "cluster", "_n", depth)
    return leaves.withColumnsRenamed({"members": "profiles", "group": "cluster"})
