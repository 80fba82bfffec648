"""Scoring and reporting with saved k-means models.

``saved_centres`` holds models trained earlier, one row per (model, cluster,
position) coordinate.  A model's feature list (and so its port vocabulary)
is read from that table, never recomputed from today's data, so scoring
stays consistent with training even when the port ranking drifts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.functions.columns import normalized_country, session_day
from portlens.operators.clustering import (
    Centres, attach, centroids, cluster_stats, load_centres, prepare, score_patterns, with_silhouette,
)
from portlens.operators.reports import flag_clusters, notable_items
from portlens.plans.common import PACKETS_BUCKET_SQL, PROFILE_BASKETS_CTE, profiles
from portlens.session import materialize, run_dir, scratch_tables
from portlens.sources.sinks import write_report, write_table
from portlens.sources.tables import distinct_profiles, profile_baskets, read_table

MODELS = ("bucketed_v1", "ports_v1")
BUCKETED_MODEL = "bucketed_v1"
PORTS_MODEL = "ports_v1"


def saved_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_centres")


def load_models(spark: SparkSession, tables_dir: str, models=MODELS) -> dict[str, Centres]:
    saved = saved_centres(spark, tables_dir)
    return {m: load_centres(saved, m) for m in models}


def _scoring_input(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return materialize(profile_baskets(profiles(spark, tables_dir), "Packets", *extra))


def _scored(spark: SparkSession, tables_dir: str, models=MODELS, keys: tuple[str, ...] = (),
            aggs: tuple = (), extra: tuple[str, ...] = ()) -> tuple[dict[str, Centres], dict[str, DataFrame]]:
    """Per model, distinct profiles pre-aggregated per scoring key (and
    ``keys``) and assigned to their nearest saved centre (see
    ``score_patterns``): the distance work is per distinct key, not per row."""
    centres = load_models(spark, tables_dir, models)
    base = _scoring_input(spark, tables_dir, *extra)
    if "country" in keys:
        base = base.withColumn("country", normalized_country("Country"))
    out = {}
    for m, c in centres.items():
        scored = score_patterns(prepare(base, c.features), c, keys, aggs)
        out[m] = materialize(scored.withColumn("model", F.lit(m)))
    return centres, out


def _assigned_rows(spark: SparkSession, tables_dir: str, models=MODELS, extra: tuple[str, ...] = ()
                   ) -> dict[str, DataFrame]:
    """Per model, every distinct profile with its cluster (scored per key, then joined back)."""
    centres = load_models(spark, tables_dir, models)
    base = _scoring_input(spark, tables_dir, *extra)
    out = {}
    for m, c in centres.items():
        prepared = prepare(base, c.features)
        keys = materialize(score_patterns(prepared, c))
        out[m] = attach(prepared, keys).withColumn("model", F.lit(m))
    return out


def _union(frames) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def assign_saved_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model, id, cluster): each profile's nearest saved centre under each model."""
    assigned = _assigned_rows(spark, tables_dir)
    return _union(a.select("model", "id", "cluster") for a in assigned.values())


# DuckDB reference: features as long rows, distances by joining to centres.
ASSIGNED_CTE = f"""
{PROFILE_BASKETS_CTE},
pb AS (
  SELECT b.id, b.ports, p.mirai, p.Country, p.first_seen, p.src_ip, p.Packets,
         ({PACKETS_BUCKET_SQL}) AS bucket
  FROM baskets b JOIN profiles p USING (id)
),
cfeat AS (SELECT DISTINCT model, position, feature FROM saved_centres),
mb AS (SELECT model, bool_or(feature = 'Packets_B10') AS has_bucket FROM cfeat GROUP BY model),
feat AS (
  SELECT f.model, pb.id, f.position,
         CASE WHEN f.feature = 'Packets_B10' THEN pb.bucket::DOUBLE
              WHEN list_contains(pb.ports, substr(f.feature, 5)) THEN 1.0 ELSE 0.0 END AS x
  FROM pb JOIN cfeat f ON true JOIN mb ON mb.model = f.model
  WHERE NOT (mb.has_bucket AND pb.bucket IS NULL)
),
dist AS (
  SELECT f.model, f.id, c.cluster, sum((f.x - c.value) * (f.x - c.value)) AS d
  FROM feat f JOIN saved_centres c ON c.model = f.model AND c.position = f.position
  GROUP BY ALL
),
assigned AS (
  SELECT model, id, arg_min(cluster, (d, cluster)) AS cluster FROM dist GROUP BY model, id
),
members AS (SELECT a.model, a.cluster, pb.* FROM assigned a JOIN pb USING (id))
"""

ASSIGN_SAVED_CENTRES_SQL = f"WITH {ASSIGNED_CTE} SELECT model, id, cluster::INTEGER AS cluster FROM assigned"


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model, cluster, size) for every non-empty cluster of each saved model."""
    _, scored = _scored(spark, tables_dir)
    return _union(
        a.groupBy("model", "cluster").agg(F.sum("_n").alias("size")) for a in scored.values()
    )


CLUSTER_SIZES_SQL = f"""WITH {ASSIGNED_CTE}
SELECT model, cluster::INTEGER AS cluster, count(*)::BIGINT AS size FROM assigned GROUP BY ALL"""


def cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean feature vector of each non-empty cluster's members, per saved model."""
    centres, scored = _scored(spark, tables_dir)
    return _union(
        centroids(a, centres[m].features, keys=("model",), weight_col="_n").select("model", "cluster", "centroid")
        for m, a in scored.items()
    )


CLUSTER_CENTROIDS_SQL = f"""WITH {ASSIGNED_CTE},
pos AS (
  SELECT a.model, a.cluster, f.position, avg(f.x) AS v
  FROM assigned a JOIN feat f ON f.model = a.model AND f.id = a.id GROUP BY ALL
)
SELECT model, cluster::INTEGER AS cluster, list(v ORDER BY position) AS centroid FROM pos GROUP BY ALL"""


def silhouette_saved_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model, profiles, silhouette) of the clustering each saved model induces."""
    centres, scored = _scored(spark, tables_dir)
    rows = []
    for m, a in scored.items():
        feats = centres[m].features
        stats = cluster_stats(a, feats, weight_col="_n")
        n = sum(stats.sizes)
        if len(stats.clusters) < 2:
            rows.append(spark.createDataFrame([(m, n, None)], "model string, profiles bigint, silhouette double"))
            continue
        s = with_silhouette(a, stats, feats)
        rows.append(s.agg(F.lit(m).alias("model"), F.sum("_n").cast("bigint").alias("profiles"),
                          (F.sum(F.col("silhouette") * F.col("_n")) / F.sum("_n")).alias("silhouette")))
    return _union(rows)


SILHOUETTE_SAVED_CENTRES_SQL = f"""WITH {ASSIGNED_CTE},
xf AS (SELECT f.model, f.id, a.cluster, f.position, f.x FROM feat f JOIN assigned a USING (model, id)),
xx AS (SELECT model, id, any_value(cluster) AS own, sum(x * x) AS xx FROM xf GROUP BY model, id),
cs AS (SELECT model, cluster, count(*) AS n, sum(xx) AS p FROM xx JOIN assigned a USING (model, id)
       GROUP BY model, cluster),
cy AS (SELECT model, cluster, position, sum(x) AS y FROM xf GROUP BY ALL),
dot AS (
  SELECT xf.model, xf.id, cy.cluster, sum(xf.x * cy.y) AS xy
  FROM xf JOIN cy ON cy.model = xf.model AND cy.position = xf.position GROUP BY ALL
),
dd AS (
  SELECT dot.model, dot.id, dot.cluster, xx.own, cs.n, xx.xx + cs.p / cs.n - 2 * dot.xy / cs.n AS d
  FROM dot JOIN xx USING (model, id) JOIN cs USING (model, cluster)
),
ab AS (
  SELECT model, id,
         max(CASE WHEN cluster = own THEN (CASE WHEN n > 1 THEN d * n / (n - 1) END) END) AS a,
         max(CASE WHEN cluster = own THEN n END) AS n_own,
         min(CASE WHEN cluster <> own THEN d END) AS b
  FROM dd GROUP BY model, id
),
s AS (
  SELECT model, CASE WHEN n_own <= 1 THEN 0.0 WHEN a < b THEN 1 - a / b WHEN a > b THEN b / a - 1 ELSE 0.0 END AS s
  FROM ab
)
SELECT s.model, count(*)::BIGINT AS profiles,
       CASE WHEN (SELECT count(*) FROM cs WHERE cs.model = s.model) >= 2 THEN avg(s.s) END AS silhouette
FROM s GROUP BY s.model"""


def cluster_label_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty cluster of each saved model: size, Mirai count and ratio."""
    return _union(_ratios(spark, tables_dir)[1].values()).select(
        "model", "cluster", "size", "label_count", "label_ratio"
    )


def _ratios(spark: SparkSession, tables_dir: str) -> tuple[dict[str, Centres], dict[str, DataFrame]]:
    centres, scored = _scored(spark, tables_dir, aggs=(F.count_if(F.col("mirai")).alias("_label"),),
                              extra=("mirai",))
    ratios = {
        m: a.groupBy("model", "cluster")
        .agg(F.sum("_n").alias("size"), F.sum("_label").alias("label_count"))
        .withColumn("label_ratio", F.col("label_count") / F.col("size"))
        for m, a in scored.items()
    }
    return centres, ratios


CLUSTER_LABEL_RATIO_SQL = f"""WITH {ASSIGNED_CTE}
SELECT model, cluster::INTEGER AS cluster, count(*)::BIGINT AS size,
       count(*) FILTER (WHERE mirai)::BIGINT AS label_count,
       count(*) FILTER (WHERE mirai) / count(*) AS label_ratio
FROM members GROUP BY ALL"""


def _centre_table(spark: SparkSession, centres: dict[str, Centres]) -> DataFrame:
    rows = [(m, cid, [float(v) for v in vals]) for m, c in centres.items()
            for cid, vals in zip(c.clusters, c.values)]
    return spark.createDataFrame(rows, "model string, cluster int, center array<double>")


def flagged_clusters(spark: SparkSession, tables_dir: str, min_ratio: float = 0.2,
                     out_dir: str | None = None) -> DataFrame:
    """Clusters of each saved model with more than 20% Mirai-labelled members.

    Also writes one headed CSV per model (``model=<name>``) with a column per
    feature holding the saved centre's coordinates.
    """
    centres, by_model = _ratios(spark, tables_dir)
    ratios = _union(by_model.values())
    flagged = flag_clusters(ratios, _centre_table(spark, centres), min_ratio, keys=("model",))
    flagged = flagged.select("model", "cluster", "size", "label_count", "label_ratio", "center").cache()
    path = run_dir(spark, "flagged_clusters", out_dir)
    for m, c in centres.items():
        write_report(flagged.where(F.col("model") == m).drop("model").orderBy("cluster"),
                     os.path.join(path, f"model={m}"), "center", c.features)
    return flagged


FLAGGED_CLUSTERS_SQL = f"""WITH {ASSIGNED_CTE},
r AS (
  SELECT model, cluster, count(*)::BIGINT AS size, count(*) FILTER (WHERE mirai)::BIGINT AS label_count,
         count(*) FILTER (WHERE mirai) / count(*) AS label_ratio
  FROM members GROUP BY ALL
),
c AS (SELECT model, cluster, list(value ORDER BY position) AS center FROM saved_centres GROUP BY ALL)
SELECT r.model, r.cluster::INTEGER AS cluster, r.size, r.label_count, r.label_ratio, c.center
FROM r JOIN c USING (model, cluster) WHERE r.label_ratio > 0.2"""


def cluster_country_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of each cluster of each saved model per normalised country."""
    _, scored = _scored(spark, tables_dir, keys=("country",), extra=("Country",))
    return _union(
        a.groupBy("model", "cluster", "country").agg(F.sum("_n").alias("members")) for a in scored.values()
    ).select("model", "cluster", "country", "members")


CLUSTER_COUNTRY_BREAKDOWN_SQL = f"""WITH {ASSIGNED_CTE}
SELECT model, cluster::INTEGER AS cluster, upper(trim(Country)) AS country, count(*)::BIGINT AS members
FROM members GROUP BY ALL"""


def notable_cluster_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three ports held by at least half of each cluster's members.

    Profiles with equal baskets and measures are one weighted row throughout.
    """
    _, scored = _scored(spark, tables_dir, keys=("ports",))
    return _union(notable_items(a, keys=("model",), weight_col="_n") for a in scored.values()).select(
        "model", "cluster", "rank", "port", "share"
    )


NOTABLE_CLUSTER_PORTS_SQL = f"""WITH {ASSIGNED_CTE},
sizes AS (SELECT model, cluster, count(*) AS n FROM members GROUP BY ALL),
held AS (
  SELECT m.model, m.cluster, u.port, count(*) AS h
  FROM members m, unnest(m.ports) AS u(port) GROUP BY ALL
),
sh AS (SELECT model, cluster, port, h / n AS share FROM held JOIN sizes USING (model, cluster)
       WHERE h / n >= 0.5),
rk AS (SELECT *, row_number() OVER (PARTITION BY model, cluster ORDER BY share DESC, port) AS rank FROM sh)
SELECT model, cluster::INTEGER AS cluster, rank::INTEGER AS rank, port, share FROM rk WHERE rank <= 3"""


def cluster_members(spark: SparkSession, tables_dir: str, cluster: int = 2,
                    model: str = BUCKETED_MODEL) -> DataFrame:
    """Member profiles of one cluster of a saved model.

    Assignment is a per-row function, so it runs before de-duplication and
    only the chosen cluster's rows are shuffled.
    """
    from portlens.functions.columns import basket

    centres = load_models(spark, tables_dir, (model,))[model]
    raw = prepare(profiles(spark, tables_dir).select(
        "id", "src_ip", "Country", "mirai", "Packets", basket("ports_scanned_str").alias("ports")
    ), centres.features)
    keys = materialize(score_patterns(raw, centres).where(F.col("cluster") == cluster))
    hits = raw.join(keys.select("_hp", "_num"), ["_hp", "_num"], "left_semi")
    return distinct_profiles(hits, "src_ip", "Country", "mirai", "Packets")


CLUSTER_MEMBERS_SQL = f"""WITH {ASSIGNED_CTE}
SELECT m.id, p.src_ip, p.Country, p.mirai, p.Packets
FROM members m JOIN profiles p USING (id) WHERE m.model = 'bucketed_v1' AND m.cluster = 2"""


def score_profiles_by_day(spark: SparkSession, tables_dir: str, day: str | None = None,
                          model: str = BUCKETED_MODEL, out_dir: str | None = None) -> DataFrame:
    """Daily batch: assign profiles of a session day to the saved model's clusters.

    Assignments (day, id, cluster, mirai) are written partitioned by ``day``
    with dynamic partition overwrite: rerunning a day replaces only that
    day's partition, so reruns never duplicate rows.  ``day`` ('YYYY-MM-DD')
    limits the run to one day (the filter is pushed into the Parquet scan);
    without it every day present is (re)scored.  A day that has no profiles
    (any more) ends up empty.  Returns the rows of this run.
    """
    from portlens.functions.columns import basket

    centres = load_models(spark, tables_dir, (model,))[model]
    raw = profiles(spark, tables_dir)
    if day is not None:
        start = F.to_timestamp(F.lit(f"{day} 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
        raw = raw.where((F.col("first_seen") >= start) & (F.col("first_seen") < start + F.expr("INTERVAL 1 DAY")))
    d = distinct_profiles(raw, "first_seen", "Packets", "mirai", "ports_scanned_str").select(
        "id", "Packets", "mirai", session_day("first_seen").alias("day"),
        basket("ports_scanned_str").alias("ports"),
    )
    prepared = prepare(d, centres.features)
    path = run_dir(spark, "score_profiles_by_day", out_dir)
    with scratch_tables(spark):
        keys = materialize(score_patterns(prepared, centres))
        scored = attach(prepared, keys).select("day", "id", "cluster", "mirai")
        if day is None:
            write_table(scored, path, partition_by=("day",), dynamic_overwrite=True)
        else:
            scored.drop("day").write.mode("overwrite").parquet(f"{path}/day={day}")
    written = spark.read.schema(scored.schema).parquet(path).select("day", "id", "cluster", "mirai")
    return written if day is None else written.where(F.col("day") == F.lit(day).cast("date"))


SCORE_PROFILES_BY_DAY_SQL = f"""WITH {ASSIGNED_CTE}
SELECT CAST(timezone('UTC', first_seen) AS DATE) AS day, id, cluster::INTEGER AS cluster, mirai
FROM members WHERE model = 'bucketed_v1'"""


def cluster_drift(spark: SparkSession, tables_dir: str, model: str = BUCKETED_MODEL) -> DataFrame:
    """Per UTC day of session start: profiles in each cluster of a saved model
    and their share of that day's scored profiles.

    A cluster whose share moves away from its usual level (or a day that
    spreads over unusual clusters) shows the saved model no longer fits
    that day's scanners.  Scored per (key, day), then rolled up.
    """
    centres = load_models(spark, tables_dir, (model,))[model]
    base = materialize(
        profile_baskets(profiles(spark, tables_dir), "Packets", "first_seen").withColumn(
            "day", session_day("first_seen")
        )
    )
    scored = score_patterns(prepare(base, centres.features), centres, keys=("day",))
    per_cluster = scored.groupBy("day", "cluster").agg(F.sum("_n").alias("profiles"))
    per_day = per_cluster.groupBy("day").agg(F.sum("profiles").alias("_day_total"))
    return per_cluster.join(per_day, "day").select(
        "day", "cluster", "profiles", (F.col("profiles") / F.col("_day_total")).alias("share")
    )


CLUSTER_DRIFT_SQL = f"""WITH {ASSIGNED_CTE},
pc AS (SELECT CAST(timezone('UTC', first_seen) AS DATE) AS day, cluster, count(*) AS profiles
       FROM members WHERE model = 'bucketed_v1' GROUP BY ALL)
SELECT day, cluster::INTEGER AS cluster, profiles::BIGINT AS profiles,
       profiles / sum(profiles) OVER (PARTITION BY day) AS share
FROM pc
"""
