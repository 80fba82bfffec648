"""k-means scoring against a centres table, centroids and silhouette.

A centres table has one row per (cluster, position) coordinate and names
each position's feature: "Port<port>" (a 0/1 indicator of the port being in
the profile's basket), "Packets_B10" (the packet bucket) or another numeric
column.  Centres are k-sized, so they are collected once and turned into a
few literal arrays; every per-row computation is then a compact array
expression evaluated on the executors, with no join of profiles against
centres and no Python worker.

Distances use the sparse structure of the features.  For an indicator x in
{0, 1}, (x - c)^2 = c^2 + x (1 - 2c), so the squared distance to every centre
is a constant vector plus one weight row per port the profile holds (a
profile holds a handful of the vocabulary ports), plus the quadratic terms of
the few numeric features.  The work per row is (held ports + numeric
features) x k additions instead of k x d.

Fitting uses MLlib's KMeans (k-means|| initialisation, Lloyd iterations).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlens.functions.columns import bucketize
from portlens.operators.items import indicators

PORT_PREFIX = "Port"
BUCKET_FEATURE = "Packets_B10"

#: Up to so many rows take part in a fit one by one.
FIT_ROWS = 1_000_000
#: Rows of a task in a larger fit; their vectors stay in memory.
TASK_ROWS = 250_000


def is_indicator(feature: str) -> bool:
    return feature.startswith(PORT_PREFIX) and len(feature) > len(PORT_PREFIX)


@dataclass
class Centres:
    """An ordered feature list and one centre (list of floats) per cluster id."""

    features: list[str]
    clusters: list[int]
    values: list[list[float]]
    _split: tuple = field(default=None, repr=False)

    def vocabulary(self) -> list[str]:
        """Port vocabulary of the model, in feature order."""
        return [f[len(PORT_PREFIX):] for f in self.features if is_indicator(f)]

    def positions(self) -> tuple[list[int], list[int]]:
        """(indicator positions, numeric positions) in feature order."""
        ind = [i for i, f in enumerate(self.features) if is_indicator(f)]
        num = [i for i, f in enumerate(self.features) if not is_indicator(f)]
        return ind, num


def centres_from_rows(features: list[str], centres: dict[int, list[float]]) -> Centres:
    ids = sorted(centres)
    return Centres(list(features), ids, [list(map(float, centres[c])) for c in ids])


def load_centres(saved: DataFrame, model: str) -> Centres:
    """Collect one model's centres from a (model, cluster, position, feature, value) table."""
    rows = (
        saved.where(F.col("model") == model)
        .select("cluster", "position", "feature", "value")
        .dropDuplicates(["cluster", "position"])
        .collect()
    )
    if not rows:
        raise ValueError(f"no centres for model {model!r}")
    positions = sorted({r["position"] for r in rows})
    names = {r["position"]: r["feature"] for r in rows}
    clusters = sorted({r["cluster"] for r in rows})
    coord = {(r["cluster"], r["position"]): float(r["value"]) for r in rows}
    values = [[coord.get((c, p), 0.0) for p in positions] for c in clusters]
    return Centres([names[p] for p in positions], clusters, values)


def numeric_feature(name: str, packets_col: str = "Packets") -> Column:
    if name == BUCKET_FEATURE:
        return bucketize(packets_col).cast("double")
    return F.col(name).cast("double")


def held_ports(ports_col: str, vocab: list[str]) -> Column:
    """The vocabulary ports a row holds, in vocabulary order.

    One hash-based ``array_intersect`` per row with the vocabulary first (the
    result keeps the first array's order): one pass over a long basket
    instead of one scan per vocabulary port.
    """
    if not vocab:
        return F.array().cast("array<string>")
    return F.array_intersect(F.array(*[F.lit(p) for p in vocab]), F.col(ports_col))


def prepare(df: DataFrame, features: list[str], ports_col: str = "ports",
            packets_col: str = "Packets") -> DataFrame:
    """Add the scoring key of each row: ``_hp`` (held vocabulary ports, in
    vocabulary order) and ``_num`` (numeric feature values).  Rows with a
    null numeric feature are left out.  Both are plain expressions, so this
    step stays in generated code."""
    ind = [f[len(PORT_PREFIX):] for f in features if is_indicator(f)]
    num = [numeric_feature(f, packets_col) for f in features if not is_indicator(f)]
    nums = F.array(*num) if num else F.array().cast("array<double>")
    out = df.select("*", held_ports(ports_col, ind).alias("_hp"), nums.alias("_num"))
    if num:
        out = out.where(reduce(lambda a, b: a & b, [c.isNotNull() for c in num]))
    return out


def with_positions(prepared: DataFrame, features: list[str]) -> DataFrame:
    """Add ``_held``: 0-based vocabulary positions of the held ports."""
    vocab = [f[len(PORT_PREFIX):] for f in features if is_indicator(f)]
    if not vocab:
        return prepared.withColumn("_held", F.array().cast("array<int>"))
    v = F.array(*[F.lit(p) for p in vocab])
    return prepared.withColumn(
        "_held", F.transform("_hp", lambda p: (F.array_position(v, p) - 1).cast("int"))
    )


def prepared_columns(features: list[str]) -> list[Column]:
    """Dense double-valued feature columns of a prepared row, in feature order."""
    cols, i_num = [], 0
    for f in features:
        if is_indicator(f):
            cols.append(F.array_contains("_hp", F.lit(f[len(PORT_PREFIX):])).cast("double"))
        else:
            cols.append(F.element_at("_num", F.lit(i_num + 1)))
            i_num += 1
    return cols


def feature_vector(features: list[str]) -> Column:
    """The dense feature array (array<double>) of a prepared row."""
    parts, seen = [F.array().cast("array<double>")], 0
    for ports, run in groupby(features, is_indicator):
        names = list(run)
        if ports:
            parts.append(indicators("_hp", [f[len(PORT_PREFIX):] for f in names], "double"))
        else:
            parts.append(F.slice("_num", seen + 1, len(names)))
            seen += len(names)
    return F.concat(*parts)


def fit_rows(prepared: DataFrame, keys: DataFrame, weight_col: str) -> DataFrame:
    """What k-means is fitted to: scoring keys (``_hp``, ``_num``) with a ``weight``.

    ``keys`` are the distinct scoring keys of the ``prepared`` rows, with how many
    rows each stands for.  Up to ``FIT_ROWS`` rows come as they are.  Of more, equal
    ones come in groups of about the same size, whose weights sum to the number of
    rows.  MLlib chooses its first centres without regard to weights, so a key that
    many rows share must still come more often than a rare one.
    """
    weight = F.col(weight_col)
    n_keys, n = keys.agg(F.count("*"), F.sum(weight)).first()
    if n <= FIT_ROWS:
        return prepared.select("_hp", "_num", F.lit(1.0).alias("weight"))
    groups = F.ceil(weight / math.ceil(n / FIT_ROWS))
    grouped = keys.select("_hp", "_num", (weight / groups).alias("weight"), F.explode(F.sequence(F.lit(1).cast("bigint"), groups)))
    return grouped.drop("col").repartition(math.ceil((FIT_ROWS + n_keys) / TASK_ROWS))


def _lit_vec(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _lit_matrix(rows) -> Column:
    return F.array(*[_lit_vec(r) for r in rows]) if rows else F.array().cast("array<array<double>>")


def linear_scores(bias: list[float], ind_rows: list[list[float]], num_lin: list[list[float]],
                  num_quad: list[float]) -> Column:
    """k-vector: bias + sum over held indicators of their row
    + sum over numeric features of (x * lin_row + x^2 * quad)."""
    acc = _lit_vec(bias)
    if ind_rows:
        m = _lit_matrix(ind_rows)
        acc = F.aggregate(
            "_held", acc, lambda a, i: F.zip_with(a, F.element_at(m, i + 1), lambda u, w: u + w)
        )
    for j, (lin, quad) in enumerate(zip(num_lin, num_quad)):
        acc = F.zip_with(acc, _lit_vec(lin), _numeric_term(F.element_at("_num", j + 1), float(quad)))
    return acc


def _numeric_term(x: Column, quad: float):
    extra = x * x * F.lit(quad)
    return lambda u, w: u + x * w + extra


def distances(centres: Centres) -> Column:
    """Squared Euclidean distance from a prepared row to every centre (k-vector)."""
    ind, num = centres.positions()
    vals = centres.values
    bias = [sum(v[p] * v[p] for p in ind) + sum(v[p] * v[p] for p in num) for v in vals]
    ind_rows = [[1.0 - 2.0 * v[p] for v in vals] for p in ind]
    num_lin = [[-2.0 * v[p] for v in vals] for p in num]
    return linear_scores(bias, ind_rows, num_lin, [1.0] * len(num))


def nearest_centre(centres: Centres) -> Column:
    """Cluster id of the nearest centre; ties go to the lowest cluster id."""
    d = distances(centres)
    ids = F.array(*[F.lit(int(c)) for c in centres.clusters])
    return F.element_at(ids, F.array_position(d, F.array_min(d)).cast("int"))


def assign(df: DataFrame, centres: Centres, out_col: str = "cluster", ports_col: str = "ports",
           packets_col: str = "Packets", keep_prepared: bool = False) -> DataFrame:
    """Label each row with its nearest centre (rows with a null numeric feature are left out).

    Evaluates the distances on every row; for large batches prefer
    ``score_patterns``, which evaluates them once per distinct scoring key.
    """
    prepared = prepare(df, centres.features, ports_col, packets_col)
    return assign_prepared(prepared, centres, out_col, keep_prepared)


def assign_prepared(prepared: DataFrame, centres: Centres, out_col: str = "cluster",
                    keep_prepared: bool = False, distance_col: str | None = None) -> DataFrame:
    """Nearest centre of rows that already carry ``_hp`` and ``_num``, and the squared distance to it if named."""
    out = with_positions(prepared, centres.features).withColumn(out_col, nearest_centre(centres).cast("int"))
    if distance_col:
        out = out.withColumn(distance_col, F.greatest(F.array_min(distances(centres)), F.lit(0.0)))
    out = out.drop("_held")
    return out if keep_prepared else out.drop("_hp", "_num")


def score_patterns(prepared: DataFrame, centres: Centres, keys: tuple[str, ...] = (),
                   aggs: tuple = ()) -> DataFrame:
    """Assign distinct scoring keys instead of rows.

    Profiles repeat heavily in (held vocabulary ports, numeric features), so
    rows are first pre-aggregated per key (and ``keys``), map-side, into
    ``_n`` rows plus ``aggs``; the distances are then evaluated once per
    distinct key.  Result: ``_hp``, ``_num``, ``keys``, ``_n``, ``aggs``,
    ``cluster``.
    """
    patterns = prepared.groupBy("_hp", "_num", *keys).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return assign_prepared(patterns, centres, keep_prepared=True)


def attach(prepared: DataFrame, scored_keys: DataFrame) -> DataFrame:
    """Give prepared rows the cluster of their scoring key."""
    return prepared.join(scored_keys.select("_hp", "_num", "cluster").distinct(), ["_hp", "_num"])


def centroids(prepared: DataFrame, features: list[str], cluster_col: str = "cluster",
              keys: tuple[str, ...] = (), weight_col: str | None = None) -> DataFrame:
    """Coordinate-wise mean of members per cluster, as ``centroid`` array<double>.

    ``prepared`` rows carry ``_hp``/``_num`` (see ``prepare``); with
    ``weight_col`` each row stands for that many members.
    """
    cols = prepared_columns(features)
    w = F.col(weight_col) if weight_col else F.lit(1)
    agg = prepared.groupBy(*keys, cluster_col).agg(
        F.sum(w).alias("size"), *[(F.sum(c * w) / F.sum(w)).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    vec = F.array(*[F.col(f"_m{i}") for i in range(len(cols))]) if cols else F.array().cast("array<double>")
    return agg.select(*keys, cluster_col, "size", vec.alias("centroid"))


@dataclass
class ClusterStats:
    """Per non-empty cluster: size, vector sum and sum of squared norms."""

    clusters: list[int]
    sizes: list[int]
    sums: list[list[float]]
    sq_norms: list[float]


def cluster_stats(prepared: DataFrame, features: list[str], cluster_col: str = "cluster",
                  weight_col: str | None = None) -> ClusterStats:
    """Collect the k-sized statistics the silhouette needs, in one aggregation."""
    cols = prepared_columns(features)
    w = F.col(weight_col) if weight_col else F.lit(1)
    sq = reduce(add, [c * c for c in cols]) if cols else F.lit(0.0)
    rows = (
        prepared.groupBy(cluster_col)
        .agg(F.sum(w).alias("_n"), F.sum(sq * w).alias("_p"),
             *[F.sum(c * w).alias(f"_s{i}") for i, c in enumerate(cols)])
        .orderBy(cluster_col)
        .collect()
    )
    return ClusterStats(
        [int(r[cluster_col]) for r in rows],
        [int(r["_n"]) for r in rows],
        [[float(r[f"_s{i}"]) for i in range(len(cols))] for r in rows],
        [float(r["_p"]) for r in rows],
    )


def with_silhouette(prepared: DataFrame, stats: ClusterStats, features: list[str],
                    cluster_col: str = "cluster") -> DataFrame:
    """Add each row's silhouette value (squared Euclidean) as ``silhouette``.

    For cluster c with N members, vector sum Y and sum of squared norms P,
    the mean squared distance from x to its members is
    D(x, c) = x.x + P/N - 2 x.Y/N.  a = D(x, own) N/(N-1) is the mean over
    the other members, b the least D(x, c) over other clusters;
    s = 1 - a/b if a < b, b/a - 1 if a > b, else 0, and a singleton scores 0.
    """
    ind = [i for i, f in enumerate(features) if is_indicator(f)]
    num = [i for i, f in enumerate(features) if not is_indicator(f)]
    sizes = stats.sizes
    bias = [p / n for p, n in zip(stats.sq_norms, sizes)]
    ind_rows = [[1.0 - 2.0 * y[d] / n for y, n in zip(stats.sums, sizes)] for d in ind]
    num_lin = [[-2.0 * y[d] / n for y, n in zip(stats.sums, sizes)] for d in num]
    prepared = with_positions(prepared, features)
    d = linear_scores(bias, ind_rows, num_lin, [1.0] * len(num))
    ids = F.array(*[F.lit(c) for c in stats.clusters])
    n_vec = F.array(*[F.lit(float(n)) for n in sizes])
    own_pos = F.array_position(ids, F.col(cluster_col))
    scored = prepared.withColumn("_d", d).withColumn("_own", own_pos.cast("int"))
    n_own = F.element_at(n_vec, F.col("_own"))
    a = F.element_at("_d", F.col("_own")) * n_own / (n_own - 1)
    b = F.array_min(F.transform("_d", lambda v, i: F.when(i + 1 != F.col("_own"), v)))
    scored = scored.withColumn("_n_own", n_own).withColumn("_a", F.when(n_own > 1, a)).withColumn("_b", b)
    s = (F.when(F.col("_n_own") <= 1, F.lit(0.0))
         .when(F.col("_a") < F.col("_b"), F.lit(1.0) - F.col("_a") / F.col("_b"))
         .when(F.col("_a") > F.col("_b"), F.col("_b") / F.col("_a") - F.lit(1.0))
         .otherwise(F.lit(0.0)))
    return scored.withColumn("silhouette", s).drop("_held", "_d", "_own", "_n_own", "_a", "_b")


def silhouette_score(prepared: DataFrame, features: list[str], cluster_col: str = "cluster",
                     weight_col: str | None = None) -> tuple[int, float | None]:
    """(rows, mean silhouette) of prepared, assigned rows; the mean is None
    with fewer than two non-empty clusters.

    Rows are first collapsed per (scoring key, cluster): members with equal
    features share their silhouette value, so it is evaluated once per key.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    keyed = prepared.groupBy("_hp", "_num", cluster_col).agg(F.sum(w).alias("_w")).cache()
    stats = cluster_stats(keyed, features, cluster_col, "_w")
    n = sum(stats.sizes)
    if len(stats.clusters) < 2:
        keyed.unpersist()
        return n, None
    scored = with_silhouette(keyed, stats, features, cluster_col)
    value = scored.agg(F.sum(F.col("silhouette") * F.col("_w")) / F.sum("_w")).first()[0]
    keyed.unpersist()
    return n, float(value)


def relabel_by_size(centers: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """(cluster, label): new 0-based ids ordered by size descending, then by
    centre coordinates, so reports of the same fit always use the same ids
    (k-means numbers its clusters arbitrarily).  ``centers`` has one row per
    cluster with ``size`` and ``center``; apply the mapping with a join on
    ``cluster``."""
    from portlens.operators.items import global_rank

    ranked = global_rank(centers, [F.col("size").desc(), F.col("center"), F.col(cluster_col)], "_r")
    return ranked.select(cluster_col, (F.col("_r") - 1).cast("int").alias("label"))
