"""How scanners group, move between groups and show up at two telescopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.operators.ordered import with_next, with_running_max
from portlens.operators.sequences import frequent_sequences
from portlens.operators.similar_sets import density_clusters as cluster_sets
from portlens.plans.common import baskets, profiles
from portlens.plans.ingest import _classified_sql
from portlens.plans.saved_model import ASSIGNED_CTE, PORTS_MODEL, _assigned_rows
from portlens.session import materialize
from portlens.sources.exports import classify_lines, latest_profiles
from portlens.sources.tables import distinct_profiles, read_table


def density_clusters(spark: SparkSession, tables_dir: str, per_mille: int = 1) -> DataFrame:
    """(id, cluster, core): profiles grouped by how many others scan similar ports.

    Two profiles are near if they share at least two thirds of their ports.  A
    profile is core if ``per_mille`` of all profiles are near it.  Clusters
    are chains of near core profiles and what is near to them, named by their
    lowest core id; profiles without a cluster are outliers.

    Profiles with equal ports are one node of the graph, so that ports which
    a tenth of all profiles scan cost no more than any others.
    """
    rows = materialize(baskets(spark, tables_dir))
    sets = materialize(rows.groupBy(F.col("ports").alias("items")).agg(F.min("id").alias("node"), F.count("*").alias("weight")))
    least = -(-rows.count() * per_mille // 1000)
    found = cluster_sets(sets, least)
    labels = sets.join(found, "node").select(F.col("items").alias("ports"), "cluster", "core")
    return rows.join(labels, "ports").select("id", "cluster", "core")


def match_second_telescope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src_ip, first_sessions, second_sessions, met) of addresses seen by both telescopes.

    ``met`` counts the sessions at the first telescope during which the address
    also had one at the second; touching at one instant is enough.  A session
    meets another if, of those at the second telescope that began before its
    end, the latest end is not before its own start.
    """
    first = distinct_profiles(profiles(spark, tables_dir), "src_ip", "first_seen", "last_seen").select("src_ip", "id", "first_seen", "last_seen")
    second = latest_profiles(classify_lines(read_table(spark, tables_dir, "profile_exports")))
    second = second.filter("id is not null and src_ip is not null").select("src_ip", "id", "first_seen", "last_seen")
    both = materialize(first.withColumn("late", F.lit(1)).unionByName(second.withColumn("late", F.lit(0))))
    sizes = both.groupBy("src_ip").agg(F.count_if(F.col("late") == 1).alias("first_sessions"), F.count_if(F.col("late") == 0).alias("second_sessions"))
    sizes = materialize(sizes.filter("first_sessions > 0 and second_sessions > 0"))
    # Sessions at the second telescope stand at their start, those at the first at their end.
    at = F.when(F.col("late") == 1, F.col("last_seen")).otherwise(F.col("first_seen"))
    until = F.when(F.col("late") == 0, F.col("last_seen"))
    events = both.join(sizes, "src_ip", "left_semi").select("src_ip", "id", "late", "first_seen", at.alias("at"), until.alias("until")).filter("at is not null")
    seen = with_running_max(events, "src_ip", ["at", "late", "id"], "until", "latest")
    met = seen.filter("late = 1 and latest >= first_seen").groupBy("src_ip").agg(F.count("*").alias("met"))
    return sizes.join(met, "src_ip", "left").select("src_ip", "first_sessions", "second_sessions", F.coalesce("met", F.lit(0)).cast("bigint").alias("met"))


MATCH_SECOND_TELESCOPE_SQL = f"""WITH {_classified_sql()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, line_no DESC) AS rn
  FROM c WHERE kind = 'valid' AND id IS NOT NULL
),
second AS (SELECT id, src_ip, first_seen, last_seen FROM ranked WHERE rn = 1),
first AS (SELECT DISTINCT id, src_ip, timezone('UTC', first_seen) AS first_seen, timezone('UTC', last_seen) AS last_seen FROM scanner_profiles),
counts AS (
  SELECT src_ip, a.n AS first_sessions, b.n AS second_sessions
  FROM (SELECT src_ip, count(*) AS n FROM first GROUP BY 1) a JOIN (SELECT src_ip, count(*) AS n FROM second GROUP BY 1) b USING (src_ip)
),
met AS (
  SELECT src_ip, count(*) AS n FROM first f
  WHERE EXISTS (SELECT 1 FROM second s WHERE s.src_ip = f.src_ip AND s.first_seen <= f.last_seen AND f.first_seen <= s.last_seen)
  GROUP BY 1
)
SELECT src_ip, first_sessions, second_sessions, coalesce(met.n, 0) AS met FROM counts LEFT JOIN met USING (src_ip)"""


def cluster_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(from_cluster, to_cluster, steps, share): how addresses move between the
    clusters of the saved ports model from one session to the next.

    Staying in a cluster is a step too; ``share`` is the part of all steps out
    of ``from_cluster``.
    """
    assigned = _assigned_rows(spark, tables_dir, (PORTS_MODEL,), ("src_ip", "first_seen"))[PORTS_MODEL]
    rows = assigned.select("src_ip", "first_seen", "id", F.col("cluster").alias("from_cluster"))
    moves = with_next(rows, "src_ip", ["first_seen", "id"], "from_cluster", "to_cluster").filter("to_cluster is not null")
    steps = materialize(moves.groupBy("from_cluster", "to_cluster").agg(F.count("*").alias("steps")))
    out = steps.groupBy("from_cluster").agg(F.sum("steps").alias("all_steps"))
    return steps.join(out, "from_cluster").select("from_cluster", "to_cluster", "steps", (F.col("steps") / F.col("all_steps")).alias("share"))


CLUSTER_TRANSITIONS_SQL = f"""WITH {ASSIGNED_CTE},
moves AS (
  SELECT cluster AS from_cluster, lead(cluster) OVER (PARTITION BY src_ip ORDER BY first_seen, id) AS to_cluster
  FROM members WHERE model = '{PORTS_MODEL}'
),
steps AS (SELECT from_cluster, to_cluster, count(*) AS steps FROM moves WHERE to_cluster IS NOT NULL GROUP BY ALL)
SELECT from_cluster::INTEGER AS from_cluster, to_cluster::INTEGER AS to_cluster, steps,
       steps / sum(steps) OVER (PARTITION BY from_cluster) AS share
FROM steps"""


def port_sequences(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """The order in which scanners take up ports: sequences of two or three ports, from
    session to session, that at least 1% of addresses follow."""
    sessions = baskets(spark, tables_dir, "src_ip", "first_seen")
    return frequent_sequences(sessions, "src_ip", ["first_seen", "id"], "ports", min_percent).withColumnRenamed("items", "ports")
