"""Feature jobs: the top-50 port vocabulary as baskets, indicators and the
bucketed clustering vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.functions.columns import bucketize, in_order_subset
from portlens.operators.items import indicators
from portlens.plans.common import PACKETS_BUCKET_SQL, PROFILE_BASKETS_CTE, baskets, port_vocabulary
from portlens.session import materialize


def baskets_in_vocabulary(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Each profile's ports cut to the top-k vocabulary, in vocabulary order."""
    b = materialize(baskets(spark, tables_dir))
    _, vocab = port_vocabulary(b, k)
    return b.select("id", in_order_subset("ports", vocab).alias("ports"))


BASKETS_IN_VOCABULARY_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
vv AS (SELECT e.id, v.port, v.rank FROM exploded e JOIN vocab v USING (port)),
cut AS (SELECT id, list(port ORDER BY rank) AS ports FROM vv GROUP BY id)
SELECT b.id, coalesce(c.ports, []::VARCHAR[]) AS ports FROM baskets b LEFT JOIN cut c USING (id)
"""


def port_indicators(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """0/1 indicator per top-k port (rank order) for every profile."""
    b = materialize(baskets(spark, tables_dir))
    _, vocab = port_vocabulary(b, k)
    return b.select("id", indicators("ports", vocab, "int").alias("indicators"))


PORT_INDICATORS_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
vl AS (SELECT list(port ORDER BY rank) AS ports FROM vocab)
SELECT b.id, list_transform(vl.ports, lambda p: CASE WHEN list_contains(b.ports, p) THEN 1 ELSE 0 END)::INTEGER[]
       AS indicators
FROM baskets b, vl
"""


def feature_vectors(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The bucketed clustering vector: [Packets_B10, then one 0/1 per top-k port].

    Unscaled; profiles with null Packets have no row.
    """
    b = materialize(baskets(spark, tables_dir, "Packets"))
    _, vocab = port_vocabulary(b, k)
    known = b.select("id", bucketize("Packets").cast("double").alias("bucket"), "ports").where(F.col("bucket").isNotNull())
    vec = F.concat(F.array("bucket"), indicators("ports", vocab, "double"))
    return known.select("id", vec.alias("features"))


FEATURE_VECTORS_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
vl AS (SELECT list(port ORDER BY rank) AS ports FROM vocab)
SELECT b.id, list_concat([({PACKETS_BUCKET_SQL})::DOUBLE],
         list_transform(vl.ports, lambda q: CASE WHEN list_contains(b.ports, q) THEN 1.0 ELSE 0.0 END)::DOUBLE[])
       AS features
FROM baskets b JOIN profiles p USING (id), vl
WHERE p.Packets IS NOT NULL AND ({PACKETS_BUCKET_SQL}) IS NOT NULL
"""
