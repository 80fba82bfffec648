"""Profiling jobs: label and country counts, numeric summaries, packet
buckets and histogram, validation, de-duplication and roll-ups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.functions.columns import PACKET_SPLITS, basket, bucketize, normalized_country
from portlens.operators.encoding import one_hot
from portlens.operators.profiles import daily_counts, failed_rules, scanner_rollup
from portlens.operators.stats import bucket_counts, correlations, describe, histogram
from portlens.plans.common import PACKETS_BUCKET_SQL, PROFILE_BASKETS_CTE, profiles
from portlens.session import materialize, run_dir
from portlens.sources.sinks import write_table
from portlens.sources.tables import distinct_profiles, profile_baskets

#: Profiles of one task where addresses are summarised.
TASK_PROFILES = 250_000

NUMERIC_COLUMNS = ["lifetime", "numports", "Packets", "Bytes", "MinUniqueDests"]

# The four measure pairs checked for correlation before clustering.
CORRELATION_PAIRS = [
    ("Packets", "Bytes"),
    ("lifetime", "Packets"),
    ("lifetime", "numports"),
    ("numports", "MinUniqueDests"),
]

_DISTINCT = "WITH profiles AS (SELECT DISTINCT * FROM scanner_profiles)"


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per Mirai label value (true, false and null)."""
    d = distinct_profiles(profiles(spark, tables_dir), "mirai")
    return d.groupBy("mirai").agg(F.count(F.lit(1)).alias("profiles"))


LABEL_COUNTS_SQL = f"{_DISTINCT} SELECT mirai, count(*)::BIGINT AS profiles FROM profiles GROUP BY mirai"


def describe_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of each numeric measure."""
    d = distinct_profiles(profiles(spark, tables_dir), *NUMERIC_COLUMNS)
    return describe(d, NUMERIC_COLUMNS)


DESCRIBE_NUMERICS_SQL = f"{_DISTINCT} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS "count", avg({c})::DOUBLE AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,
       min({c})::DOUBLE AS "min", max({c})::DOUBLE AS "max" FROM profiles"""
    for c in NUMERIC_COLUMNS
)


def numeric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of the four measure pairs over profiles with both values."""
    d = distinct_profiles(profiles(spark, tables_dir), "Packets", "Bytes", "lifetime", "numports",
                          "MinUniqueDests")
    return correlations(d, CORRELATION_PAIRS)


NUMERIC_CORRELATIONS_SQL = f"{_DISTINCT} " + " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)::BIGINT AS pairs,
       CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2
                 AND min({x}) FILTER (WHERE {y} IS NOT NULL) < max({x}) FILTER (WHERE {y} IS NOT NULL)
                 AND min({y}) FILTER (WHERE {x} IS NOT NULL) < max({y}) FILTER (WHERE {x} IS NOT NULL)
            THEN greatest(-1.0, least(1.0, corr({y}, {x}))) END AS r
       FROM profiles"""
    for x, y in CORRELATION_PAIRS
)


def packets_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per logarithmic Packets bin (edges 0, 10, ..., 1e8)."""
    d = distinct_profiles(profiles(spark, tables_dir), "Packets")
    return histogram(d, "Packets")


PACKETS_HISTOGRAM_SQL = f"""
{_DISTINCT},
bins AS (SELECT b AS bin, CASE WHEN b = 0 THEN 0 ELSE 10 ** b END AS lower, 10 ** (b + 1) AS upper
         FROM range(0, 8) t(b))
SELECT bin::INTEGER AS bin, lower::DOUBLE AS lower, upper::DOUBLE AS upper,
       (SELECT count(*) FROM profiles WHERE Packets >= lower
          AND (Packets < upper OR (bin = 7 AND Packets = upper)))::BIGINT AS profiles
FROM bins
"""


def packets_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's ordinal packet bucket 0..9 (null for null or below -1)."""
    d = distinct_profiles(profiles(spark, tables_dir), "Packets")
    return d.select("id", "Packets", bucketize("Packets", PACKET_SPLITS).alias("Packets_B10"))


PACKETS_BUCKETS_SQL = f"{_DISTINCT} SELECT id, Packets, ({PACKETS_BUCKET_SQL})::INTEGER AS Packets_B10 FROM profiles"


def packets_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per packet bucket, every bucket listed, plus a null bucket if any."""
    d = distinct_profiles(profiles(spark, tables_dir), "Packets")
    return bucket_counts(d.select(bucketize("Packets").alias("b")), "b", len(PACKET_SPLITS) - 1)


PACKETS_BUCKET_COUNTS_SQL = f"""
{_DISTINCT},
b AS (SELECT ({PACKETS_BUCKET_SQL})::INTEGER AS bucket FROM profiles),
allb AS (SELECT r::INTEGER AS bucket FROM range(0, 10) t(r))
SELECT a.bucket, (SELECT count(*) FROM b WHERE b.bucket = a.bucket)::BIGINT AS profiles FROM allb a
UNION ALL
SELECT NULL::INTEGER, count(*)::BIGINT FROM b WHERE bucket IS NULL HAVING count(*) > 0
"""


def bucket_label_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of Mirai-labelled profiles in each packet bucket present."""
    d = distinct_profiles(profiles(spark, tables_dir), "Packets", "mirai")
    g = d.groupBy(bucketize("Packets").alias("bucket")).agg(
        F.count(F.lit(1)).alias("profiles"), F.count_if(F.col("mirai")).alias("mirai_profiles")
    )
    return g.withColumn("ratio", F.col("mirai_profiles") / F.col("profiles"))


BUCKET_LABEL_RATIO_SQL = f"""
{_DISTINCT}
SELECT ({PACKETS_BUCKET_SQL})::INTEGER AS bucket, count(*)::BIGINT AS profiles,
       count(*) FILTER (WHERE mirai)::BIGINT AS mirai_profiles,
       count(*) FILTER (WHERE mirai) / count(*) AS ratio
FROM profiles GROUP BY 1
"""


def heavy_senders(spark: SparkSession, tables_dir: str, min_packets: int = 100_000) -> DataFrame:
    """Profiles with more than ``min_packets`` packets, with their bucket.

    The predicate is pushed into the Parquet scan and applied before the
    de-duplication shuffle, so only heavy rows are shuffled.
    """
    raw = profiles(spark, tables_dir).where(F.col("Packets") > min_packets)
    d = distinct_profiles(raw, "Packets")
    return d.select("id", "Packets", bucketize("Packets").alias("Packets_B10"))


HEAVY_SENDERS_SQL = f"""
{_DISTINCT}
SELECT id, Packets, ({PACKETS_BUCKET_SQL})::INTEGER AS Packets_B10 FROM profiles WHERE Packets > 100000
"""


def country_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles and Mirai-labelled profiles per normalised country code."""
    d = distinct_profiles(profiles(spark, tables_dir), "Country", "mirai")
    g = d.groupBy(normalized_country("Country").alias("country")).agg(
        F.count(F.lit(1)).alias("profiles"), F.count_if(F.col("mirai")).alias("mirai_profiles")
    )
    return g.withColumn("share", F.col("mirai_profiles") / F.col("profiles"))


COUNTRY_BREAKDOWN_SQL = f"""
{_DISTINCT}
SELECT upper(trim(Country)) AS country, count(*)::BIGINT AS profiles,
       count(*) FILTER (WHERE mirai)::BIGINT AS mirai_profiles,
       count(*) FILTER (WHERE mirai) / count(*) AS share
FROM profiles GROUP BY 1
"""


def country_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country indexed by frequency (ties by text) and one-hot encoded.

    The index follows MLlib's StringIndexer (frequency descending) and the
    encoding OneHotEncoder's default of dropping the last category.  The
    category table has one row per country code.
    """
    d = distinct_profiles(profiles(spark, tables_dir), "Country").select(
        "id", normalized_country("Country").alias("country")
    )
    encoded = one_hot(d, "country", index_col="country_index")
    return encoded.select("id", "country", "country_index", "one_hot")


def validate_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(id, rule) for every condition a profile fails; failures are quarantined.

    Rules are evaluated row by row before de-duplication, so only failing
    (id, rule) rows are shuffled.  The quarantine table holds the failing
    profiles with the list of their rules.
    """
    raw = profiles(spark, tables_dir).withColumn("ports", basket("ports_scanned_str"))
    flagged = raw.select("*", failed_rules("ports").alias("rules")).where(F.size("rules") > 0)
    path = run_dir(spark, "validate_profiles", out_dir)
    write_table(flagged.drop("ports").distinct(), path)
    return spark.read.parquet(path).select("id", F.explode("rules").alias("rule"))


VALIDATE_PROFILES_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
checks AS (
  SELECT p.id,
    len(b.ports) = 0 AS empty_basket,
    p.lifetime IS NULL OR p.Packets IS NULL AS null_measure,
    coalesce(p.Packets < -1 OR p.Packets > 100000000, false) AS packets_out_of_range,
    p.mirai IS NULL AS null_label,
    p.Country IS NULL OR NOT regexp_full_match(upper(trim(p.Country)), '[A-Z]{{2}}') AS bad_country,
    coalesce(p.numports <> len(b.ports), false) AS numports_mismatch
  FROM profiles p JOIN baskets b USING (id)
)
SELECT id, rule FROM checks
UNPIVOT (failed FOR rule IN (empty_basket, null_measure, packets_out_of_range, null_label,
                             bad_country, numports_mismatch))
WHERE failed
"""


def dedupe_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The profile table with repeated deliveries removed, written and returned."""
    d = distinct_profiles(profiles(spark, tables_dir))
    path = run_dir(spark, "dedupe_profiles", out_dir)
    write_table(d, path)
    return spark.read.parquet(path)


DEDUPE_PROFILES_SQL = "SELECT DISTINCT * FROM scanner_profiles"


def scanner_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per scanner address over all its sessions."""
    rows = profiles(spark, tables_dir)
    # Tasks of a bounded number of profiles, since each keeps the addresses and ports of its own in memory.
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_PROFILES))
    b = profile_baskets(rows.repartition(tasks, "id"), "src_ip", "first_seen", "last_seen", "Packets", "mirai")
    return scanner_rollup(b)


SCANNER_ROLLUP_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
ports AS (SELECT p.src_ip, count(DISTINCT e.port)::BIGINT AS ports
          FROM profiles p LEFT JOIN exploded e USING (id) GROUP BY p.src_ip)
SELECT p.src_ip, count(*)::BIGINT AS profiles, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
       sum(Packets)::BIGINT AS packets, any_value(ports.ports) AS ports, max(mirai) AS mirai
FROM profiles p JOIN ports USING (src_ip) GROUP BY p.src_ip
"""


def daily_scanner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of session start: profiles, distinct addresses, labelled, packets."""
    d = distinct_profiles(profiles(spark, tables_dir), "first_seen", "src_ip", "mirai", "Packets")
    return daily_counts(d)


DAILY_SCANNER_COUNTS_SQL = f"""
{_DISTINCT}
SELECT CAST(timezone('UTC', first_seen) AS DATE) AS day, count(*)::BIGINT AS profiles,
       count(DISTINCT src_ip)::BIGINT AS scanners, count(*) FILTER (WHERE mirai)::BIGINT AS mirai_profiles,
       sum(Packets)::BIGINT AS packets
FROM profiles GROUP BY 1
"""


def profile_scanner_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pre-clustering profile as (metric, subject, value) rows.

    Summaries of Packets and numports, the four correlations, the Packets
    histogram and the Mirai count, computed from one written projection of
    the distinct profiles (one shuffle), each family in one aggregation.
    """
    d = materialize(distinct_profiles(
        profiles(spark, tables_dir), "Packets", "Bytes", "lifetime", "numports", "MinUniqueDests", "mirai"
    ))
    summ = describe(d, ["Packets", "numports"])
    parts = [
        summ.select(F.lit(m).alias("metric"), F.col("column").alias("subject"), F.col(m).cast("double").alias("value"))
        for m in ["count", "mean", "stddev", "min", "max"]
    ]
    corr = correlations(d, CORRELATION_PAIRS).select(
        F.lit("corr").alias("metric"), F.concat_ws("~", "x", "y").alias("subject"), F.col("r").alias("value")
    )
    hist = histogram(d, "Packets").select(
        F.lit("hist").alias("metric"), F.concat(F.lit("bin"), F.col("bin").cast("string")).alias("subject"),
        F.col("profiles").cast("double").alias("value"),
    )
    mirai = d.agg(F.count_if(F.col("mirai")).cast("double").alias("value")).select(
        F.lit("mirai").alias("metric"), F.lit("true").alias("subject"), "value"
    )
    out = parts[0]
    for p in parts[1:] + [corr, hist, mirai]:
        out = out.unionByName(p)
    return out


COUNTRY_ONE_HOT_SQL = f"""
{_DISTINCT},
c AS (SELECT id, upper(trim(Country)) AS country FROM profiles),
cats AS (SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::INTEGER AS country_index
         FROM c WHERE country IS NOT NULL GROUP BY country),
n AS (SELECT count(*) AS n FROM cats)
SELECT c.id, c.country, cats.country_index,
       CASE WHEN cats.country_index IS NOT NULL THEN
         list_transform(range(0, (SELECT n - 1 FROM n)), lambda i: CASE WHEN i = cats.country_index THEN 1.0 ELSE 0.0 END)::DOUBLE[]
       END AS one_hot
FROM c LEFT JOIN cats USING (country)
"""


PROFILE_SCANNER_NUMERICS_SQL = f"""
{_DISTINCT},
summ AS (
  SELECT m.metric, s.subject,
    CASE m.metric
      WHEN 'count' THEN CASE s.subject WHEN 'Packets' THEN count(Packets) ELSE count(numports) END
      WHEN 'mean' THEN CASE s.subject WHEN 'Packets' THEN avg(Packets) ELSE avg(numports) END
      WHEN 'stddev' THEN CASE s.subject WHEN 'Packets' THEN
             (CASE WHEN count(Packets) >= 2 THEN stddev_samp(Packets) END)
           ELSE (CASE WHEN count(numports) >= 2 THEN stddev_samp(numports) END) END
      WHEN 'min' THEN CASE s.subject WHEN 'Packets' THEN min(Packets) ELSE min(numports) END
      ELSE CASE s.subject WHEN 'Packets' THEN max(Packets) ELSE max(numports) END
    END::DOUBLE AS value
  FROM profiles,
       (VALUES ('count'), ('mean'), ('stddev'), ('min'), ('max')) m(metric),
       (VALUES ('Packets'), ('numports')) s(subject)
  GROUP BY m.metric, s.subject
),
corr AS (
  SELECT 'corr' AS metric, x || '~' || y AS subject, r AS value FROM ({NUMERIC_CORRELATIONS_SQL.replace(_DISTINCT, "WITH profiles AS (SELECT DISTINCT * FROM scanner_profiles)")})
),
hist AS (
  SELECT 'hist' AS metric, 'bin' || bin AS subject, profiles::DOUBLE AS value FROM ({PACKETS_HISTOGRAM_SQL})
)
SELECT * FROM summ
UNION ALL SELECT * FROM corr
UNION ALL SELECT * FROM hist
UNION ALL SELECT 'mirai', 'true', (count(*) FILTER (WHERE mirai))::DOUBLE FROM profiles
"""


def asn_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin autonomous system: profiles, distinct addresses, Mirai-labelled
    profiles and their share.

    One network (a carrier NAT) holds a large share of all rows; the distinct
    address count is a single distinct aggregate, pre-aggregated on
    (asn, address) before the shuffle.
    """
    d = distinct_profiles(profiles(spark, tables_dir), "asn", "src_ip", "mirai")
    g = d.groupBy("asn").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_distinct("src_ip").alias("scanners"),
        F.count_if(F.col("mirai")).alias("mirai_profiles"),
    )
    return g.withColumn("share", F.col("mirai_profiles") / F.col("profiles"))


ASN_BREAKDOWN_SQL = f"""
{_DISTINCT}
SELECT asn, count(*)::BIGINT AS profiles, count(DISTINCT src_ip)::BIGINT AS scanners,
       count(*) FILTER (WHERE mirai)::BIGINT AS mirai_profiles,
       count(*) FILTER (WHERE mirai) / count(*) AS share
FROM profiles GROUP BY asn
"""
