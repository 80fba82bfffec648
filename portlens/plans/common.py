"""Shared inputs of the jobs and the matching DuckDB reference fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portlens.operators.items import item_frequency, top_items, vocabulary
from portlens.sources.tables import profile_baskets, read_table

# DuckDB SQL fragment: distinct profiles and their clean, text-sorted port sets.
PROFILE_BASKETS_CTE = """
profiles AS (SELECT DISTINCT * FROM scanner_profiles),
baskets AS (
  SELECT id, list_sort(list_distinct(list_filter(
           list_transform(string_split(coalesce(ports_scanned_str, ''), '-'), lambda t: trim(t)),
           lambda t: t <> ''))) AS ports
  FROM profiles
),
exploded AS (SELECT id, unnest(ports) AS port FROM baskets),
port_counts AS (SELECT port, count(*)::BIGINT AS profiles FROM exploded GROUP BY port),
ranked AS (
  SELECT port, profiles, row_number() OVER (ORDER BY profiles DESC, port ASC)::INTEGER AS rank
  FROM port_counts
),
vocab AS (SELECT port, profiles, rank FROM ranked WHERE rank <= 50)
"""

# DuckDB SQL fragment: the ordinal packet bucket of a profile.
PACKETS_BUCKET_SQL = """
CASE WHEN Packets IS NULL OR Packets < -1 THEN NULL
     WHEN Packets < 5 THEN 0 WHEN Packets < 10 THEN 1 WHEN Packets < 50 THEN 2
     WHEN Packets < 100 THEN 3 WHEN Packets < 1000 THEN 4 WHEN Packets < 10000 THEN 5
     WHEN Packets < 100000 THEN 6 WHEN Packets < 1000000 THEN 7 WHEN Packets < 10000000 THEN 8
     ELSE 9 END
"""


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scanner profiles, repeated deliveries included."""
    return read_table(spark, tables_dir, "scanner_profiles")


def baskets(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Distinct profiles: id, ``extra`` columns and the clean port set ``ports``."""
    return profile_baskets(profiles(spark, tables_dir), *extra)


def port_vocabulary(b: DataFrame, k: int = 50) -> tuple[DataFrame, list[str]]:
    """The top-k ports table (port, profiles, rank) and its ordered list."""
    top = top_items(item_frequency(b), k)
    top = top.cache()
    return top, vocabulary(top)
