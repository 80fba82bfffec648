"""Per-profile checks and per-scanner / per-day roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.functions.columns import normalized_country, session_day

# Rule names of profile validation, in the order they are checked.
VALIDATION_RULES = [
    "empty_basket",
    "null_measure",
    "packets_out_of_range",
    "null_label",
    "bad_country",
    "numports_mismatch",
]


def failed_rules(ports: str = "ports") -> F.Column:
    """Array of the names of the rules a profile row fails (empty if none).

    empty_basket: no port; null_measure: lifetime or Packets null;
    packets_out_of_range: Packets below -1 or above 1e8 (outside the packet
    buckets); null_label: mirai null; bad_country: null, or not two letters
    A-Z once trimmed and upper-cased; numports_mismatch: numports given and
    unequal to the number of distinct ports in the basket.
    """
    p = F.col("Packets")
    checks = [
        F.size(ports) == 0,
        F.col("lifetime").isNull() | p.isNull(),
        (p < -1) | (p > 100_000_000),
        F.col("mirai").isNull(),
        F.col("Country").isNull() | ~normalized_country("Country").rlike("^[A-Z]{2}$"),
        F.col("numports").isNotNull() & (F.col("numports") != F.size(ports)),
    ]
    return F.array_compact(
        F.array(*[F.when(c, F.lit(name)) for name, c in zip(VALIDATION_RULES, checks)])
    )


def scanner_rollup(profiles: DataFrame, ports: str = "ports") -> DataFrame:
    """One row per src_ip over distinct profiles (with a ``ports`` basket).

    profiles, first/last seen, packet sum, distinct ports over all its
    baskets and an any-true label.  One address may hold a large share of
    all rows: the plan explodes each basket (designating one row per profile
    for the per-profile measures) and uses a single distinct aggregate, which
    Spark pre-aggregates on (src_ip, port) before shuffling, so a hot address
    is never gathered as raw rows in one task.
    """
    e = profiles.select(
        "src_ip", "first_seen", "last_seen", "Packets", "mirai",
        F.posexplode_outer(ports).alias("pos", "port"),
    )
    head = F.col("pos").isNull() | (F.col("pos") == 0)
    return e.groupBy("src_ip").agg(
        F.count_if(head).alias("profiles"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum(F.when(head, F.col("Packets"))).alias("packets"),
        F.count_distinct("port").alias("ports"),
        F.max("mirai").alias("mirai"),
    )


def daily_counts(profiles: DataFrame) -> DataFrame:
    """Per UTC day of session start: profiles, distinct addresses, labelled, packets."""
    return (
        profiles.withColumn("day", session_day("first_seen"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            F.count_distinct("src_ip").alias("scanners"),
            F.count_if(F.col("mirai")).alias("mirai_profiles"),
            F.sum("Packets").alias("packets"),
        )
    )
