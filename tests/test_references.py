"""Every job with a DuckDB reference query returns the same rows.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

# (module in portlens.plans, job function, reference SQL constant)
CASES = [
    ("mining", "preview_profiles", "PREVIEW_PROFILES_SQL"),
    ("mining", "port_baskets", "PORT_BASKETS_SQL"),
    ("mining", "profile_ports", "PROFILE_PORTS_SQL"),
    ("mining", "port_frequency", "PORT_FREQUENCY_SQL"),
    ("mining", "distinct_port_count", "DISTINCT_PORT_COUNT_SQL"),
    ("mining", "ranked_ports", "RANKED_PORTS_SQL"),
    ("mining", "top_ports", "TOP_PORTS_SQL"),
    ("mining", "frequent_ports", "FREQUENT_PORTS_SQL"),
    ("mining", "frequent_port_pairs", "FREQUENT_PORT_PAIRS_SQL"),
    ("mining", "frequent_port_triples", "FREQUENT_PORT_TRIPLES_SQL"),
    ("mining", "mine_port_sets", "MINE_PORT_SETS_SQL"),
    ("mining", "mirai_port_sets", "MIRAI_PORT_SETS_SQL"),
    ("mining", "port_association_rules", "PORT_ASSOCIATION_RULES_SQL"),
    ("mining", "scanners_with_ports", "SCANNERS_WITH_PORTS_SQL"),
    ("mining", "port_label_ratio", "PORT_LABEL_RATIO_SQL"),
    ("mining", "top_ports_with_services", "TOP_PORTS_WITH_SERVICES_SQL"),
    ("mining", "top_port_pair_counts", "TOP_PORT_PAIR_COUNTS_SQL"),
    ("mining", "service_category_label_ratio", "SERVICE_CATEGORY_LABEL_RATIO_SQL"),
    ("features", "baskets_in_vocabulary", "BASKETS_IN_VOCABULARY_SQL"),
    ("features", "port_indicators", "PORT_INDICATORS_SQL"),
    ("features", "feature_vectors", "FEATURE_VECTORS_SQL"),
    ("profiling", "label_counts", "LABEL_COUNTS_SQL"),
    ("profiling", "describe_numerics", "DESCRIBE_NUMERICS_SQL"),
    ("profiling", "numeric_correlations", "NUMERIC_CORRELATIONS_SQL"),
    ("profiling", "packets_histogram", "PACKETS_HISTOGRAM_SQL"),
    ("profiling", "packets_buckets", "PACKETS_BUCKETS_SQL"),
    ("profiling", "packets_bucket_counts", "PACKETS_BUCKET_COUNTS_SQL"),
    ("profiling", "bucket_label_ratio", "BUCKET_LABEL_RATIO_SQL"),
    ("profiling", "heavy_senders", "HEAVY_SENDERS_SQL"),
    ("profiling", "country_one_hot", "COUNTRY_ONE_HOT_SQL"),
    ("profiling", "country_breakdown", "COUNTRY_BREAKDOWN_SQL"),
    ("profiling", "validate_profiles", "VALIDATE_PROFILES_SQL"),
    ("profiling", "dedupe_profiles", "DEDUPE_PROFILES_SQL"),
    ("profiling", "scanner_rollup_job", "SCANNER_ROLLUP_SQL"),
    ("profiling", "daily_scanner_counts", "DAILY_SCANNER_COUNTS_SQL"),
    ("profiling", "profile_scanner_numerics", "PROFILE_SCANNER_NUMERICS_SQL"),
    ("daily", "daily_port_frequency", "DAILY_PORT_FREQUENCY_SQL"),
    ("daily", "daily_frequent_pairs", "DAILY_FREQUENT_PAIRS_SQL"),
    ("daily", "port_pair_lift_by_day", "PORT_PAIR_LIFT_BY_DAY_SQL"),
    ("daily", "new_ports_by_day", "NEW_PORTS_BY_DAY_SQL"),
    ("profiling", "asn_breakdown", "ASN_BREAKDOWN_SQL"),
    ("saved_model", "assign_saved_centres", "ASSIGN_SAVED_CENTRES_SQL"),
    ("saved_model", "cluster_sizes", "CLUSTER_SIZES_SQL"),
    ("saved_model", "cluster_centroids", "CLUSTER_CENTROIDS_SQL"),
    ("saved_model", "silhouette_saved_centres", "SILHOUETTE_SAVED_CENTRES_SQL"),
    ("saved_model", "cluster_label_ratio", "CLUSTER_LABEL_RATIO_SQL"),
    ("saved_model", "flagged_clusters", "FLAGGED_CLUSTERS_SQL"),
    ("saved_model", "cluster_country_breakdown", "CLUSTER_COUNTRY_BREAKDOWN_SQL"),
    ("saved_model", "notable_cluster_ports", "NOTABLE_CLUSTER_PORTS_SQL"),
    ("saved_model", "cluster_members", "CLUSTER_MEMBERS_SQL"),
    ("saved_model", "score_profiles_by_day", "SCORE_PROFILES_BY_DAY_SQL"),
    ("saved_model", "cluster_drift", "CLUSTER_DRIFT_SQL"),
    ("ingest", "ingest_profile_exports", "INGEST_PROFILE_EXPORTS_SQL"),
    ("ingest", "export_file_quality", "EXPORT_FILE_QUALITY_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, scratch_dir, scale, module, job, sql):
    import os

    m = importlib.import_module(f"portlens.plans.{module}")
    tables = data_dir(scale)
    fn = getattr(m, job)
    kwargs = {"out_dir": os.path.join(scratch_dir, job)} if "out_dir" in fn.__code__.co_varnames else {}
    rows = fn(spark, tables, **kwargs).collect()
    ref = duck(tables).execute(getattr(m, sql)).fetchall()
    assert_same_rows(rows, ref)


@pytest.mark.parametrize("module,job,sql", [
    ("profiling", "daily_scanner_counts", "DAILY_SCANNER_COUNTS_SQL"),
    ("saved_model", "score_profiles_by_day", "SCORE_PROFILES_BY_DAY_SQL"),
    ("ingest", "ingest_profile_exports", "INGEST_PROFILE_EXPORTS_SQL"),
])
def test_days_and_times_ignore_the_session_time_zone(spark, scratch_dir, module, job, sql):
    import os

    m = importlib.import_module(f"portlens.plans.{module}")
    tables = data_dir("sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        fn = getattr(m, job)
        kwargs = {"out_dir": os.path.join(scratch_dir, job)} if "out_dir" in fn.__code__.co_varnames else {}
        rows = fn(spark, tables, **kwargs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(rows, duck(tables).execute(getattr(m, sql)).fetchall())


def test_port_sets_match_at_a_threshold_that_small_tables_reach(spark, scratch_dir):
    from portlens.plans import mining

    tables = data_dir("sf0.01")
    rows = mining.mine_port_sets(spark, tables, min_count=300, out_dir=scratch_dir).collect()
    assert {r["size"] for r in rows} == {2, 3}
    assert_same_rows(rows, duck(tables).execute(mining._sets_sql("300")).fetchall())
