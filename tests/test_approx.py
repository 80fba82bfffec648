"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portlens.plans import daily, mining
from portlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.fixtures import full_profile


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_distinct_ports_within_5_percent(spark, tables):
    exact = mining.distinct_port_count(spark, tables).first()[0]
    est = daily.approx_distinct_ports(spark, tables).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_daily_scanners_within_5_percent(spark, tables):
    from portlens.functions.columns import session_day

    raw = read_table(spark, tables, "scanner_profiles")
    exact = {r.day: r.n for r in raw.groupBy(session_day("first_seen").alias("day"))
             .agg(F.count_distinct("src_ip").alias("n")).collect()}
    est = {r.day: r.estimate for r in daily.approx_daily_scanners(spark, tables).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_bracket_p(spark, tables):
    from portlens.sources.tables import distinct_profiles

    values = sorted(r[0] for r in distinct_profiles(read_table(spark, tables, "scanner_profiles"), "Packets")
                    .where("Packets is not null").select("Packets").collect())
    n = len(values)
    present = set(values)
    for r in daily.approx_packets_quantiles(spark, tables).collect():
        assert r.value in present
        le = sum(1 for v in values if v <= r.value) / n
        lt = sum(1 for v in values if v < r.value) / n
        assert lt - 0.01 <= r.p <= le + 0.01


def test_top_ports_bounds(spark, tables):
    exact = {r.port: r.profiles for r in mining.port_frequency(spark, tables).collect()}
    n = mining.port_baskets(spark, tables).count()
    c50 = sorted(exact.values(), reverse=True)[49]
    est = {r.port: r.estimate for r in daily.approx_top_ports(spark, tables).collect()}
    assert len(est) <= 50
    for port, e in est.items():
        assert abs(e - exact[port]) <= 0.005 * n
        assert exact[port] >= c50 - 0.01 * n
    for port, c in exact.items():
        if c > c50 + 0.01 * n:
            assert port in est


def test_repeated_deliveries_dont_displace_a_port(spark, tables, scratch_dir):
    schema = read_table(spark, tables, "scanner_profiles").schema
    rows = [full_profile(i, "80") for i in range(100)] + [full_profile(i, "23") for i in range(100, 110)] * 50
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/scanner_profiles.parquet")
    top = daily.approx_top_ports(spark, scratch_dir, k=1).collect()
    assert [(r.port, round(r.estimate)) for r in top] == [("80", 100)]
