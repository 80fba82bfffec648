"""Jobs that write results can be rerun without duplicating rows."""

from __future__ import annotations

import glob
import os
import threading

from portlens.plans import ingest, mining, saved_model
from portlens.sources.tables import read_profiles
from tests.conftest import data_dir


def test_rerunning_a_day_replaces_only_that_day(spark, scratch_dir):
    tables = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "scores")
    full = saved_model.score_profiles_by_day(spark, tables, out_dir=out)
    per_day = {r.day: r["count"] for r in full.groupBy("day").count().collect()}
    day = sorted(per_day)[3]
    again = saved_model.score_profiles_by_day(spark, tables, day=str(day), out_dir=out)
    assert {r.day: r["count"] for r in again.groupBy("day").count().collect()} == {day: per_day[day]}
    stored = spark.read.parquet(out)
    assert {r.day: r["count"] for r in stored.groupBy("day").count().collect()} == per_day
    assert stored.select("id").distinct().count() == stored.count()


def test_rerunning_export_ingest_adds_nothing(spark, scratch_dir):
    tables = data_dir("sf0.001")
    first = ingest.ingest_profile_exports(spark, tables, out_dir=scratch_dir).count()
    second = ingest.ingest_profile_exports(spark, tables, out_dir=scratch_dir).count()
    assert first == second > 0
    q = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert set(q.columns) >= {"export_file", "line_no", "line", "reason"}


def test_mined_sets_written_per_size(spark, scratch_dir):
    tables = data_dir("sf0.01")
    back = mining.mine_port_sets(spark, tables, min_count=300, out_dir=scratch_dir)
    pairs = spark.read.parquet(os.path.join(scratch_dir, "pairs"))
    triples = spark.read.parquet(os.path.join(scratch_dir, "triples"))
    assert pairs.where("size != 2").count() == 0 and triples.where("size != 3").count() == 0
    assert back.count() == pairs.count() + triples.count() > 0
    empty = mining.mine_port_sets(spark, tables, min_count=10**9, out_dir=os.path.join(scratch_dir, "none"))
    assert empty.count() == 0 and empty.columns == ["items", "size", "support"]


def test_csv_columns_follow_each_file_and_times_are_utc(spark, scratch_dir):
    for name, text in {
        "a": "id,src_ip,Packets,first_seen\n1,10.0.0.1,5,2025-03-03 01:00:00.000\n",
        "b": "Packets,id,first_seen,src_ip\n7,2,2025-03-03 02:00:00.000,10.0.0.2\n",
    }.items():
        with open(f"{scratch_dir}/{name}.csv", "w") as file:
            file.write(text)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = read_profiles(spark, scratch_dir, "csv").selectExpr("id", "src_ip", "Packets", "unix_timestamp(first_seen) % 86400 AS s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, rows)) == [(1, "10.0.0.1", 5, 3600), (2, "10.0.0.2", 7, 7200)]


def test_results_of_two_runs_stay_readable(spark):
    first = saved_model.score_profiles_by_day(spark, data_dir("sf0.001"))
    n = first.count()
    day = saved_model.score_profiles_by_day(spark, data_dir("sf0.001"), day="2025-03-10")
    assert 0 < day.count() < n and first.count() == n
    assert saved_model.score_profiles_by_day(spark, data_dir("sf0.001"), day="1999-01-01").count() == 0
