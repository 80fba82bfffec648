"""Streaming jobs: restarts lose and duplicate nothing; final state equals batch."""

from __future__ import annotations

import os


from portlens.functions.columns import basket
from portlens.operators.clustering import Centres
from portlens.operators.items import item_frequency
from portlens.sources.tables import PROFILE_SCHEMA
from portlens.streaming import jobs
from tests.fixtures import full_profile

# Profiles made up for the tests, in two deliveries; id 2 and id 5 arrive twice.
FIRST = [
    full_profile(1, "23-2323", 0, "10.0.0.1", 5, True),
    full_profile(2, "80-8080", 0, "10.0.0.2", 100, False),
    full_profile(3, "23-2323-5555", 1, "10.0.0.1", None, None),
    full_profile(4, None, 1, "10.0.0.3", 7, False),
]
SECOND = [
    full_profile(2, "80-8080", 0, "10.0.0.2", 100, False),
    full_profile(5, "23-2323", 2, "10.0.0.1", 9, True),
    full_profile(6, "80-443", 2, "10.0.0.4", 3, False),
    full_profile(5, "23-2323", 2, "10.0.0.1", 9, True),
]


def _deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, PROFILE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _feed(spark, root):
    src = os.path.join(root, "landing")
    os.makedirs(src)
    return src


def test_ingest_restart_exactly_once(spark, scratch_dir):
    src = _feed(spark, scratch_dir)
    out = os.path.join(scratch_dir, "out")
    _deliver(spark, src, "d1", FIRST)
    jobs.ingest_profiles(jobs.profile_stream(spark, src + "/*"), out)
    assert spark.read.parquet(os.path.join(out, "table")).count() == 4
    _deliver(spark, src, "d2", SECOND)
    jobs.ingest_profiles(jobs.profile_stream(spark, src + "/*"), out)  # restart from the checkpoint
    jobs.ingest_profiles(jobs.profile_stream(spark, src + "/*"), out)  # and again, with nothing new
    table = spark.read.parquet(os.path.join(out, "table"))
    assert sorted(r.id for r in table.collect()) == [1, 2, 3, 4, 5, 6]


def test_running_summaries_equal_batch(spark, scratch_dir):
    src = _feed(spark, scratch_dir)
    _deliver(spark, src, "d1", FIRST)
    outs = {k: os.path.join(scratch_dir, k) for k in ["ports", "rollup", "pairs", "clusters"]}
    centres = Centres(["Port23", "Port80"], [0, 1], [[1.0, 0.0], [0.0, 1.0]])

    def stream():
        return jobs.profile_stream(spark, src + "/*")

    def run_all():
        jobs.running_port_frequency(stream(), outs["ports"])
        jobs.running_scanner_rollup(stream(), outs["rollup"])
        jobs.running_frequent_pairs(stream(), outs["pairs"], min_percent=40)
        jobs.running_cluster_label_ratio(stream(), centres, outs["clusters"])

    run_all()
    _deliver(spark, src, "d2", SECOND)
    run_all()

    batch = spark.createDataFrame(FIRST + SECOND, PROFILE_SCHEMA).dropDuplicates(["id"])
    b = batch.withColumn("ports", basket("ports_scanned_str"))
    ports = {r.port: r.profiles for r in spark.read.parquet(os.path.join(outs["ports"], "table")).collect()}
    assert ports == {r.port: r.profiles for r in item_frequency(b).collect()}

    rollup = {r.src_ip: r for r in spark.read.parquet(os.path.join(outs["rollup"], "table")).collect()}
    hot = rollup["10.0.0.1"]
    assert (hot.profiles, hot.ports, hot.packets, hot.mirai) == (3, 3, 14, True)
    assert rollup["10.0.0.3"].ports == 0 and rollup["10.0.0.3"].mirai is False

    pairs = {tuple(r["items"]): r.support for r in spark.read.parquet(os.path.join(outs["pairs"], "table")).collect()}
    assert pairs == {("23", "2323"): 3}  # 6 profiles, threshold ceil(2.4) = 3

    clusters = {r.cluster: (r.size, r.label_count) for r in
                spark.read.parquet(os.path.join(outs["clusters"], "table")).collect()}
    assert sum(s for s, _ in clusters.values()) == 6
    assert clusters[0] == (4, 2)


def test_watermark_drops_late_profiles(spark, scratch_dir):
    src = _feed(spark, scratch_dir)
    out = os.path.join(scratch_dir, "daily")
    _deliver(spark, src, "d1", [full_profile(1, "80", 0), full_profile(2, "80", 5)])
    jobs.watermarked_daily_port_counts(jobs.profile_stream(spark, src + "/*"), out)
    # Day 1 arrives after the stream has reached day 5: more than a day late.
    _deliver(spark, src, "d2", [full_profile(3, "80", 1), full_profile(4, "80", 9), full_profile(5, "80", 9)])
    jobs.watermarked_daily_port_counts(jobs.profile_stream(spark, src + "/*"), out)
    got = {(str(r.day), r.port): r.profiles for r in spark.read.parquet(os.path.join(out, "table")).collect()}
    assert ("2025-03-04", "80") not in got
    assert got[("2025-03-03", "80")] == 1 and got[("2025-03-08", "80")] == 1


def test_export_stream_restart(spark, scratch_dir):
    from tests.test_exports import LINES, SCHEMA

    src = _feed(spark, scratch_dir)
    out = os.path.join(scratch_dir, "exports")
    spark.createDataFrame(LINES[:4], SCHEMA).coalesce(1).write.parquet(os.path.join(src, "d1"))
    jobs.ingest_exports(jobs.export_stream(spark, src + "/*"), out)
    spark.createDataFrame(LINES[4:], SCHEMA).coalesce(1).write.parquet(os.path.join(src, "d2"))
    jobs.ingest_exports(jobs.export_stream(spark, src + "/*"), out)
    jobs.ingest_exports(jobs.export_stream(spark, src + "/*"), out)
    ids = sorted(r.id for r in jobs.exports_table(spark, out).collect())
    assert ids == [1, 4]
    q = spark.read.parquet(os.path.join(out, "quarantine")).select("export_file", "line_no").distinct()
    assert q.count() == 5


def test_scratch_tables_are_removed(spark):
    import glob

    from portlens.session import checkpoint_root, materialize, scratch_tables

    with scratch_tables(spark) as made:
        t = materialize(spark.range(10))
        assert t.count() == 10
    assert len(made) == 1
    local = made[0].replace("file:", "")
    assert not glob.glob(local)
    kept = materialize(spark.range(3))
    assert kept.count() == 3 and checkpoint_root(spark)
