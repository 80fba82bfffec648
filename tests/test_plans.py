"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from portlens.plans import daily, mining, profiling, saved_model
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_the_scan_and_columns_are_pruned(spark):
    plan = plan_text(profiling.heavy_senders(spark, data_dir("sf0.01")))
    assert "GreaterThan(Packets,100000)" in plan
    assert "ReadSchema: struct<id:bigint,Packets:bigint>" in plan


def test_numeric_summary_reads_only_numeric_columns(spark):
    plan = plan_text(profiling.describe_numerics(spark, data_dir("sf0.01")))
    assert "ports_scanned_str" not in plan and "src_ip" not in plan


@pytest.mark.parametrize("job", [
    mining.port_frequency, mining.frequent_port_pairs, mining.top_port_pair_counts,
    profiling.scanner_rollup_job, daily.daily_frequent_pairs, daily.approx_top_ports,
    saved_model.cluster_label_ratio, saved_model.silhouette_saved_centres,
])
def test_no_python_evaluation(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_addresses_are_summarised_in_tasks_of_a_bounded_number_of_profiles(spark, monkeypatch):
    tables = data_dir("sf0.001")
    monkeypatch.setattr(profiling, "TASK_PROFILES", 20)
    tasks = -(-spark.read.parquet(f"{tables}/scanner_profiles.parquet").count() // 20)
    assert f", {tasks}), REPARTITION_BY_NUM" in plan_text(profiling.scanner_rollup_job(spark, tables))
