"""The Mirai prediction, the choice of k and port bursts."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from portlens.plans import bursts, prediction
from tests.conftest import data_dir
from tests.fixtures import full_profile


def test_prediction_beats_the_telnet_rule_without_recent_labels(spark, scratch_dir):
    table = spark.read.parquet(data_dir("sf0.01") + "/scanner_profiles.parquet")
    found = prediction.predict_mirai(spark, data_dir("sf0.01")).collect()
    profiles = {r.id: r for r in table.collect()}
    last = max(r.first_seen for r in profiles.values()).date()
    assert {r.id for r in found} == {i for i, r in profiles.items() if (last - r.first_seen.date()).days < 7}
    telnet = {i: bool({p.strip() for p in (r.ports_scanned_str or "").split("-")} & {"23", "2323"}) for i, r in profiles.items()}
    scored = {r.id for r in found}
    labels = {side: [r.mirai for i, r in profiles.items() if i not in scored and r.mirai is not None and telnet[i] == side] for side in (True, False)}
    rule = {side: sum(seen) / len(seen) for side, seen in labels.items()}
    known = [r for r in found if r.mirai is not None]
    error = sum((r.probability - r.mirai) ** 2 for r in known)
    assert len(known) > 1000 and error <= 1.05 * sum((rule[telnet[r.id]] - r.mirai) ** 2 for r in known)

    # The same table with all labels of the scored week turned round.
    turned = table.withColumn("mirai", F.when(F.datediff(F.lit(last), F.to_date("first_seen")) < 7, ~F.col("mirai")).otherwise(F.col("mirai")))
    turned.write.parquet(f"{scratch_dir}/scanner_profiles.parquet")
    again = {r.id: r.probability for r in prediction.predict_mirai(spark, scratch_dir).collect()}
    assert all(abs(again[r.id] - r.probability) < 1e-6 for r in found)


def test_prediction_with_one_label_or_none(spark, scratch_dir):
    schema = spark.read.parquet(data_dir("sf0.001") + "/scanner_profiles.parquet").schema
    for name, label in (("none", None), ("one", True)):
        rows = [full_profile(1, "23", day=0, mirai=label), full_profile(2, "80", day=9, mirai=False), full_profile(3, None, day=3, mirai=None)]
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}/scanner_profiles.parquet")
        found = {r.id: r.probability for r in prediction.predict_mirai(spark, f"{scratch_dir}/{name}").collect()}
        assert found == {2: None if label is None else 1.0, 3: None if label is None else 1.0}


def plain_bursts(rows: list[tuple[int, set]]) -> dict[str, list[tuple[int, int]]]:
    """For each port the best separate runs of days, by trying every run at every end."""
    per_day = Counter(day for day, _ in rows)
    days = range(min(per_day), max(per_day) + 1)
    out = {}
    for port in {p for _, ports in rows for p in ports}:
        held = Counter(day for day, ports in rows if port in ports)
        share = sum(held.values()) / len(rows)
        gain = {d: held[d] * math.log(2) - per_day[d] * math.log1p(share) for d in days}
        best = {days[0] - 1: (0.0, 0, [])}
        for end in days:
            options = [best[end - 1]]
            for start in range(days[0], end + 1):
                score, fewer, runs = best[start - 1]
                score += sum(gain[d] for d in range(start, end + 1)) - math.log(len(days))
                options.append((score, fewer - (end - start + 1), [*runs, (start, end)]))
            best[end] = max(options, key=lambda o: (round(o[0], 9), o[1]))
        out[port] = best[days[-1]][2]
    return {p: runs for p, runs in out.items() if runs}


def test_bursts_are_the_best_runs_of_days(spark, scratch_dir):
    rng = random.Random(8)
    rows = []
    for day in [d for d in range(40) if d not in (7, 8, 21)]:
        for _ in range(rng.randint(3, 9)):
            ports = {p for p in "abcde" if rng.random() < 0.15} | ({"x"} if day in range(5, 12) else set()) | ({"y"} if day in (1, 2, 30, 31, 32) and rng.random() < 0.8 else set())
            rows.append((day, ports))
    begin = dt.datetime(2024, 3, 4, 23, 30, tzinfo=dt.timezone.utc)
    table = [(i, "10.0.0.1", begin + dt.timedelta(days=d), "-".join(sorted(p)) + "-", None) for i, (d, p) in enumerate(rows)]
    spark.createDataFrame(table + table[:20], "id long, src_ip string, first_seen timestamp, ports_scanned_str string, mirai boolean").write.parquet(f"{scratch_dir}/profile_history.parquet")
    found = bursts.port_bursts(spark, scratch_dir).collect()
    runs: dict[str, list] = {}
    for r in sorted(found, key=lambda r: (r.port, r.first_day)):
        runs.setdefault(r.port, []).append(((r.first_day - begin.date()).days, (r.last_day - begin.date()).days))
        assert r.score > 0
    assert runs == plain_bursts(rows) and len(runs["y"]) == 2 and runs["x"] == [(5, 11)]
    burst = next(r for r in found if r.port == "x")
    days = [r for r in rows if 5 <= r[0] <= 11]
    assert burst.profiles == len(days) and math.isclose(burst.expected, len(days) * len(days) / len(rows))


def test_no_history_has_no_bursts(spark, scratch_dir):
    spark.createDataFrame([], "id long, src_ip string, first_seen timestamp, ports_scanned_str string, mirai boolean").write.parquet(f"{scratch_dir}/profile_history.parquet")
    assert bursts.port_bursts(spark, scratch_dir).count() == 0
