"""Continuous versions of the batch jobs, on Structured Streaming.

Sources are folders where delivery files land (Parquet files of profile
rows or of export lines).  Every job keeps its progress and state in a
checkpoint folder under its output folder, so stopping and restarting at
any point resumes without loss or duplicates:

* ingestion de-duplicates ids in the streaming state store and appends
  through the file sink, whose commit log makes output exactly-once;
* running summaries are streaming aggregations whose complete result is
  rewritten each trigger, so a replayed trigger rewrites the same rows;
* export parsing appends each trigger's rows under a partition named by
  the trigger id, overwritten on replay, and resolves the latest version of
  every id when read.

State that must cover all history (every id seen, every distinct basket)
grows with the data; on a cluster run these jobs with the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portlens.functions.columns import basket, session_day
from portlens.operators.clustering import Centres, assign_prepared, load_centres, prepare
from portlens.operators.itemsets import mine_itemsets
from portlens.session import output_dir, scratch_tables
from portlens.sources.exports import classify_lines, latest_profiles, quarantined
from portlens.sources.tables import PROFILE_SCHEMA, read_table

EXPORT_LINE_SCHEMA = "export_file string, line_no bigint, line string, received_at timestamp"


def profile_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Profile rows arriving as Parquet files in ``source_dir``."""
    r = spark.readStream.schema(PROFILE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def export_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines arriving as Parquet files in ``source_dir``."""
    r = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _overwrite_each_trigger(path: str, finish=None):
    """foreachBatch writer that replaces ``path`` with the trigger's complete result."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)

    return write


def ingest_profiles(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append distinct profiles (first delivery of each id) to ``out_dir/table``."""
    deduped = stream.dropDuplicates(["id"])
    writer = (
        deduped.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .option("path", os.path.join(out_dir, "table"))
    )
    return _run(writer, available_now)


def stream_ingest_profiles(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every profile delivery available now; return the ingested table."""
    path = output_dir(spark, "stream_ingest_profiles", out_dir)
    ingest_profiles(profile_stream(spark, source_dir, max_files_per_trigger), path)
    return spark.read.parquet(os.path.join(path, "table"))


def running_port_frequency(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep (port, profiles) over distinct profiles in ``out_dir/table``."""
    counts = (
        stream.dropDuplicates(["id"])
        .select(F.explode(basket("ports_scanned_str")).alias("port"))
        .groupBy("port").agg(F.count(F.lit(1)).alias("profiles"))
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(_overwrite_each_trigger(os.path.join(out_dir, "table")))
    )
    return _run(writer, available_now)


def stream_port_frequency(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    path = output_dir(spark, "stream_port_frequency", out_dir)
    running_port_frequency(profile_stream(spark, source_dir, max_files_per_trigger), path)
    return spark.read.parquet(os.path.join(path, "table"))


def running_scanner_rollup(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep one summary row per src_ip over distinct profiles in ``out_dir/table``.

    Per-profile measures are read from one designated row per profile
    (position 0 of its exploded basket, or its only row when the basket is
    empty); the address's ports are kept as a set in the aggregation state,
    bounded by the number of distinct ports.
    """
    e = stream.dropDuplicates(["id"]).select(
        "src_ip", "first_seen", "last_seen", "Packets", "mirai",
        F.posexplode_outer(basket("ports_scanned_str")).alias("pos", "port"),
    )
    head = F.col("pos").isNull() | (F.col("pos") == 0)
    agg = e.groupBy("src_ip").agg(
        F.count_if(head).alias("profiles"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum(F.when(head, F.col("Packets"))).alias("packets"),
        F.collect_set("port").alias("port_set"),
        F.max("mirai").alias("mirai"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("src_ip", "profiles", "first_seen", "last_seen", "packets",
                            F.size("port_set").cast("bigint").alias("ports"), "mirai")

    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(_overwrite_each_trigger(os.path.join(out_dir, "table"), finish))
    )
    return _run(writer, available_now)


def stream_scanner_rollup(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    path = output_dir(spark, "stream_scanner_rollup", out_dir)
    running_scanner_rollup(profile_stream(spark, source_dir, max_files_per_trigger), path)
    return spark.read.parquet(os.path.join(path, "table"))


def running_frequent_pairs(stream: DataFrame, out_dir: str, min_percent: float = 1.0,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the pairs held by at least ``min_percent``% of distinct profiles.

    The state is the running weight of every distinct basket (far smaller
    than the profiles); each trigger mines the weighted baskets with the
    batch miner, so the threshold always follows the current profile count.
    """
    weights = (
        stream.dropDuplicates(["id"])
        .select(basket("ports_scanned_str").alias("ports"))
        .groupBy("ports").agg(F.count(F.lit(1)).alias("weight"))
    )

    table = os.path.join(out_dir, "table")

    def write(batch: DataFrame, _batch_id: int) -> None:
        # The miner's intermediate tables are only needed within the trigger.
        with scratch_tables(batch.sparkSession):
            res = mine_itemsets(batch, min_percent=min_percent, max_size=2, min_size=2, weight_col="weight")
            res.itemsets.select("items", "support").write.mode("overwrite").parquet(table)

    writer = (
        weights.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(write)
    )
    return _run(writer, available_now)


def stream_frequent_pairs(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    path = output_dir(spark, "stream_frequent_pairs", out_dir)
    running_frequent_pairs(profile_stream(spark, source_dir, max_files_per_trigger), path)
    return spark.read.parquet(os.path.join(path, "table"))


def running_cluster_label_ratio(stream: DataFrame, centres: Centres, out_dir: str,
                                available_now: bool = True) -> StreamingQuery:
    """Score arriving distinct profiles with saved centres; keep per-cluster label ratios.

    The state is one row per scoring key (held vocabulary ports, numeric
    features) with its profile and label counts, which is bounded by the
    distinct keys rather than the profiles; each trigger assigns the keys to
    their nearest centre and rolls the counts up per cluster.
    """
    keyed = prepare(
        stream.dropDuplicates(["id"]).select("id", "mirai", "Packets",
                                             basket("ports_scanned_str").alias("ports")),
        centres.features,
    )
    counts = keyed.groupBy("_hp", "_num").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("mirai")).alias("_label")
    )

    def finish(batch: DataFrame) -> DataFrame:
        per_cluster = assign_prepared(batch, centres).groupBy("cluster").agg(
            F.sum("_n").alias("size"), F.sum("_label").alias("label_count")
        )
        return per_cluster.withColumn("label_ratio", F.col("label_count") / F.col("size"))

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(_overwrite_each_trigger(os.path.join(out_dir, "table"), finish))
    )
    return _run(writer, available_now)


def stream_cluster_label_ratio(spark: SparkSession, source_dir: str, tables_dir: str, model: str = "ports_v1",
                               out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    centres = load_centres(read_table(spark, tables_dir, "saved_centres"), model)
    path = output_dir(spark, "stream_cluster_label_ratio", out_dir)
    running_cluster_label_ratio(profile_stream(spark, source_dir, max_files_per_trigger), centres, path)
    return spark.read.parquet(os.path.join(path, "table"))


def watermarked_daily_port_counts(stream: DataFrame, out_dir: str, lateness: str = "1 day",
                                  available_now: bool = True) -> StreamingQuery:
    """Count profiles per (UTC day of session start, port), dropping late rows.

    The event-time watermark trails the latest ``first_seen`` by
    ``lateness``; profiles older than the watermark are dropped, repeated
    ids are dropped within the same horizon, and each day's counts are
    appended once the watermark passes the end of the day, so all state is
    bounded by the lateness.
    """
    w = stream.withWatermark("first_seen", lateness).dropDuplicatesWithinWatermark(["id"])
    counts = (
        w.select(F.window("first_seen", "1 day").alias("w"), F.explode(basket("ports_scanned_str")).alias("port"))
        .groupBy("w", "port").agg(F.count(F.lit(1)).alias("profiles"))
        .select(session_day(F.col("w.start")).alias("day"), "port", "profiles")
    )
    writer = (
        counts.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .option("path", os.path.join(out_dir, "table"))
    )
    return _run(writer, available_now)


def stream_daily_port_counts_watermarked(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                         max_files_per_trigger: int | None = None) -> DataFrame:
    path = output_dir(spark, "stream_daily_port_counts_watermarked", out_dir)
    watermarked_daily_port_counts(profile_stream(spark, source_dir, max_files_per_trigger), path)
    return spark.read.parquet(os.path.join(path, "table"))


def ingest_exports(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving export lines; append parsed rows and quarantined lines.

    Each trigger's header lines are added to ``headers/`` so lines arriving in
    a later trigger than their header are still parsed.  Rows land under
    ``batch=<trigger id>`` with dynamic partition overwrite: a replayed
    trigger replaces its own rows instead of adding copies.
    """
    headers_path = os.path.join(out_dir, "headers")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("export_file", "line_no", "line", "received_at")

        def put(df: DataFrame, name: str) -> None:
            (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
             .parquet(os.path.join(out_dir, name)))

        put(lines.where(F.col("line_no") == 1), "headers")
        try:
            known = (spark.read.schema(EXPORT_LINE_SCHEMA + ", batch int").parquet(headers_path)
                     .where(F.col("batch") <= batch_id).drop("batch"))
        except AnalysisException:  # no header has arrived yet
            known = spark.createDataFrame([], EXPORT_LINE_SCHEMA)
        files = lines.select("export_file").distinct()
        their_headers = known.join(files, "export_file", "left_semi")
        classified = classify_lines(lines.unionByName(their_headers)).cache()
        put(classified.where(F.col("kind") == "valid"), "parsed")
        put(quarantined(classified), "quarantine")
        classified.unpersist()

    writer = (
        stream.writeStream.option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .foreachBatch(write)
    )
    return _run(writer, available_now)


def exports_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed profiles parsed so far: the latest valid version of each id."""
    return latest_profiles(spark.read.parquet(os.path.join(out_dir, "parsed")))


def stream_ingest_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    path = output_dir(spark, "stream_ingest_exports", out_dir)
    ingest_exports(export_stream(spark, source_dir, max_files_per_trigger), path)
    return exports_table(spark, path)
