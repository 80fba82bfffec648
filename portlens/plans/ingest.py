"""Ingest jobs for raw CSV exports from a second telescope."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from portlens.functions.columns import session_day
from portlens.session import materialize, run_dir, scratch_tables
from portlens.sources.exports import classify_lines, file_quality, latest_profiles, quarantined
from portlens.sources.sinks import write_table
from portlens.sources.tables import read_profiles, read_table, table_path


def ingest_profile_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse export lines into typed profiles; quarantine lines that do not parse.

    Writes ``profiles/`` (one row per id) and ``quarantine/`` (file, line
    number, text, reason), replacing earlier output, so rerunning on the
    same files adds no rows.  Returns the typed profiles as written.
    """
    lines = read_table(spark, tables_dir, "profile_exports")
    path = run_dir(spark, "ingest_profile_exports", out_dir)
    with scratch_tables(spark):
        classified = materialize(classify_lines(lines))
        write_table(latest_profiles(classified), os.path.join(path, "profiles"))
        write_table(quarantined(classified), os.path.join(path, "quarantine"))
    return spark.read.parquet(os.path.join(path, "profiles"))


def load_profile_csv(spark: SparkSession, csv_path: str, tables_dir: str) -> DataFrame:
    """Load the profiler's headed CSV files into the ``scanner_profiles`` table of ``tables_dir``.

    The table is typed, has one row per id and is partitioned by ``day``, the
    UTC date of ``first_seen``.  Profiles that it already has are left out, so
    loading the same files again adds no rows, and new files add theirs.  All
    jobs accept ``tables_dir`` afterwards.
    """
    path = table_path(tables_dir, "scanner_profiles")
    rows = read_profiles(spark, csv_path, "csv").dropDuplicates(["id"])
    try:
        rows = rows.join(spark.read.parquet(path).select("id"), "id", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    # Days of any size make files of similar size.
    rows = rows.withColumn("day", session_day("first_seen")).hint("rebalance", "day")
    rows.write.mode("append").option("compression", "zstd").partitionBy("day").parquet(path)
    return spark.read.parquet(path)


def export_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, header repeats, blank, valid and invalid lines."""
    lines = read_table(spark, tables_dir, "profile_exports")
    return file_quality(classify_lines(lines))


def _field_sql(name: str) -> str:
    pos = f"list_position(names, '{name}')"
    return (f"CASE WHEN {pos} > 0 THEN nullif(regexp_replace(fields[{pos}], '^\"(.*)\"$', '\\1'), '') END")


def _validation_sql() -> tuple[str, str]:
    """(typed column list, first-failure reason expression) for DuckDB."""
    from portlens.sources.exports import DECIMAL_PATTERN, EXPORT_COLUMNS, INT_PATTERN, TIME_PATTERN

    typed, reasons = [], []
    for name, kind in EXPORT_COLUMNS:
        f = f"f_{name}"
        if kind == "int":
            good = f"(regexp_matches({f}, '{INT_PATTERN}') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
            value = f"TRY_CAST({f} AS BIGINT)"
        elif kind == "decimal":
            good = f"regexp_matches({f}, '{DECIMAL_PATTERN}')"
            value = f"TRY_CAST({f} AS DOUBLE)"
        elif kind == "time":
            good = f"(regexp_matches({f}, '{TIME_PATTERN}') AND try_strptime({f}, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL)"
            value = f"try_strptime({f}, '%Y-%m-%d %H:%M:%S.%g')"
        elif kind == "label":
            good = f"{f} IN ('True', 'False', '1', '0')"
            value = f"CASE WHEN {f} IN ('True', '1') THEN true WHEN {f} IN ('False', '0') THEN false END"
        else:
            typed.append(f"{f} AS {name}")
            continue
        typed.append(f"CASE WHEN {good} THEN {value} END AS {name}")
        reasons.append(f"WHEN {f} IS NOT NULL AND NOT coalesce({good}, false) THEN 'bad_{name}'")
    return ", ".join(typed), "CASE " + " ".join(reasons) + " END"


def _classified_sql() -> str:
    from portlens.sources.exports import EXPORT_COLUMNS

    typed, reason = _validation_sql()
    fields = ", ".join(f"{_field_sql(n)} AS f_{n}" for n, _ in EXPORT_COLUMNS)
    return f"""
l AS (SELECT DISTINCT ON (export_file, line_no) * FROM profile_exports),
h AS (SELECT export_file, line AS header FROM l WHERE line_no = 1),
j AS (
  SELECT l.*, h.header,
         list_transform(string_split(h.header, ','), lambda x: trim(replace(x, '"', ''))) AS names,
         string_split(l.line, ',') AS fields
  FROM l LEFT JOIN h USING (export_file)
),
f AS (SELECT *, {fields} FROM j),
r AS (
  SELECT *, CASE WHEN header IS NULL THEN 'no_header'
                 WHEN len(fields) <> len(names) THEN 'field_count'
                 ELSE {reason} END AS reason0,
         {typed}
  FROM f
),
c AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header'
                 WHEN line = header THEN 'header_repeat'
                 WHEN trim(line) = '' THEN 'blank'
                 WHEN reason0 IS NULL THEN 'valid' ELSE 'invalid' END AS kind
  FROM r
)
"""


EXPORT_FILE_QUALITY_SQL = f"""
WITH {_classified_sql()}
SELECT export_file, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE kind = 'header_repeat')::BIGINT AS header_repeats,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE kind = 'valid')::BIGINT AS valid,
       count(*) FILTER (WHERE kind = 'invalid')::BIGINT AS invalid
FROM c GROUP BY export_file
"""

INGEST_PROFILE_EXPORTS_SQL = f"""
WITH {_classified_sql()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, line_no DESC) AS rn
  FROM c WHERE kind = 'valid'
)
SELECT id, src_ip, first_seen, last_seen, lifetime, ports_scanned_str, numports, Packets, Bytes,
       MinUniqueDests, mirai, Country, export_file
FROM ranked WHERE rn = 1
"""
