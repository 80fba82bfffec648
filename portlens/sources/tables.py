"""Reading scanner profiles and the fixed lookup tables.

Profiles arrive as Parquet tables (or headed CSV files).  A profile can be
delivered more than once; a repeated ``id`` repeats the whole row, so
``distinct_profiles`` keeps one row per id with a single shuffle on ``id``.
"""

from __future__ import annotations

import os
from functools import reduce
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlens.functions.columns import basket

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("lifetime", T.DoubleType()),
        T.StructField("ports_scanned_str", T.StringType()),
        T.StructField("numports", T.LongType()),
        T.StructField("Packets", T.LongType()),
        T.StructField("Bytes", T.LongType()),
        T.StructField("MinUniqueDests", T.LongType()),
        T.StructField("mirai", T.BooleanType()),
        T.StructField("Country", T.StringType()),
        T.StructField("asn", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Text forms of the label accepted in CSV input.
LABEL_TRUE = ["True", "true", "TRUE", "1"]
LABEL_FALSE = ["False", "false", "FALSE", "0"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw scanner profiles (repeated deliveries included).

    For CSV, columns are matched by the header of each file, so the files of a
    folder may order them differently.  Times are read as UTC, the port list is always read
    as text (type inference would turn ``"80"`` into an integer or
    ``"2323-11-22"`` into a date) and the label is parsed to a boolean from
    True/False or 1/0.  Columns missing from the file and empty texts come back
    null.  Text may hold commas, quotes (doubled, in a quoted field), backslashes
    and blanks at either end.  Only the first line of each file is read to learn
    its columns; files with equal headers are then read together.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported profile format: {fmt}")
    by_header: dict[str, list[str]] = {}
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPool(16) as pool:
        for file, first in zip(files, pool.map(lambda f: spark.read.text(f).first(), files), strict=True):
            if first is not None:
                by_header.setdefault(first.value, []).append(file)
    reader = spark.read.option("header", True).option("escape", '"')
    parts = [_typed_profiles(reader.csv(same)) for same in by_header.values()]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], PROFILE_SCHEMA))


def _typed_profiles(raw: DataFrame) -> DataFrame:
    """The profile columns of CSV text columns; what does not parse is null."""
    present = set(raw.columns)
    cols = []
    for field in PROFILE_SCHEMA.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name == "mirai":
            v = F.trim(F.col("mirai"))
            cols.append(
                F.when(v.isin(LABEL_TRUE), True)
                .when(v.isin(LABEL_FALSE), False)
                .alias("mirai")
            )
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.nullif(F.col(field.name), F.lit("")).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            cols.append(F.concat(F.trim(F.col(field.name)), F.lit("+00:00")).try_cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def distinct_profiles(profiles: DataFrame, *columns: str) -> DataFrame:
    """One row per profile id, keeping ``columns`` (all when none are given).

    Repeated deliveries are whole-row copies, so removing duplicate rows of
    the projection is removing duplicate ids.  Project first: only the
    columns a job needs travel through the shuffle.  ``distinct`` plans as a
    hash aggregate with map-side combining even when the kept columns are
    strings (keeping "the first row per id" would need a sort-based
    aggregate).
    """
    if columns:
        keep = ["id"] + [c for c in columns if c != "id"]
        profiles = profiles.select(*keep)
    return profiles.distinct()


def profile_baskets(profiles: DataFrame, *extra: str, items_col: str = "ports") -> DataFrame:
    """Distinct profiles with their clean port set in ``items_col``."""
    out = distinct_profiles(profiles, "ports_scanned_str", *extra)
    return out.select(
        "id", *[c for c in extra if c != "id"], basket("ports_scanned_str").alias(items_col)
    )
