"""Parsing raw CSV export lines into typed profiles.

Exports arrive as lines of headed CSV files: ``export_file``, ``line_no``,
``line`` and ``received_at`` (one delivery time per file).  Line 1 of a file
names its columns, in one of several orders and possibly with extra
columns, so fields are matched by header name.  Parsing is column
expressions only: split, strip quotes, validate each field with a pattern
and cast, so it runs in whole-stage code generation.

Lines are hash-partitioned by ``export_file`` once; the de-duplication of
repeated lines and the join of each file's header to its lines then need no
further shuffle.  A file holds at most a few hundred lines, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Typed columns of a parsed profile, with the kind of text each accepts.
EXPORT_COLUMNS = [
    ("id", "int"),
    ("src_ip", "text"),
    ("first_seen", "time"),
    ("last_seen", "time"),
    ("lifetime", "decimal"),
    ("ports_scanned_str", "text"),
    ("numports", "int"),
    ("Packets", "int"),
    ("Bytes", "int"),
    ("MinUniqueDests", "int"),
    ("mirai", "label"),
    ("Country", "text"),
]

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS XXX"
# Accepted label texts.
LABEL_TRUE = ["True", "1"]
LABEL_FALSE = ["False", "0"]

OUTPUT_COLUMNS = [c for c, _ in EXPORT_COLUMNS] + ["export_file"]


def _unquote(field: Column) -> Column:
    """Drop one pair of surrounding double quotes; empty text becomes null."""
    stripped = F.regexp_replace(field, r'^"(.*)"$', "$1")
    return F.when(stripped != "", stripped)


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_names"), F.lit(name))
    return F.when(pos > 0, _unquote(F.try_element_at(F.col("_fields"), pos.cast("int"))))


def _parse(kind: str, text: Column) -> tuple[Column, Column]:
    """(typed value, ok flag) for one field's text; null text is a valid null."""
    if kind == "int":
        good = text.rlike(INT_PATTERN) & text.try_cast("bigint").isNotNull()
        value = text.try_cast("bigint")
    elif kind == "decimal":
        good = text.rlike(DECIMAL_PATTERN)
        value = text.try_cast("double")
    elif kind == "time":
        value = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(TIME_FORMAT))
        good = text.rlike(TIME_PATTERN) & value.isNotNull()
    elif kind == "label":
        good = text.isin(LABEL_TRUE + LABEL_FALSE)
        value = F.when(text.isin(LABEL_TRUE), F.lit(True)).when(text.isin(LABEL_FALSE), F.lit(False))
    else:
        return text, F.lit(True)
    ok = text.isNull() | good
    return F.when(good, value), ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every delivered line with its file's header, kind and parsed fields.

    ``lines``: export_file, line_no, line, received_at.  Repeated table rows
    (same file and line number) count once.  Adds ``kind``: header,
    header_repeat, blank, valid, invalid; ``reason`` for invalid lines; and
    the typed profile columns.
    """
    # One shuffle by file serves the de-duplication and the header join: both
    # are keyed by the file, and a file holds a bounded number of lines.
    # Repeated table rows are whole copies, so ``distinct`` (a hash aggregate)
    # removes them; its grouping is satisfied by the file partitioning.
    by_file = lines.select("export_file", "line_no", "line", "received_at").repartition("export_file")
    distinct = by_file.distinct()
    headers = distinct.where(F.col("line_no") == 1).select(
        "export_file", F.col("line").alias("_header")
    )
    joined = distinct.join(headers, "export_file", "left")
    names = F.transform(F.split(F.col("_header"), ","), lambda h: F.trim(F.regexp_replace(h, '"', "")))
    with_fields = joined.select(
        "*", names.alias("_names"), F.split(F.col("line"), ",").alias("_fields")
    )
    parsed_cols, ok_cols = [], []
    for name, kind in EXPORT_COLUMNS:
        value, ok = _parse(kind, _field(name))
        parsed_cols.append(value.alias(name))
        ok_cols.append(F.when(~F.coalesce(ok, F.lit(True)), F.lit(f"bad_{name}")))
    fields_ok = F.size("_fields") == F.size("_names")
    reason = (
        F.when(F.col("_header").isNull(), F.lit("no_header"))
        .when(~fields_ok, F.lit("field_count"))
        .otherwise(F.try_element_at(F.array_compact(F.array(*ok_cols)), F.lit(1)))
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("line") == F.col("_header"), F.lit("header_repeat"))
        .when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(reason.isNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    out = with_fields.select(
        "export_file", "line_no", "line", "received_at", kind.alias("kind"), reason.alias("_reason"),
        *parsed_cols,
    )
    return out.withColumn("reason", F.when(F.col("kind") == "invalid", F.col("_reason"))).drop("_reason")


def latest_profiles(classified: DataFrame) -> DataFrame:
    """One typed profile per id among valid lines: latest delivery, then highest line number."""
    valid = classified.where(F.col("kind") == "valid")
    order = F.struct("received_at", "line_no")
    payload = F.struct(*[F.col(c) for c in OUTPUT_COLUMNS])
    best = valid.groupBy("id").agg(F.max_by(payload, order).alias("p"))
    return best.select(*[F.col(f"p.{c}").alias(c) for c in OUTPUT_COLUMNS])


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid lines with file, line number, text and reason."""
    return classified.where(F.col("kind") == "invalid").select(
        "export_file", "line_no", "line", "reason", "received_at"
    )


def file_quality(classified: DataFrame) -> DataFrame:
    """Per file: distinct lines and how many were header repeats, blank, valid or invalid."""
    k = F.col("kind")
    return classified.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == "header_repeat").alias("header_repeats"),
        F.count_if(k == "blank").alias("blank"),
        F.count_if(k == "valid").alias("valid"),
        F.count_if(k == "invalid").alias("invalid"),
    )
