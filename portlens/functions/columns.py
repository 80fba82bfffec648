"""Column expressions shared by the jobs.

All of them are built-in Spark SQL functions, so they run inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits of the ordinal packet bucket "Packets_B10": ten [lo, hi) buckets
# numbered 0..9, the last one closed at 1e8.
PACKET_SPLITS = [-1.0, 5.0, 10.0, 50.0, 100.0, 1e3, 1e4, 1e5, 1e6, 1e7, 1e8]

# Edges of the eight logarithmic Packets histogram bins, [lo, hi), last closed.
HISTOGRAM_EDGES = [0.0, 10.0, 100.0, 1e3, 1e4, 1e5, 1e6, 1e7, 1e8]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basket(items: Column | str, sep: str = "-", distinct: bool = True) -> Column:
    """Clean item set from a delimited string, sorted by text (byte order).

    Tokens are trimmed of spaces, empty tokens dropped and (by default)
    repeats kept once.  ``"80-80"``, ``"80-"`` and ``" 80"`` all give
    ``["80"]``; a null, empty or all-separator string gives ``[]``.
    Items stay text, so ``"023"`` and ``"23"`` differ.

    Splitting on "spaces, separator, spaces" (one or more separators) trims
    every inner token in the same pass, so no per-element lambda is needed.
    """
    quoted = "\\Q" + sep + "\\E"
    pattern = f" *{quoted}(?: *{quoted})* *"
    tokens = F.array_remove(F.split(F.trim(_col(items)), pattern), "")
    if distinct:
        tokens = F.array_distinct(tokens)
    return F.coalesce(F.array_sort(tokens), F.array().cast("array<string>"))


def in_order_subset(items: Column | str, vocabulary: Sequence[str]) -> Column:
    """The members of ``items`` that are in ``vocabulary``, in vocabulary order.

    One hash-based intersection per row with the vocabulary first (the
    result keeps the first array's order), so a long basket costs one pass
    instead of one scan per vocabulary item.
    """
    if not vocabulary:
        return F.array().cast("array<string>")
    return F.array_intersect(F.array(*[F.lit(v) for v in vocabulary]), _col(items))


def bucketize(
    value: Column | str,
    splits: Sequence[float] = PACKET_SPLITS,
    out_of_range: str = "clip_high",
) -> Column:
    """Ordinal bucket of ``value`` under ``splits``: [lo, hi), the last closed.

    ``out_of_range`` says what happens outside [splits[0], splits[-1]]:
    ``"clip_high"`` (default) puts values above the top into the last bucket
    and leaves values below the bottom null; ``"clip"`` clips both ends;
    ``"null"`` leaves both null; ``"error"`` raises, like MLlib's Bucketizer.
    Null stays null.
    """
    v = _col(value).cast("double")
    n = len(splits) - 1
    lo, hi = splits[0], splits[-1]
    expr = None
    for i in range(n):
        upper_ok = v <= splits[i + 1] if i == n - 1 else v < splits[i + 1]
        cond = (v >= splits[i]) & upper_ok
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    if out_of_range in ("clip_high", "clip"):
        expr = expr.when(v > hi, F.lit(n - 1))
    if out_of_range == "clip":
        expr = expr.when(v < lo, F.lit(0))
    if out_of_range == "error":
        expr = expr.when(
            v.isNotNull(),
            F.raise_error(F.concat(F.lit("value out of bucket range: "), v.cast("string"))),
        )
    elif out_of_range not in ("clip_high", "clip", "null"):
        raise ValueError(f"unknown out_of_range policy: {out_of_range}")
    return expr.cast("int")


def session_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def normalized_country(country: Column | str) -> Column:
    """Country code trimmed of blanks and upper-cased; null stays null."""
    return F.upper(F.trim(_col(country)))
