"""When a port was scanned far more than usual."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portlens.functions.columns import session_day
from portlens.session import materialize
from portlens.sources.tables import profile_baskets, read_table

#: The best choice of runs so far, as a struct whose order is that of preference:
#: score, then fewer days, then earlier runs.  Days are kept as negative numbers.
CHOICE = "struct<score: double, days: int, runs: array<struct<first: int, last: int>>>"
STATE = f"struct<outside: {CHOICE}, inside: struct<score: double, days: int, runs: array<struct<first: int, last: int>>, start: int>, day: int, until: bigint>"


def best_runs(days: Column, share: Column, price: float) -> Column:
    """The runs of days with the highest total score, as negative day numbers (first, last).

    ``days`` holds, in order, the days on which a port was scanned: ``day``,
    ``held`` (profiles with the port), ``all`` (profiles) and ``before`` (profiles
    of all earlier days).  A run is worth ``held * ln 2 - all * ln(1 + share)``
    summed over its days, less ``price``.  A best run begins and ends on a day
    with the port, so that the days in between enter by their sum only.
    """

    def step(state: Column, d: Column) -> Column:
        inside, outside, per = state["inside"], state["outside"], F.log1p(share)
        own = d["held"] * math.log(2) - d["all"] * per
        go_on = F.struct(
            (inside["score"] + own - (d["before"] - state["until"]) * per).alias("score"),
            (inside["days"] - (d["day"] - state["day"])).alias("days"), inside["runs"].alias("runs"), inside["start"].alias("start"),
        )
        begin = F.struct((outside["score"] + own - price).alias("score"), (outside["days"] - 1).alias("days"), outside["runs"].alias("runs"), (-d["day"]).alias("start"))
        inside = F.greatest(go_on, begin)
        end = F.struct(inside["score"].alias("score"), inside["days"].alias("days"), F.concat(inside["runs"], F.array(F.struct(inside["start"].alias("first"), (-d["day"]).alias("last")))).alias("runs"))
        return F.struct(F.greatest(outside, end).alias("outside"), inside.alias("inside"), d["day"].alias("day"), (d["before"] + d["all"]).alias("until")).cast(STATE)

    none = F.array().cast("array<struct<first: int, last: int>>")
    nothing = F.struct(F.lit(0.0), F.lit(0), none)
    never = F.struct(F.lit(float("-inf")), F.lit(0), none, F.lit(0))
    start = F.struct(nothing, never, F.lit(0), F.lit(0)).cast(STATE)
    return F.aggregate(days, start, step, lambda state: state["outside"]["runs"])


def port_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(port, first_day, last_day, profiles, expected, score) of each burst in the profile archive.

    In a burst, doubled odds explain a port's daily profiles better than its
    share of all profiles does, by more than the logarithm of the number of
    days.  Of all ways to choose separate runs of days, the one with the
    highest total is taken.  Days without any profile belong to the period.
    """
    rows = materialize(profile_baskets(read_table(spark, tables_dir, "profile_history"), "first_seen").select(F.unix_date(session_day("first_seen")).alias("day"), "ports"))
    per_day = materialize(rows.groupBy("day").agg(F.count("*").alias("all")))
    first, last, n = per_day.agg(F.min("day"), F.max("day"), F.sum("all")).first()
    price = math.log(last - first + 1) if n else 0.0
    # One row a day, however many profiles there are.
    before = F.coalesce(F.sum("all").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = rows.select("day", F.explode("ports").alias("port")).groupBy("port", "day").agg(F.count("*").alias("held"))
    dated = held.join(F.broadcast(per_day.withColumn("before", before)), "day")
    ports = dated.groupBy("port").agg(F.sum("held").alias("total"), F.array_sort(F.collect_list(F.struct("day", "held", "all", "before"))).alias("days"))
    # A port with fewer profiles can't make up for the price of a single run.
    ports = ports.filter(F.col("total") * math.log(2) > price).withColumn("share", F.col("total") / F.lit(n or 1))
    runs = ports.select("port", "share", "days", F.explode(best_runs(F.col("days"), F.col("share"), price)).alias("run"))
    runs = runs.select("port", "share", F.filter("days", lambda d: d["day"].between(-F.col("run.first"), -F.col("run.last"))).alias("days"))
    begin, end = F.element_at("days", 1), F.element_at("days", -1)
    profiles = F.aggregate("days", F.lit(0).cast("bigint"), lambda total, d: total + d["held"])
    of_all = end["before"] + end["all"] - begin["before"]
    return runs.select(
        "port", F.date_from_unix_date(begin["day"]).alias("first_day"), F.date_from_unix_date(end["day"]).alias("last_day"),
        profiles.alias("profiles"), (of_all * F.col("share")).alias("expected"),
        (profiles * math.log(2) - of_all * F.log1p("share") - price).alias("score"),
    )
