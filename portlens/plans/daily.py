"""Per-day jobs (by UTC day of session start) and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.functions.columns import basket, session_day
from portlens.operators.items import top_items
from portlens.operators.itemsets import grouped_frequent_pairs
from portlens.plans.common import PROFILE_BASKETS_CTE, profiles
from portlens.session import materialize
from portlens.sources.tables import profile_baskets

_DAY = "CAST(timezone('UTC', p.first_seen) AS DATE)"


def daily_port_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per (day of session start, port).  Late deliveries count on
    the day their session started."""
    b = profile_baskets(profiles(spark, tables_dir), "first_seen")
    return (
        b.select(session_day("first_seen").alias("day"), F.explode("ports").alias("port"))
        .groupBy("day", "port")
        .agg(F.count(F.lit(1)).alias("profiles"))
    )


DAILY_PORT_FREQUENCY_SQL = f"""
WITH {PROFILE_BASKETS_CTE}
SELECT {_DAY} AS day, e.port, count(*)::BIGINT AS profiles
FROM exploded e JOIN profiles p USING (id) GROUP BY ALL
"""


def daily_frequent_pairs(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Per day, port pairs held by at least 1% of that day's profiles."""
    b = profile_baskets(profiles(spark, tables_dir), "first_seen").select(
        session_day("first_seen").alias("day"), "ports"
    )
    return grouped_frequent_pairs(b, "day", min_percent)


DAILY_FREQUENT_PAIRS_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
dayed AS (SELECT b.id, {_DAY} AS day, b.ports FROM baskets b JOIN profiles p USING (id)),
mins AS (SELECT day, CAST(ceil(count(*) / 100.0) AS BIGINT) AS m FROM dayed GROUP BY day),
de AS (SELECT id, day, unnest(ports) AS port FROM dayed),
ds AS (SELECT day, port, count(*) AS s FROM de GROUP BY ALL),
fe AS (SELECT de.* FROM de JOIN ds USING (day, port) JOIN mins USING (day) WHERE s >= m),
pairs AS (
  SELECT x.day, x.port AS a, y.port AS b, count(*)::BIGINT AS support
  FROM fe x JOIN fe y ON x.id = y.id AND x.port < y.port GROUP BY ALL
)
SELECT day, [a, b] AS items, support FROM pairs JOIN mins USING (day) WHERE support >= m
"""


def approx_distinct_ports(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct ports.

    A union is unaffected by repeated deliveries, so this is a single
    aggregation over the raw rows: no de-duplication shuffle at all.
    """
    ports = profiles(spark, tables_dir).select(F.explode(basket("ports_scanned_str")).alias("port"))
    return ports.agg(F.approx_count_distinct("port", rsd).cast("double").alias("estimate"))


def approx_daily_scanners(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per day of session start."""
    p = profiles(spark, tables_dir)
    return p.groupBy(session_day("first_seen").alias("day")).agg(
        F.approx_count_distinct("src_ip", rsd).cast("double").alias("estimate")
    )


def approx_packets_quantiles(spark: SparkSession, tables_dir: str,
                             probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate Packets quantiles (Greenwald-Khanna sketch, rank error 1/accuracy).

    Every value returned is a Packets value of some profile.
    """
    from portlens.sources.tables import distinct_profiles

    d = distinct_profiles(profiles(spark, tables_dir), "Packets").where(F.col("Packets").isNotNull())
    q = d.agg(F.percentile_approx("Packets", list(probabilities), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("value"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").cast("bigint").alias("value")
    )


def approx_top_ports(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Estimated top-k ports by the number of distinct profiles scanning them.

    Two passes over the raw rows, neither of which shuffles rows by id.  Both
    count distinct ids, so repeated deliveries change nothing:

    1. a small HyperLogLog++ sketch (half a kilobyte, standard error 5%) for
       every port; ports with at least half of the k-th largest estimate are
       candidates, so one is missed only if two estimates together are off by
       more than six standard errors each;
    2. for candidates only, a sketch of 2^17 registers (standard error 0.3%).

    The fine sketches' memory is bounded by the candidate count instead of by
    every junk port text.
    """
    e = profiles(spark, tables_dir).select("id", F.explode(basket("ports_scanned_str")).alias("port"))
    coarse = materialize(e.groupBy("port").agg(F.approx_count_distinct("id", 0.05).alias("about")))
    kth = top_items(coarse, k, count_col="about").agg(F.min("about")).scalar()
    candidates = coarse.where(F.col("about") * 2 >= kth).select("port")
    fine = e.join(candidates, "port", "left_semi").groupBy("port").agg(F.hll_sketch_agg("id", 17).alias("ids"))
    est = fine.select("port", F.hll_sketch_estimate("ids").cast("double").alias("estimate"))
    return top_items(est, k, count_col="estimate").select("port", "estimate")


def port_pair_lift_by_day(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Daily lift of the port pairs that are frequent over the whole period.

    For each pair held by at least ``min_percent``% of all profiles and each
    UTC day of session start: the day's support, its share of the day's
    profiles, and lift = day share / overall share.  Lift well above 1 marks
    a day when a scanning campaign favours the pair; well below 1, a day it
    is quiet.  Days on which a pair does not occur have no row.

    The overall pairs come from the level-wise miner; the per-day counts
    cut each basket to the ports of these pairs, collapse equal baskets of a
    day, and only the frequent pairs are counted.
    """
    from portlens.operators.itemsets import mine_itemsets

    b = materialize(profile_baskets(profiles(spark, tables_dir), "first_seen").select(
        session_day("first_seen").alias("day"), "ports"
    ))
    res = mine_itemsets(b.select("ports"), min_percent=min_percent, max_size=2, min_size=2)
    pairs = materialize(res.itemsets.select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"),
                                            F.col("support").alias("_all")))
    days = b.groupBy("day").agg(F.count(F.lit(1)).alias("_n_day"))
    # A port of a frequent pair is held by min_percent of the profiles, so their number
    # is at most 100 / min_percent times the mean basket size, however many rows there are.
    paired = [r["port"] for r in pairs.select(F.explode(F.array("a", "b")).alias("port")).distinct().collect()]
    held = F.array_intersect("ports", F.array(*map(F.lit, paired)).cast("array<string>"))
    weighted = b.groupBy("day", held.alias("ports")).agg(F.count(F.lit(1)).alias("weight"))
    first = weighted.select("day", "weight", "ports", F.posexplode("ports").alias("p", "a"))
    cand = first.select(
        "day", "weight", "a",
        F.explode(F.slice("ports", F.col("p") + 2, F.greatest(F.size("ports"), F.lit(1)))).alias("b"),
    ).join(pairs, ["a", "b"])
    daily = cand.groupBy("day", "a", "b", "_all").agg(F.sum("weight").alias("support"))
    share = F.col("support") / F.col("_n_day")
    return daily.join(days, "day").select(
        "day", F.array("a", "b").alias("items"), F.col("support").cast("bigint"), share.alias("share"),
        (share / (F.col("_all") / F.lit(float(res.n)))).alias("lift"),
    )


PORT_PAIR_LIFT_BY_DAY_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
n AS (SELECT count(*) AS n FROM baskets),
minc AS (SELECT CAST(ceil(count(*) / 100.0) AS BIGINT) AS m FROM baskets),
fp AS (SELECT port FROM port_counts, minc WHERE profiles >= m),
fe AS (SELECT e.id, e.port FROM exploded e JOIN fp USING (port)),
pairs AS (
  SELECT x.port AS a, y.port AS b, count(*) AS all_support
  FROM fe x JOIN fe y ON x.id = y.id AND x.port < y.port GROUP BY ALL HAVING count(*) >= (SELECT m FROM minc)
),
dayed AS (SELECT b.id, {_DAY} AS day FROM baskets b JOIN profiles p USING (id)),
nday AS (SELECT day, count(*) AS n_day FROM dayed GROUP BY day),
daily AS (
  SELECT d.day, x.port AS a, y.port AS b, count(*) AS support
  FROM fe x JOIN fe y ON x.id = y.id AND x.port < y.port JOIN dayed d ON d.id = x.id GROUP BY ALL
)
SELECT daily.day, [daily.a, daily.b] AS items, daily.support::BIGINT AS support,
       daily.support / nday.n_day AS share,
       (daily.support / nday.n_day) / (pairs.all_support / n.n) AS lift
FROM daily JOIN pairs USING (a, b) JOIN nday USING (day), n
"""


def new_ports_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports scanned on a day (UTC day of session start) that no earlier day's
    profiles scanned, with that day's profile count.

    Every port appears once, on its first day; the first day of the data
    lists every port it has.  Built on the (day, port) counts, so the window
    that finds each port's first day runs over one row per day for that port.
    """
    from pyspark.sql import Window

    per_day = daily_port_frequency(spark, tables_dir)
    first = F.min("day").over(Window.partitionBy("port"))
    return per_day.withColumn("_first", first).where(F.col("day") == F.col("_first")).drop("_first")


NEW_PORTS_BY_DAY_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
pd AS (SELECT {_DAY} AS day, e.port, count(*)::BIGINT AS profiles
       FROM exploded e JOIN profiles p USING (id) GROUP BY ALL)
SELECT day, port, profiles FROM pd
QUALIFY day = min(day) OVER (PARTITION BY port)
"""
