"""Allow and block rules on URLs, for a host with its subdomains and a path prefix.

With its labels reversed (``en.example.net`` as ``net example en``), a host
sorts right after the hosts it belongs to, so that a rule's host and all its
subdomains form one interval of the order, and intervals either nest or are
apart.  Rules and URLs are sorted together and read in one sweep: a rule
opens at its interval's start and closes at its end, so the rules open at a
URL are the only ones whose host can fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlens.llm.columns import others, unused

OUTPUT = ["host", "path", "rule", "verdict"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, in lower case (A-Z only)."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each ended by a character below all others."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


def active_rules(rules: DataFrame) -> DataFrame:
    """The places in host order where the open rules change: ``zone``, ``key`` and ``active``.

    ``rules`` has host, path and verdict.  ``active`` lists the rules open from
    ``key`` on, best first: those of the longest host, and for one host those of
    the longest path.  The stack of open intervals is kept as columns, one for
    each depth: at a depth, the interval opened last is the one that is open,
    unless fewer are open now.  ``zone`` is the last label of the host;
    intervals never reach across it.
    """
    path_rules = F.sort_array(F.collect_set(F.struct(F.length("path").alias("size"), "host", "path", "verdict")), asc=False)
    hosts = rules.filter("host is not null and path is not null").groupBy("host").agg(path_rules.alias("own")).withColumn("key", host_key(F.col("host")))
    end = F.expr("concat(left(key, length(key) - 1), '\\u0002')")
    # A closing interval comes before one that opens at the same place.
    edges = hosts.select("key", F.lit(1).alias("step"), "own").union(hosts.select(end, F.lit(-1), F.lit(None).cast(hosts.schema["own"].dataType)))
    edges = edges.withColumn("zone", F.regexp_extract("key", "^([^\x01\x02]*)", 1))
    sweep = Window.partitionBy("zone").orderBy("key", "step").rowsBetween(Window.unboundedPreceding, 0)
    edges = edges.withColumn("depth", F.sum("step").over(sweep))
    deepest = edges.agg(F.max("depth")).first()[0] or 0  # at most the labels of a host name
    stack = [F.when(F.col("depth") >= d, F.last(F.when((F.col("depth") == d) & (F.col("step") == 1), F.col("own")), ignorenulls=True).over(sweep)) for d in range(deepest, 0, -1)]
    opened = F.flatten(F.array_compact(F.array(*stack))) if stack else F.lit(None).cast(hosts.schema["own"].dataType)
    return edges.select("zone", "key", F.col("step"), opened.alias("active"))


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", rows_per_sweep: int = 5_000_000
) -> DataFrame:
    """``pages`` with the URL's ``host`` and ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has the columns host, path and verdict.  A rule fits the URLs of
    its host and of all subdomains whose path starts with the rule's.  Of those
    that fit, the one of the longest host wins, then that of the longest path,
    then (for a rule given twice with different verdicts) ``block``.  ``rule``
    is the winner's host and path; without one it is null and the verdict is
    ``default``.  A null URL, or one without ``://``, has an empty host and path.
    Every row comes back once, repeated rows too.  Columns of ``pages`` with the
    names of the results are replaced.

    A sweep covers one last label (``com``, ``net``, ...).  So that a label or
    host that holds much of the table doesn't fall to one task, its rows are
    dealt at random over as many sweeps as the table has ``rows_per_sweep``,
    each with the rules of that label.
    """
    pages = pages.select(*others(pages, OUTPUT))
    kept = others(pages, [])
    zone, lane, key, step, active, best = unused(pages, "zone", "lane", "key", "step", "active", "best")
    lanes = max(2 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pages.count() // rows_per_sweep))
    urls = (
        pages.withColumn("host", url_host(F.col(url_col)))
        .withColumn("path", url_path(F.col(url_col)))
        .withColumn(key, host_key(F.col("host")))
        .withColumn(zone, F.regexp_extract(key, "^([^\x01\x02]*)", 1))
        .withColumn(lane, F.floor(F.rand(0) * lanes))
        .withColumn(step, F.lit(2))
    )
    changes = active_rules(rules).select(
        F.col("zone").alias(zone), F.col("key").alias(key), F.col("step").alias(step), F.col("active").alias(active),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias(lane),
    )
    sweep = Window.partitionBy(zone, lane).orderBy(key, step).rowsBetween(Window.unboundedPreceding, 0)
    opened = urls.unionByName(changes, allowMissingColumns=True).withColumn(active, F.last(active, ignorenulls=True).over(sweep)).filter(F.col(step) == 2)

    def fits(rule: Column) -> Column:
        inside = (F.col("host") == rule["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), rule["host"]))
        return inside & F.startswith(F.col("path"), rule["path"])

    return opened.withColumn(best, F.get(F.filter(active, fits), F.lit(0))).select(
        *kept, "host", "path",
        F.concat(F.col(best)["host"], F.col(best)["path"]).alias("rule"),
        F.coalesce(F.col(best)["verdict"], F.lit(default)).alias("verdict"),
    )
