"""Port-set jobs: clean baskets, port frequencies and frequent port sets.

A profile's basket is its set of scanned ports.  Frequencies count
profiles (not occurrences): a port repeated in one string counts once, and a
profile delivered twice counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.operators.closed_sets import closed_itemsets
from portlens.operators.contrast_sets import contrast_itemsets
from portlens.operators.encoding import preview
from portlens.operators.items import containing, explode_items, item_frequency, ranked_items, top_items
from portlens.operators.itemsets import association_rules, mine_itemsets, pair_counts
from portlens.plans.common import PROFILE_BASKETS_CTE, baskets, port_vocabulary, profiles
from portlens.session import materialize, run_dir, scratch_tables
from portlens.sources.sinks import write_itemsets
from portlens.sources.tables import distinct_profiles
from portlens.functions.columns import basket, in_order_subset

# Support threshold of the full-size mining job: 5,000 profiles.
MINE_MIN_COUNT = 5000


def preview_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five profiles with the lowest ids and their ports in the order written."""
    first = preview(distinct_profiles(profiles(spark, tables_dir), "ports_scanned_str"), 5, "id")
    ports = F.array_distinct(F.array_remove(F.transform(F.split("ports_scanned_str", "-"), lambda port: F.trim(port)), ""))
    return first.withColumn("ports", F.coalesce(ports, F.array().cast("array<string>")))


PREVIEW_PROFILES_SQL = """
WITH profiles AS (SELECT DISTINCT id, ports_scanned_str FROM scanner_profiles ORDER BY id LIMIT 5),
tokens AS (
  SELECT p.id, trim(u.token) AS port, min(u.place) AS place
  FROM profiles p, unnest(string_split(p.ports_scanned_str, '-')) WITH ORDINALITY AS u(token, place)
  WHERE trim(u.token) <> '' GROUP BY ALL
)
SELECT p.id, p.ports_scanned_str, coalesce(list(t.port ORDER BY t.place) FILTER (WHERE t.port IS NOT NULL), []) AS ports
FROM profiles p LEFT JOIN tokens t USING (id) GROUP BY ALL
"""


def port_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct profile's clean port set, sorted by text."""
    return baskets(spark, tables_dir)


PORT_BASKETS_SQL = f"WITH {PROFILE_BASKETS_CTE} SELECT id, ports FROM baskets"


def profile_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (profile, port scanned)."""
    return explode_items(baskets(spark, tables_dir))


PROFILE_PORTS_SQL = f"WITH {PROFILE_BASKETS_CTE} SELECT id, port FROM exploded"


def port_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of profiles that scanned each port."""
    return item_frequency(baskets(spark, tables_dir))


PORT_FREQUENCY_SQL = f"WITH {PROFILE_BASKETS_CTE} SELECT port, profiles FROM port_counts"


def distinct_port_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct port texts over all baskets.

    Repeated deliveries cannot change a union, so no de-duplication shuffle
    is needed: explode, then one distinct count.
    """
    ports = profiles(spark, tables_dir).select(F.explode(basket("ports_scanned_str")).alias("port"))
    return ports.agg(F.count_distinct("port").alias("ports"))


DISTINCT_PORT_COUNT_SQL = (
    f"WITH {PROFILE_BASKETS_CTE} SELECT count(DISTINCT port)::BIGINT AS ports FROM exploded"
)


def ranked_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every port with its profile count and 1-based rank."""
    return ranked_items(item_frequency(baskets(spark, tables_dir)))


RANKED_PORTS_SQL = f"WITH {PROFILE_BASKETS_CTE} SELECT port, profiles, rank FROM ranked"


def top_ports(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The clustering vocabulary: the ``k`` most scanned ports, ranked."""
    return top_items(item_frequency(baskets(spark, tables_dir)), k)


TOP_PORTS_SQL = f"WITH {PROFILE_BASKETS_CTE} SELECT port, profiles, rank FROM vocab"


def frequent_ports(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Ports scanned by at least ``min_percent``% of profiles (rounded up)."""
    res = mine_itemsets(baskets(spark, tables_dir), min_percent=min_percent, max_size=1, min_size=1)
    return res.supports.select(F.col("item").alias("port"), "support")


_MIN_COUNT_SQL = "(SELECT CAST(ceil(count(*) / 100.0) AS BIGINT) FROM baskets)"

FREQUENT_PORTS_SQL = f"""
WITH {PROFILE_BASKETS_CTE}
SELECT port, profiles AS support FROM port_counts WHERE profiles >= {_MIN_COUNT_SQL}
"""


def _frequent_sets(spark: SparkSession, tables_dir: str, size: int, min_percent: float) -> DataFrame:
    res = mine_itemsets(baskets(spark, tables_dir), min_percent=min_percent, max_size=size, min_size=size)
    return res.ordered().select("items", "support")


def frequent_port_pairs(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Pairs of ports scanned together by at least 1% of profiles.

    Items are listed by single-port support descending, ties by text.
    """
    return _frequent_sets(spark, tables_dir, 2, min_percent)


# Brute force over frequent ports (a frequent pair has frequent members).
_FREQUENT_EXPLODED_CTE = f"""
{PROFILE_BASKETS_CTE},
minc AS (SELECT {_MIN_COUNT_SQL} AS m),
fp AS (SELECT port, profiles AS s FROM port_counts, minc WHERE profiles >= m),
fe AS (SELECT e.id, e.port, fp.s FROM exploded e JOIN fp USING (port))
"""

FREQUENT_PORT_PAIRS_SQL = f"""
WITH {_FREQUENT_EXPLODED_CTE},
pairs AS (
  SELECT x.port AS a, x.s AS sa, y.port AS b, y.s AS sb, count(*)::BIGINT AS support
  FROM fe x JOIN fe y ON x.id = y.id AND x.port < y.port
  GROUP BY ALL
)
SELECT list_transform(list_sort([struct_pack(k := -sa, p := a), struct_pack(k := -sb, p := b)]),
                      lambda z: z.p) AS items, support
FROM pairs, minc WHERE support >= m
"""


def frequent_port_triples(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Sets of three ports scanned together by at least 1% of profiles."""
    return _frequent_sets(spark, tables_dir, 3, min_percent)


FREQUENT_PORT_TRIPLES_SQL = f"""
WITH {_FREQUENT_EXPLODED_CTE},
triples AS (
  SELECT x.port AS a, x.s AS sa, y.port AS b, y.s AS sb, z.port AS c, z.s AS sc,
         count(*)::BIGINT AS support
  FROM fe x JOIN fe y ON x.id = y.id AND x.port < y.port
            JOIN fe z ON z.id = x.id AND y.port < z.port
  GROUP BY ALL
)
SELECT list_transform(list_sort([struct_pack(k := -sa, p := a), struct_pack(k := -sb, p := b),
                                 struct_pack(k := -sc, p := c)]), lambda q: q.p) AS items, support
FROM triples, minc WHERE support >= m
"""


def mine_port_sets(spark: SparkSession, tables_dir: str, min_count: int = MINE_MIN_COUNT,
                   out_dir: str | None = None) -> DataFrame:
    """Sets of two or three ports held by at least ``min_count`` profiles.

    Writes pairs and triples to separate folders (``size=2``, ``size=3``) as
    typed Parquet; an empty result is written with its schema.  Returns the
    rows read back from the written folders.
    """
    path = run_dir(spark, "mine_port_sets", out_dir)
    # Many scanners send the same list of ports, so each list is split once.
    lists = distinct_profiles(profiles(spark, tables_dir), "ports_scanned_str").groupBy("ports_scanned_str")
    found = lists.agg(F.count("*").alias("weight")).select(basket("ports_scanned_str").alias("ports"), "weight")
    with scratch_tables(spark):
        res = mine_itemsets(found, min_count=min_count, max_size=3, min_size=2, weight_col="weight")
        write_itemsets(res.ordered().select("items", "size", "support"), path)
    return spark.read.parquet(os.path.join(path, "pairs")).unionByName(
        spark.read.parquet(os.path.join(path, "triples"))
    )


def closed_port_sets(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Whole scanning toolkits: port sets of any size that at least 1% of profiles
    scan together and that can't grow without losing profiles."""
    return closed_itemsets(baskets(spark, tables_dir), min_percent)


def mirai_port_sets(spark: SparkSession, tables_dir: str, min_percent: float = 1.0) -> DataFrame:
    """Port sets of two or three frequent among Mirai-labelled profiles only.

    The label filter runs before the de-duplication shuffle (copies share
    their label), so only labelled rows travel.
    """
    labelled = distinct_profiles(
        profiles(spark, tables_dir).where(F.col("mirai")), "ports_scanned_str"
    ).select(basket("ports_scanned_str").alias("ports"))
    res = mine_itemsets(labelled, min_percent=min_percent, max_size=3, min_size=2)
    return res.ordered().select("items", "size", "support")


def mirai_contrast_port_sets(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` port sets that Mirai-labelled profiles hold most often compared with the others.

    ``significant`` tells which of them random labels would hardly give, with a
    correction for the number of port sets of that size.
    """
    found = contrast_itemsets(baskets(spark, tables_dir, "mirai"), k)
    return found.withColumnsRenamed({"labelled": "mirai_profiles", "others": "other_profiles"})


def port_association_rules(spark: SparkSession, tables_dir: str, min_percent: float = 1.0,
                           min_confidence: float = 0.8) -> DataFrame:
    """Single-consequent rules between ports from frequent sets of up to three."""
    res = mine_itemsets(baskets(spark, tables_dir), min_percent=min_percent, max_size=3, min_size=1)
    return association_rules(res.itemsets, res.n, min_confidence)


PORT_ASSOCIATION_RULES_SQL = f"""
WITH {_FREQUENT_EXPLODED_CTE},
n AS (SELECT count(*) AS n FROM baskets),
s1 AS (SELECT [port] AS items, s AS support FROM fp),
s2 AS (
  SELECT [x.port, y.port] AS items, count(*) AS support
  FROM fe x JOIN fe y ON x.id = y.id AND x.port < y.port GROUP BY ALL
),
s3 AS (
  SELECT [x.port, y.port, z.port] AS items, count(*) AS support
  FROM fe x JOIN fe y ON x.id = y.id AND x.port < y.port
            JOIN fe z ON z.id = x.id AND y.port < z.port GROUP BY ALL
),
sets AS (
  SELECT items, support FROM s1
  UNION ALL SELECT items, support FROM s2, minc WHERE support >= m
  UNION ALL SELECT items, support FROM s3, minc WHERE support >= m
),
rules AS (
  SELECT list_filter(items, lambda t: t <> c) AS antecedent, c AS consequent, support
  FROM (SELECT items, support, unnest(items) AS c FROM sets WHERE len(items) >= 2)
)
SELECT r.antecedent, r.consequent, r.support::BIGINT AS support,
       r.support / a.support AS confidence,
       (r.support / a.support) / (c1.support / n.n) AS lift
FROM rules r JOIN sets a ON a.items = r.antecedent
             JOIN s1 c1 ON c1.items = [r.consequent], n
WHERE r.support / a.support >= 0.8
"""


def scanners_with_ports(spark: SparkSession, tables_dir: str, ports: tuple[str, ...] = ("23", "2323")) -> DataFrame:
    """Profiles whose ports include every one of ``ports`` (default: 23 and 2323).

    The membership filter runs before the de-duplication shuffle.
    """
    raw = profiles(spark, tables_dir).select(
        "id", "src_ip", "mirai", basket("ports_scanned_str").alias("ports")
    )
    hits = containing(raw, ports)
    return distinct_profiles(hits, "src_ip", "mirai")


SCANNERS_WITH_PORTS_SQL = f"""
WITH {PROFILE_BASKETS_CTE}
SELECT p.id, p.src_ip, p.mirai FROM profiles p JOIN baskets b USING (id)
WHERE list_contains(b.ports, '23') AND list_contains(b.ports, '2323')
"""


def port_label_ratio(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """For each top-k port: profiles, Mirai-labelled profiles and their share."""
    b = materialize(baskets(spark, tables_dir, "mirai"))
    top, _ = port_vocabulary(b, k)
    per_port = (
        b.select("mirai", F.explode("ports").alias("port"))
        .join(F.broadcast(top.select("port", "rank")), "port")
        .groupBy("port", "rank")
        .agg(F.count(F.lit(1)).alias("profiles"), F.count_if(F.col("mirai")).alias("mirai_profiles"))
    )
    return per_port.select(
        "port", "rank", "profiles", "mirai_profiles",
        (F.col("mirai_profiles") / F.col("profiles")).alias("ratio"),
    )


PORT_LABEL_RATIO_SQL = f"""
WITH {PROFILE_BASKETS_CTE}
SELECT v.port, v.rank, count(*)::BIGINT AS profiles,
       count(*) FILTER (WHERE p.mirai)::BIGINT AS mirai_profiles,
       count(*) FILTER (WHERE p.mirai) / count(*) AS ratio
FROM exploded e JOIN vocab v USING (port) JOIN profiles p USING (id)
GROUP BY v.port, v.rank
"""


def top_ports_with_services(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The top-k ports with the services known to run on them.

    ``port_services`` is a fixed lookup table (one row per port and
    transport), joined by exact port text; ports without a match keep one row
    with null service fields.
    """
    from portlens.sources.tables import read_table

    top = top_ports(spark, tables_dir, k)
    services = read_table(spark, tables_dir, "port_services").select(
        "port", "transport", "service", "category"
    )
    return top.join(services, "port", "left").select(
        "rank", "port", "profiles", "transport", "service", "category"
    )


TOP_PORTS_WITH_SERVICES_SQL = f"""
WITH {PROFILE_BASKETS_CTE}
SELECT v.rank, v.port, v.profiles, s.transport, s.service, s.category
FROM vocab v LEFT JOIN port_services s ON s.port = v.port
"""


def top_port_pair_counts(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Co-occurrence counts of every pair of top-k ports, zeros included.

    Each basket is cut to the vocabulary in rank order and pairs are
    generated inside the row; the full list of k(k-1)/2 vocabulary pairs
    supplies the zeros.
    """
    b = materialize(baskets(spark, tables_dir))
    _, vocab = port_vocabulary(b, k)
    in_vocab = b.select(in_order_subset("ports", vocab).alias("ports"))
    counted = pair_counts(in_vocab).withColumnRenamed("a", "port_a").withColumnRenamed("b", "port_b")
    all_pairs = spark.createDataFrame(
        [(vocab[i], vocab[j]) for i in range(len(vocab)) for j in range(i + 1, len(vocab))],
        "port_a string, port_b string",
    )
    return all_pairs.join(F.broadcast(counted), ["port_a", "port_b"], "left").select(
        "port_a", "port_b", F.coalesce("together", F.lit(0)).cast("bigint").alias("together")
    )


TOP_PORT_PAIR_COUNTS_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
ev AS (SELECT e.id, v.port, v.rank FROM exploded e JOIN vocab v USING (port)),
together AS (
  SELECT x.port AS port_a, y.port AS port_b, count(*)::BIGINT AS together
  FROM ev x JOIN ev y ON x.id = y.id AND x.rank < y.rank GROUP BY ALL
)
SELECT a.port AS port_a, b.port AS port_b, coalesce(t.together, 0)::BIGINT AS together
FROM vocab a JOIN vocab b ON a.rank < b.rank
LEFT JOIN together t ON t.port_a = a.port AND t.port_b = b.port
"""


def _sets_sql(min_count_sql: str, label_filter: str = "") -> str:
    """DuckDB: frequent pairs and triples (items by support, size, support) by brute force."""
    base = PROFILE_BASKETS_CTE
    if label_filter:
        base = base.replace(
            "profiles AS (SELECT DISTINCT * FROM scanner_profiles)",
            f"profiles AS (SELECT DISTINCT * FROM scanner_profiles WHERE {label_filter})",
        )
    return f"""
WITH {base},
minc AS (SELECT {min_count_sql} AS m),
fp AS (SELECT port, profiles AS s FROM port_counts, minc WHERE profiles >= m),
fe AS (SELECT e.id, e.port, fp.s FROM exploded e JOIN fp USING (port)),
pairs AS (
  SELECT [struct_pack(k := -x.s, p := x.port), struct_pack(k := -y.s, p := y.port)] AS ks, count(*)::BIGINT AS support
  FROM fe x JOIN fe y ON x.id = y.id AND x.port < y.port GROUP BY ALL
),
triples AS (
  SELECT [struct_pack(k := -x.s, p := x.port), struct_pack(k := -y.s, p := y.port),
          struct_pack(k := -z.s, p := z.port)] AS ks, count(*)::BIGINT AS support
  FROM fe x JOIN fe y ON x.id = y.id AND x.port < y.port
            JOIN fe z ON z.id = x.id AND y.port < z.port GROUP BY ALL
),
sets AS (SELECT ks, 2 AS size, support FROM pairs UNION ALL SELECT ks, 3, support FROM triples)
SELECT list_transform(list_sort(ks), lambda q: q.p) AS items, size::INTEGER AS size, support
FROM sets, minc WHERE support >= m
"""


MINE_PORT_SETS_SQL = _sets_sql(str(MINE_MIN_COUNT))
MIRAI_PORT_SETS_SQL = _sets_sql("(SELECT CAST(ceil(count(*) / 100.0) AS BIGINT) FROM baskets)", "mirai")


def service_category_label_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service category: profiles scanning any of its ports, and their Mirai share.

    Ports are matched to ``port_services`` by exact text; a profile counts once per category
    however many of its ports fall in it.  Unnamed ports have no category.
    """
    from portlens.sources.tables import read_table

    lookup = read_table(spark, tables_dir, "port_services").select("port", "category").distinct()
    b = baskets(spark, tables_dir, "mirai")
    per_profile = (
        b.select("id", "mirai", F.explode("ports").alias("port"))
        .join(lookup, "port")
        .select("id", "mirai", "category")
        .distinct()
    )
    g = per_profile.groupBy("category").agg(
        F.count(F.lit(1)).alias("profiles"), F.count_if(F.col("mirai")).alias("mirai_profiles")
    )
    return g.withColumn("ratio", F.col("mirai_profiles") / F.col("profiles"))


SERVICE_CATEGORY_LABEL_RATIO_SQL = f"""
WITH {PROFILE_BASKETS_CTE},
lk AS (SELECT DISTINCT port, category FROM port_services),
pc AS (SELECT DISTINCT e.id, p.mirai, lk.category FROM exploded e JOIN lk USING (port) JOIN profiles p USING (id))
SELECT category, count(*)::BIGINT AS profiles, count(*) FILTER (WHERE mirai)::BIGINT AS mirai_profiles,
       count(*) FILTER (WHERE mirai) / count(*) AS ratio
FROM pc GROUP BY category
"""
