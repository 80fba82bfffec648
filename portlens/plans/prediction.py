"""Learning from labelled profiles how likely later ones carry the Mirai fingerprint."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.functions.columns import bucketize, session_day
from portlens.operators.clustering import held_ports
from portlens.plans.common import baskets, port_vocabulary
from portlens.session import materialize

#: Ports whose scanners are Mirai-like more often than not; either one counts.
TELNET_PORTS = ("23", "2323")


def flags(value: Column, levels: int) -> list[Column]:
    """0/1 for each level of a whole-numbered ``value``; all 0 for null."""
    return [F.coalesce(value == i, F.lit(False)).cast("double") for i in range(levels)]


def predict_mirai(spark: SparkSession, tables_dir: str, days: int = 7, vocabulary_size: int = 100) -> DataFrame:
    """(id, mirai, probability) of the profiles that began on the last ``days`` UTC dates.

    A logistic regression learns from all labelled profiles before those days,
    and from nothing else: their labels, and their most scanned ports as the
    features, next to the number of ports, the packet bucket and whether a
    telnet port is among them.  Profiles with equal features are one weighted
    row of the fit.  The probability is null if there is nothing to learn from.
    """
    rows = materialize(baskets(spark, tables_dir, "first_seen", "mirai", "Packets").withColumn("day", session_day("first_seen")))
    recent = F.col("day") > F.date_sub(F.lit(rows.agg(F.max("day")).first()[0]), days)
    earlier, latest = rows.filter(~recent & F.col("mirai").isNotNull()), rows.filter(recent)
    labels = [r[0] for r in earlier.select("mirai").distinct().collect()]
    if len(labels) < 2:
        certain = F.lit(float(labels[0]) if labels else None).cast("double")
        return latest.select("id", "mirai", certain.alias("probability"))

    _, vocabulary = port_vocabulary(earlier, vocabulary_size)
    size = F.least(F.ceil(F.log2(F.size("ports") + 1)), F.lit(7))
    key = [held_ports("ports", vocabulary).alias("held"), F.arrays_overlap("ports", F.array(*map(F.lit, TELNET_PORTS))).alias("telnet"),
           size.alias("size"), bucketize("Packets").alias("bucket")]
    features = [*[F.array_contains("held", p).cast("double") for p in vocabulary], F.col("telnet").cast("double"), *flags(F.col("size"), 8), *flags(F.col("bucket"), 10)]
    vector = array_to_vector(F.array(*features)).alias("features")
    patterns = earlier.select("mirai", *key).groupBy("held", "telnet", "size", "bucket", F.col("mirai").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(materialize(patterns).select("label", "weight", vector))
    scored = model.transform(latest.select("id", "mirai", *key).select("id", "mirai", vector))
    return scored.select("id", "mirai", vector_to_array("probability")[1].alias("probability"))
