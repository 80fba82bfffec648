"""From raw documents to the shards of a training corpus.

``run`` takes the ``documents`` of a folder of tables through ``STAGES``.  Each
stage gets what its predecessor kept, and what it keeps is written as a table
before the next one begins, so that a lost executor costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.llm import contamination, mixing, order_minhash, quality, queries, sharding
from portlens.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are more likely of low quality than not."""
    model = queries.fit_document_quality(docs, queries.table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.filter("score >= 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates."""
    return order_minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold ten words in a row of a benchmark item."""
    return contamination.remove_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings lengths, languages and sources to their weights; a document used twice comes back twice."""
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "lang", "source")
    chosen = mixing.mix_to_weights(packed, queries.mixing_levels(), queries.LEVEL_WEIGHTS)
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), F.col("epochs")))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the corpus in random order into 40 shards of equal row counts."""
    return sharding.shuffle_into_shards(docs, shards=40)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made of the ``documents`` table in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
