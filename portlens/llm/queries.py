"""The operators applied to whole tables, as ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.llm import (
    collocations, contamination, extraction, hamming_index, language, license_join, mixing, order_minhash, quality, sharding,
    suffix_dedup, url_rules, vector_codes,
)
from portlens.session import materialize

#: Host, path prefix and verdict of the rules on page URLs.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Target weights of the corpus: long and short texts, then languages; the
#: sources of a language weigh the same.
LEVEL_WEIGHTS: list[dict[str, float]] = [{"long": 0.6, "short": 0.4}, {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}, {}]

#: Phrases that name a licence outright, by label.
LICENSE_PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Sentences of licence notices, by label; most of their words are enough.
LICENSE_NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A part of the rows that only the id decides."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def mixing_levels() -> dict[str, Column]:
    """Length class (long from 400 words), language and source."""
    return {"length": F.when(mixing.word_count(F.col("text")) >= 400, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order in 40 shards whose row counts differ by one at most."""
    text = F.col("text").cast("binary")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = sharding.shuffle_into_shards(docs, shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much text of benchmark items each document holds, and of which items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    hit = contamination.hit_words(F.col("matches"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-equal documents each document belongs to."""
    return order_minhash.near_duplicate_classes(table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have."""
    kept = suffix_dedup.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector id."""
    vectors = table(spark, tables_dir, "embeddings")
    return hamming_index.search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, neighbours=20)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = language.fit_languages(docs.filter(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "far")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents chosen for a corpus of the target weights, and how often each is used."""
    docs = table(spark, tables_dir, "documents")
    return mixing.mix_to_weights(docs, mixing_levels(), LEVEL_WEIGHTS).select("doc_id", "lang", "source", "tokens", "epochs")


def fit_document_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality model from the labels of two thirds of the documents."""
    return quality.fit_quality(docs, labels.filter(fold("doc_id", 3) != 1))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_document_quality(docs, table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return extraction.extract_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences each document names or quotes the notice of."""
    named = [(f"phrase {label}", label, text) for label, text in LICENSE_PHRASES.items()]
    quoted = [(f"notice {i}", label, text) for i, (label, text) in enumerate(LICENSE_NOTICES)]
    templates = spark.createDataFrame(named + quoted, "template string, label string, text string")
    found = license_join.find_notices(table(spark, tables_dir, "documents").select("doc_id", "text"), templates)
    named_at = F.filter("notices", lambda n: n["verbatim"] & n["template"].startswith("phrase"))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    starts = F.transform("places", lambda n: n["start"])
    return found.withColumn("places", named_at).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("places").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )


def vector_codes_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector as 16 code numbers, with its error and that of all vectors of its label."""
    vectors = table(spark, tables_dir, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = materialize(vector_codes.compress(vectors.select("vec_id", "label", "embedding"), books).drop("embedding"))
    sums = coded.groupBy(F.col("label").alias("summed")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("summed"))).select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of up to four words that keep together most, by language."""
    found = collocations.find_collocations(table(spark, tables_dir, "documents").select("lang", "text"), F.col("lang"))
    return found.withColumnRenamed("group", "lang")
