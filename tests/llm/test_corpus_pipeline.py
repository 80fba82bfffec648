"""What the stages of the corpus pipeline keep, and that columns survive them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from portlens.llm import extraction, mixing, order_minhash


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_different_short_texts_are_never_linked(spark):
    # Made-up one-word texts, enough of them that short hashes would be equal.
    texts = [f"w{i}" for i in range(7000)] + ["W94", "w94 !", "two words", "words two", "one two three four", "one two three five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(docs).collect()}
    assert classes.pop(7000) == classes.pop(7001) == 94 and all(i == c for i, c in classes.items())


def test_unlisted_values_weigh_as_the_lightest_and_left_out_ones_take_no_budget(spark):
    rows = [(f"{lang}{source}{i}", "w " * 10, lang, source) for lang in ("en", "de", None) for source in ("a", "b") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    chosen = mixing.mix_to_weights(docs, levels, [{"en": 0.5, "de": 0.25}, {"a": 1.0, "b": 0.0}], budget_share=0.25, max_epochs=1)
    sums = {(r.lang, r.source): r.n for r in chosen.groupBy("lang", "source").agg(F.sum("epochs").alias("n")).collect()}
    assert set(sums) == {("en", "a"), ("de", "a"), (None, "a")}
    assert all(abs(sums[(lang, "a")] - n) <= 2 for lang, n in (("en", 750), ("de", 375), (None, 375)))
    # Two of three leaves hold enough; what source b would have had goes to the others.
    chosen = mixing.mix_to_weights(docs, levels, [{"en": 1.0, "de": 0.0}, {"a": 1.0, "b": 0.0}], budget_share=0.3, max_epochs=1)
    assert abs(chosen.count() - 1800) <= 3


def test_articles_in_wrappers_with_telling_names(spark):
    # Made-up pages: class names that describe the layout, not the element.
    text = "word " * 40
    pages = {
        f"<div class='content with-sidebar'><article><p>{text}</p></article></div>": text,
        f"<div class='no-sidebar'><p>{text}</p><p>{text}</p></div>": text * 2,
        f"<body><div id=page class='has-sidebar widget'><div class=share>x</div><article class='post comments-open'><p>{text}</p></article></div>": text,
        f"<article><p>{text}</p></article><div id='comments'><article><p>{text}</p></article></div>": text,
        f"<article><p>{text}</p><div class='cookie-banner'>We use cookies</div></article>": text,
    }
    found = {r.html: r.text for r in extraction.extract_text(spark.createDataFrame([(h,) for h in pages], "html string")).collect()}
    assert found == {h: t.strip() for h, t in pages.items()}


def test_stages_keep_columns_and_drop_what_they_should(spark, scratch_dir):
    rng = random.Random(9)
    leak = sentence(rng, 12)
    texts = [sentence(rng, 60) for _ in range(60)]
    texts += [texts[0], f"{texts[1]} more", f"{sentence(rng, 30)} {leak} {sentence(rng, 30)}", None]
    rows = [(i, t, "en", f"s{i % 3}", -1, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epochs int, tokens string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert {r.doc_id for r in kept.collect()} == set(range(64)) - {60, 61}
    clean = corpus_pipeline.drop_contaminated(spark, kept, scratch_dir)
    assert {r.doc_id for r in clean.collect()} == set(range(64)) - {60, 61, 62}
    mixed = corpus_pipeline.mix_sources(spark, clean, scratch_dir)
    assert mixed.dtypes == docs.dtypes
    assert {(r.epochs, r.tokens) for r in mixed.collect()} == {(-1, "mine")} and mixed.select("doc_id").distinct().count() > 30
    placed = corpus_pipeline.shard(spark, mixed, scratch_dir)
    assert placed.count() == mixed.count()
