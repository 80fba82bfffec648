"""Operators on documents against plain versions of the same rule, with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from portlens.llm import contamination, language, mixing, order_minhash, quality, sharding, suffix_dedup

SCHEMA = "doc_id long, text string, shard string, score string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, signs only, very long, exact and near copies, a shared passage."""
    rng = random.Random(5)
    rows = [None, "", "!!! ...", "één twee", words(rng, 30_000)]
    base = words(rng, 300).split()
    rows += [" ".join(base)] * 3 + [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (10, 150, 290)]
    passage = words(rng, 40)
    rows += [f"{words(rng, 60)} {passage} {words(rng, 60)}" for _ in range(4)]
    return rows + [words(rng, rng.randint(1, 80)) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_shards_hold_every_row_once_and_differ_by_one(docs):
    again = docs.unionByName(docs.limit(5))
    for rows_per_sort in (3, 1_000_000):
        placed = sharding.shuffle_into_shards(again, 7, rows_per_sort=rows_per_sort).collect()
        slots = [sorted(r.slot for r in placed if r.shard == s) for s in range(7)]
        assert all(s == list(range(len(s))) for s in slots)
        assert max(map(len, slots)) - min(map(len, slots)) <= 1
        assert sorted(r.doc_id for r in placed) == sorted(r.doc_id for r in again.collect())


def test_communication_matrix_keeps_both_sums():
    sizes, rooms = [5, 0, 1000, 17], [300, 300, 300, 122]
    matrix = sharding.communication_matrix(sizes, rooms, seed=1)
    assert [sum(row) for row in matrix] == sizes
    assert [sum(column) for column in zip(*matrix, strict=True)] == rooms


def test_items_are_found_where_they_occur(spark, docs, texts):
    inside = " ".join(texts[4].split()[500:520])
    items = spark.createDataFrame([(1, inside.upper()), (2, None), (None, inside), (3, "één twee"), (1, inside.upper())], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_items(docs, items).collect()}
    assert [(m.item, m.item_start, m.start, m.words) for m in found[4].matches] == [("1", 0, 500, 20)]
    assert [(m.item, m.words) for m in found[3].matches] == [("3", 2)]
    assert found[0].n_words == found[1].n_words == found[2].n_words == 0
    assert {i for i, r in found.items() if r.matches} == {3, 4}
    clean = contamination.remove_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(texts) - 2


def test_near_copies_share_a_class(docs, texts):
    classes = dict(order_minhash.near_duplicate_classes(docs).collect())
    assert {i for i, c in classes.items() if c == 5} == set(range(5, 11))
    assert all(c == i for i, c in classes.items() if not 5 <= i <= 10)
    kept = order_minhash.drop_near_duplicates(docs.unionByName(docs.limit(3)))
    assert kept.columns == docs.columns and kept.count() == len(texts) - 5


def test_near_texts_meet_if_the_first_of_their_group_is_near_to_neither(spark):
    # Made-up texts. With this seed the last two agree in one entry only, and the first one has it too.
    w = words(random.Random(1173), 58).split()
    rows = [(0, " ".join(w[:40] + w[44:])), (1, " ".join(w[:40])), (2, " ".join(w[4:44]))]
    classes = order_minhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(classes.collect()) == {0: 0, 1: 1, 2: 1}


@pytest.mark.parametrize(("seed", "n", "more"), [(78, 8, 1), (699, 12, 2)])
def test_short_texts_with_a_few_more_words_share_a_class(spark, seed, n, more):
    # Made-up texts. With these seeds they agree in no entry of the sketch.
    w = words(random.Random(seed), n + more).split()
    docs = spark.createDataFrame([(1, " ".join(w[:n])), (2, " ".join(w)), (3, "three other words")], "doc_id long, text string")
    assert dict(order_minhash.near_duplicate_classes(docs).collect()) == {1: 1, 2: 1, 3: 3}


def test_documents_without_an_id_are_told_apart_by_their_text(spark):
    # Made-up texts: a near copy of one with an id, one twice without an id, and no text.
    w = words(random.Random(3), 100)
    rows = [(7, w), (None, w + " more"), (None, "some other text"), (None, "some other text"), (None, None), (8, None)]
    kept = order_minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert set(map(tuple, kept)) == {(7, w), (None, "some other text"), (None, None), (8, None)} and len(kept) == 4


def without_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """The same by comparing all strings: id, removed bytes, runs of them and what is kept."""
    first: dict[bytes, float] = {}
    datas = [((text or "").encode(), float("inf") if i is None else i) for i, text in rows]
    for data, i in datas:
        for k in range(len(data) - length + 1):
            first[data[k : k + length]] = min(i, first.get(data[k : k + length], i))
    out = []
    for (id_, _), (data, i) in zip(rows, datas, strict=True):
        gone = {j for k in range(len(data) - length + 1) if first[data[k : k + length]] < i for j in range(k, k + length)}
        out.append((id_, len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("length", "pack_bytes", "bucket_bytes"), [(50, 1_000_000, 4_000_000), (50, 700, 900), (7, 300, 2000), (23, 5000, 500)])
def test_repeated_passages_are_cut_from_later_documents(spark, length, pack_bytes, bucket_bytes):
    # Made-up texts: shared passages at changing places, copies, one letter repeated, and one text longer than a pack.
    rng = random.Random(length + pack_bytes)
    passages = [words(rng, n) for n in (9, 12, 30, 80)] + ["a" * 200, "xyz" * 60, "Ünïcödé " * 9]
    texts = ["".join(rng.choice([rng.choice(passages)[rng.randint(0, 9) :], words(rng, rng.randint(0, 9))]) for _ in range(rng.randint(0, 6))) for _ in range(60)]
    texts += [None, "", "short", texts[3], texts[3], " ".join(texts[:25])]
    ids = rng.sample(range(-20, 500), len(texts))
    rows = [*zip(ids, texts, strict=True), (None, texts[5]), (None, "only here, twice, without an id " * 3), (None, "only here, twice, without an id " * 3), (ids[7], texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = suffix_dedup.remove_repeats(docs, length, pack_bytes=pack_bytes, bucket_bytes=bucket_bytes).collect()
    assert sorted(((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in found), key=repr) == without_repeats(rows, length)
    assert sum(r.n_bytes for r in found) == sum(len((t or "").encode()) for _, t in rows)


def test_repeated_passages_of_no_documents(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_language_of_texts_not_seen(spark):
    # Made-up languages with an alphabet each.
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices(letters, k=5)) for _ in range(40)), lang) for i in range(120) for lang, letters in [("aa", "abcde"), ("øø", "øæåxy")]]
    docs = spark.createDataFrame(rows, "id int, text string, lang string")
    model = language.fit_languages(docs.filter("id < 90"))
    assert language.identify_language(docs.filter("id >= 90"), model).filter("lang <> lang_pred").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify_language(odd, model).collect()} == {("und", 0.0)}
    untrained = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, untrained).collect()} == {"und"}


def test_quality_of_texts_not_seen(spark):
    # Made-up texts: plain words are good, words with signs are not.
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randint(5, 80)).replace(" ", " " if i % 3 else "$# "), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    labels = docs.select("doc_id", "quality").unionByName(spark.createDataFrame([(1, None), (-5, 1)], "doc_id int, quality int"))
    model = quality.fit_quality(docs, labels.filter("doc_id < 300"))
    scored = quality.score_quality(docs, model).filter("doc_id >= 300")
    assert scored.filter((F.col("score") >= 0.5) != (F.col("quality") == 1)).count() <= 2
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert len({r.score for r in quality.score_quality(odd, model).collect()}) == 1
    assert quality.fit_quality(docs, labels.limit(0)).chances.tolist() == [0.5]


def test_mix_moves_shortages_to_siblings_first(spark):
    # Under en, source b has too little; a takes over before de does.
    rows = [(i, "w " * 10, "en", "a") for i in range(1000)] + [(2000 + i, "w " * 10, "en", "b") for i in range(50)] + [(4000 + i, "w " * 10, "de", None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    chosen = mixing.mix_to_weights(docs, levels, [{"en": 0.5, "de": 0.5}, {}], budget_share=0.5, max_epochs=2)
    sums = {(r.lang, r.source): r.n for r in chosen.groupBy("lang", "source").agg(F.sum("epochs").alias("n")).collect()}
    assert sums[("en", "b")] == 100
    assert abs(sums[("en", "a")] - 412) <= 2 and abs(sums[("de", None)] - 512) <= 2
    assert mixing.mix_to_weights(docs.limit(0), levels, [{}, {}]).count() == 0


def test_tables_of_all_documents_stay_out_of_the_drivers_memory(docs):
    for found in (order_minhash.near_duplicate_classes(docs), order_minhash.drop_near_duplicates(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
