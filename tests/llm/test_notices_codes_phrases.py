"""Licence notices, vector codes and phrases against plain versions of the same rule, with odd rows."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from portlens.llm import collocations, license_join, queries, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_windows(text, template, containment):
    """(start, shared words, whether verbatim) of every window that matches."""
    words, wanted = WORD.findall(lowered(text)), WORD.findall(lowered(template))
    found = []
    for start in range(len(words)):
        window = words[start : start + len(wanted)]
        shared = len(set(window) & set(wanted))
        if shared >= Fraction(str(containment)) * len(set(wanted)):
            found.append((start, shared, window == wanted))
    return found


def best_windows(found):
    """Of adjoining windows the verbatim ones, or else the first with most shared words."""
    out, run = [], []
    for item in [*found, None]:
        if run and (item is None or item[0] != run[-1][0] + 1):
            out += [r for r in run if r[2]] or [max(run, key=lambda r: r[1])]
            run = []
        run.append(item)
    return out


def test_notices_are_all_windows_that_share_enough_words(spark):
    # Made-up texts of few words, so that repeats, reordered copies and near misses are common.
    rng = random.Random(3)
    texts = [None, "", "... !", "A b", "a B c; a b c", "c b a " * 9] + [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 60))) for _ in range(60)]
    texts.append(" ".join(rng.choices("abcdefghijklmnopqrst", k=30_000)))
    templates = {"t1": "a b c", "t2": "a b a d", "t3": "A, b, c, d, e, f!", "t4": "zz yy", "t5": "h"}
    rows = [(n, "label", t) for n, t in templates.items()] + [("none", "label", None), (None, "label", "a"), ("signs", "label", "?!")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] * 2, "doc_id long, text string, notices string")
    found = license_join.find_notices(docs, spark.createDataFrame(rows, "template string, label string, text string"), containment=0.7)
    assert found.columns == ["doc_id", "text", "n_words", "notices"]
    found = found.collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        assert row.n_words == len(WORD.findall(lowered(row.text)))
        got = sorted((n.template, n.start, round(n.share, 9), n.verbatim) for n in row.notices)
        want = [(n, s, round(k / len(set(WORD.findall(lowered(t)))), 9), v) for n, t in templates.items() for s, k, v in best_windows(plain_windows(row.text, t, 0.7))]
        assert got == sorted(want)


def test_notices_without_templates(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "template string, label string, text string")
    assert license_join.find_notices(docs, none).collect()[0].notices == []


def test_license_query_counts_named_places(spark, scratch_dir):
    texts = ["Under the MIT License; under the mit license. CC BY-NC", "Licensed under the GNU General Public License, version 3!", None, "mit"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.license_notices(spark, scratch_dir).collect()}
    assert found == {
        0: (11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0), 1: (9, 0, None, None, "", "gpl-3", 1.0),
        2: (0, 0, None, None, "", "", 0.0), 3: (1, 0, None, None, "", "", 0.0),
    }


@pytest.mark.parametrize("largest", [3, 2**20, 2**26])
def test_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = rng.integers(-largest, largest, (50, 6)), rng.integers(-largest, largest, (7, 6))
    a[0], b[0] = -largest, -largest
    assert vector_codes.exact_products(a, b).tolist() == [[sum(x * y for x, y in zip(r, s, strict=True)) for s in b.tolist()] for r in a.tolist()]
    codes, distances = vector_codes.nearest_entries(a, b)
    plain = [[sum((x - y) ** 2 for x, y in zip(r, s, strict=True)) for s in b.tolist()] for r in a.tolist()]
    assert codes.tolist() == [d.index(min(d)) for d in plain] and distances.tolist() == [min(d) for d in plain]


def plain_codes(vectors, parts, size, rounds):
    """Codes and errors by id, in whole numbers throughout."""
    rows = {i: [int(np.floor(x * 256)) for x in v] for i, v in vectors.items()}
    width = len(next(iter(rows.values()))) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [[cut(rows[i])[p] for i in sorted(rows)[:size]] for p in range(parts)]

    def nearest(part, book):
        d = [sum((x - y) ** 2 for x, y in zip(part, e, strict=True)) for e in book]
        return d.index(min(d)), min(d)

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in rows.values():
                groups.setdefault(nearest(cut(v)[p], book)[0], []).append(cut(v)[p])
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e], strict=True)] if e in groups else old for e, old in enumerate(book)]
    found = {i: [nearest(part, book) for part, book in zip(cut(v), books, strict=True)] for i, v in rows.items()}
    return {i: ("".join(f"{c:02x}" for c, _ in f), sum(e for _, e in f)) for i, f in found.items()}


def test_codes_match_whole_number_arithmetic(spark):
    # Made-up vectors with ties, negative and large components, and some that can't be used.
    rng = np.random.default_rng(1)
    vectors = {i: v for i, v in enumerate(np.round(rng.normal(size=(300, 8)), 1).tolist(), 5)}
    vectors |= {400: vectors[5], 401: [1000.0] * 8, 402: [-0.001] * 8}
    odd = [(1, None), (2, []), (3, [float("nan")] * 8), (4, [1.0, None] * 4), (500, [float("inf")] * 8), (501, [1.0])]
    table = spark.createDataFrame([(i, v, "old") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, code string").repartition(5)
    books = vector_codes.fit_codebooks(table, parts=4, size=10, rounds=2)
    found = vector_codes.compress(table, books)
    assert found.columns == ["vec_id", "embedding", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == plain_codes(vectors, 4, 10, 2)
    assert vector_codes.fit_codebooks(table.limit(0)) is None


def test_code_query_adds_errors_of_equal_labels(spark, scratch_dir):
    rows = [(i, [i / 7.0] * 16, label) for i, label in enumerate([1, 1, None, None, 2] * 20)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = queries.vector_codes_by_label(spark, scratch_dir).collect()
    sums = Counter()
    for r in found:
        sums[rows[r.vec_id][2]] += r.error
    assert len(found) == 100 and all(r.label_error == sums[rows[r.vec_id][2]] for r in found) and len(set(sums.values())) == 3


def plain_collocations(rows, longest, least, top):
    counts, sizes = {}, Counter()
    for group, text in rows:
        group = "und" if group is None else group
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[group] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(group, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for group, f in counts.items():
        found = []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(a, inside.get(p[i : i + n], 0))
        for p, a in often.items():
            if 100 * inside.get(p, 0) < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(group, i, p.decode(), -a, l, r, sizes[group], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("most_rows", [500_000, 0])
def test_collocations_match_plain_counts(spark, monkeypatch, most_rows):
    """Also if no table is small enough to be sent to all executors."""
    small = collocations.small_side
    monkeypatch.setattr(collocations, "small_side", lambda table: small(table, most_rows))
    rng = random.Random(7)
    rows = [(None, None), ("a", ""), ("a", " \t.\n"), ("b", "x")]
    rows += [(rng.choice(["a", "b", None]), "".join(rng.choice(["N", "o", "é", "New", "york", "city"]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randint(1, 60)))) for _ in range(60)]
    rows += [("a", "to be or not to be")] * 9 + [("b", "z " * 5000)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "lang string, text string, words string")
    found = collocations.find_collocations(docs, F.col("lang"), least=5, top=40).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 4, 5, 40)
    assert collocations.find_collocations(docs.limit(0), F.col("lang")).count() == 0


def test_places_of_the_longest_phrases_are_not_written(spark, monkeypatch):
    written, write = [], collocations.materialize
    monkeypatch.setattr(collocations, "materialize", lambda table: written.append(set(table.columns)) or write(table))
    docs = spark.createDataFrame([("en", "one two three")] * 3, "lang string, text string")
    phrases, _ = collocations.frequent_phrases(docs, F.col("lang"), F.col("text"), 3, 2)
    assert {" ".join(r.words): r.f for r in phrases.collect()}["one two three"] == 3
    assert {"piece", "w2"} <= set().union(*written) and not any({"piece", "w3"} <= columns for columns in written)


def test_places_of_pairs_are_written_once_and_shuffled_once_to_grow(spark, monkeypatch):
    written, write = [], collocations.materialize
    monkeypatch.setattr(collocations, "materialize", lambda table: written.append((set(table.columns), table._jdf.queryExecution().toString())) or write(table))
    docs = spark.createDataFrame([("en", "one two three four")] * 3, "lang string, text string")
    phrases, _ = collocations.frequent_phrases(docs, F.col("lang"), F.col("text"), 4, 2)
    assert {" ".join(r.words): r.f for r in phrases.collect()}["one two three four"] == 3
    assert [sorted(columns) for columns, _ in written if "piece" in columns and "at" in columns] == [
        ["at", "copies", "piece", "w1", "w2"], ["at", "copies", "piece", "w1", "w2", "w3"],
    ]
    grown = next(plan for columns, plan in written if {"piece", "w3"} <= columns)
    assert grown.split("== Physical Plan ==")[1].count("Exchange hashpartitioning") == 1
