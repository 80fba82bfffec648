"""Operators on pages, URLs and vectors."""

import numpy as np
from pyspark.sql import functions as F

from portlens.llm import extraction, hamming_index, url_rules


def test_main_text_without_page_furniture(spark):
    # Made-up pages with broken markup, comments of readers, and no article mark.
    long = "word " * 60
    pages = {
        "<head><title>No</title></head><nav><a href=x>Home</a></nav><article><h1>T&amp;c</h1><p><b>One<br><p>two  <i>t</i>hree</p><aside>ad</aside></article><footer>f</footer>": "T&c One two three",
        f"<div class='menu'><a href=x>a</a></div><div><p>{long}</p><p>{long}</p></div><div id=comments><p>{long}</p></div>": f"{long}{long}".strip(),
        f"<a href=x><div><div><div><div><p>{long}</p><p>{long}</p></div></div></div></div></a><div><p>{long}</p></div>": long.strip(),
        f"<article><a href=x>Teaser</a></article><article><a href=y>Another</a> new</article><div><p>{long}</p><p>{long}</p></div>": f"{long}{long}".strip(),
        "<script>var a='<p>no</p>'</script><style>p{}</style><article>yes</article": "yes",
        "": "",
        None: "",
    }
    rows = spark.createDataFrame([(h, "old") for h in pages], "html string, text string")
    found = {r.html: (r.text, r.n_chars) for r in extraction.extract_text(rows).collect()}
    assert found == {h: (t, len(t)) for h, t in pages.items()}


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("a.example.net", "/", "allow"), ("org", "/", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://NET/": "net/", "http://b.example.net/en/1": "example.net/en/", "http://b.example.net/en/x1?q": "example.net/en/x",
        "http://c.a.example.net/en/x": "a.example.net/", "http://ba.example.net/de": "net/", "http://net": None, "http://example.com/": None,
        "http://my-org/": None, "no url": None, None: None, "https://x.org/a#b": "org/",
    }
    pages = spark.createDataFrame([(u, "z") for u in urls] * 2, "url string, path string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls) and all(r.rule == urls[r.url] for r in found)
    assert {r.verdict for r in found if r.rule is None} == {"allow"}
    assert url_rules.judge_urls(pages, rules.limit(0)).filter("rule is not null").count() == 0


def test_nearest_vectors_are_found(spark):
    rows = np.random.default_rng(0).normal(size=(600, 16))
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None] * 8), (1004, [1.0])]
    vectors = spark.createDataFrame([*enumerate(rows.tolist()), *odd], "vec_id long, embedding array<double>")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    found = hamming_index.search(queries, vectors, neighbours=10, rows_per_block=200).collect()
    truth = {(q, int(v)) for q in range(0, 600, 20) for v in [i for i in np.argsort(-(rows @ rows[q])) if i != q][:10]}
    assert len(found) == 300 and len(truth & {(r.query_id, r.vec_id) for r in found}) >= 270
    assert all(abs(r.score - rows[r.query_id] @ rows[r.vec_id]) < 1e-9 for r in found)
    assert hamming_index.search(queries, vectors.limit(0)).count() == 0
