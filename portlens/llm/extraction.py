"""Main text of web pages.

A page becomes a flat list of text blocks, broken at block-level tags.  A
decision tree, trained on a small labelled table, tells article from page
furniture by a block's words and link density, those of its neighbours, and
what the page's markup says about the place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portlens.llm.columns import others, unused

#: Where a block stands: inside an element made for furniture; outside the
#: article of a page that marks one; on a page that marks none, or less text
#: than it leaves unmarked; in the article.
FURNITURE, OUTSIDE, UNMARKED, ARTICLE = range(4)
#: Inside an element that only its name calls furniture: so far the same, but an article in it counts.
NAMED_ONLY = -1

FEATURES = ["place", "words", "links", "words_before", "links_before", "words_after", "links_after"]

#: Blocks as they occur on web pages, invented for training: the features and
#: whether the block belongs to the main text.
LABELLED = [
    # Menus, notices and comments, short and long, with and without links.
    (FURNITURE, 1, 1.0, 0, 0.0, 1, 1.0, 0), (FURNITURE, 9, 0.0, 1, 1.0, 8, 0.0, 0), (FURNITURE, 60, 0.0, 80, 0.0, 0, 0.0, 0),
    (FURNITURE, 25, 0.1, 70, 0.0, 30, 0.0, 0), (FURNITURE, 150, 0.0, 90, 0.0, 90, 0.0, 0), (FURNITURE, 4, 0.5, 120, 0.0, 0, 0.0, 0),
    (FURNITURE, 35, 0.0, 35, 0.0, 35, 0.0, 0), (FURNITURE, 2, 0.0, 2, 0.0, 2, 0.0, 0),
    # What surrounds a marked article.
    (OUTSIDE, 3, 0.0, 0, 0.0, 90, 0.0, 0), (OUTSIDE, 40, 0.0, 60, 0.0, 0, 0.0, 0), (OUTSIDE, 12, 0.9, 9, 1.0, 9, 1.0, 0),
    (OUTSIDE, 110, 0.0, 100, 0.0, 50, 0.0, 0), (OUTSIDE, 20, 0.2, 3, 0.0, 70, 0.0, 0), (OUTSIDE, 1, 0.0, 50, 0.0, 1, 0.0, 0),
    # Inside a marked article all is text: headings, one-word paragraphs, lists of links.
    (ARTICLE, 8, 0.0, 6, 0.0, 60, 0.0, 1), (ARTICLE, 1, 0.0, 90, 0.0, 40, 0.0, 1), (ARTICLE, 70, 0.0, 9, 0.0, 2, 0.0, 1),
    (ARTICLE, 5, 1.0, 30, 0.0, 30, 0.0, 1), (ARTICLE, 3, 1.0, 3, 1.0, 3, 1.0, 1), (ARTICLE, 200, 0.1, 0, 0.0, 0, 0.0, 1),
    (ARTICLE, 2, 0.0, 1, 1.0, 1, 1.0, 1), (ARTICLE, 30, 0.6, 4, 0.0, 8, 0.0, 1),
    (ARTICLE, 5, 0.0, 4, 0.0, 3, 0.0, 1), (ARTICLE, 6, 0.0, 0, 0.0, 0, 0.0, 1), (ARTICLE, 4, 0.0, 2, 0.0, 70, 0.0, 1),
    (ARTICLE, 5, 0.2, 5, 0.2, 5, 0.2, 1), (ARTICLE, 40, 0.8, 2, 1.0, 2, 1.0, 1), (ARTICLE, 12, 0.9, 12, 0.9, 12, 0.9, 1),
    (ARTICLE, 1, 1.0, 60, 0.0, 1, 1.0, 1), (ARTICLE, 25, 0.7, 3, 0.0, 0, 0.0, 1),
    # Without marks, long blocks of few links are text, and so are short ones next to them.
    (UNMARKED, 60, 0.0, 50, 0.0, 70, 0.0, 1), (UNMARKED, 45, 0.1, 8, 0.0, 30, 0.0, 1), (UNMARKED, 18, 0.0, 60, 0.0, 40, 0.0, 1),
    (UNMARKED, 6, 0.0, 50, 0.0, 60, 0.0, 1), (UNMARKED, 7, 0.0, 2, 1.0, 80, 0.0, 1), (UNMARKED, 90, 0.0, 3, 1.0, 4, 1.0, 1),
    (UNMARKED, 30, 0.2, 25, 0.1, 2, 0.0, 1), (UNMARKED, 3, 0.0, 40, 0.0, 35, 0.1, 1), (UNMARKED, 120, 0.0, 0, 0.0, 0, 0.0, 1),
    (UNMARKED, 1, 1.0, 1, 1.0, 1, 1.0, 0), (UNMARKED, 3, 1.0, 2, 1.0, 60, 0.0, 0), (UNMARKED, 12, 0.9, 40, 0.0, 10, 0.9, 0),
    (UNMARKED, 40, 0.8, 30, 0.7, 30, 0.8, 0), (UNMARKED, 4, 0.0, 2, 1.0, 3, 1.0, 0), (UNMARKED, 6, 0.0, 5, 0.0, 4, 0.0, 0),
    (UNMARKED, 5, 0.0, 3, 0.0, 0, 0.0, 0), (UNMARKED, 3, 0.0, 3, 0.0, 4, 0.0, 0), (UNMARKED, 1, 0.0, 2, 1.0, 2, 0.0, 0),
    (UNMARKED, 8, 0.0, 6, 0.0, 3, 0.0, 0), (UNMARKED, 2, 0.0, 0, 0.0, 1, 1.0, 0), (UNMARKED, 9, 1.0, 9, 1.0, 9, 1.0, 0),
    (UNMARKED, 5, 0.2, 3, 0.0, 0, 0.0, 0), (UNMARKED, 2, 0.5, 70, 0.0, 3, 1.0, 0), (UNMARKED, 25, 0.7, 60, 0.0, 50, 0.0, 0),
    # Cards that are links as a whole, however long.
    (UNMARKED, 60, 1.0, 0, 0.0, 60, 1.0, 0), (UNMARKED, 60, 1.0, 60, 1.0, 60, 0.0, 0), (UNMARKED, 120, 0.9, 50, 0.0, 70, 0.0, 0),
    (UNMARKED, 45, 0.8, 8, 0.0, 30, 0.0, 0), (UNMARKED, 90, 1.0, 3, 1.0, 4, 1.0, 0),
]

#: Elements that begin and end a text block.
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text of the page.
SILENT = set("head script style noscript template svg math iframe object canvas textarea select button title".split())
FURNITURE_TAGS = set("nav aside footer form menu dialog".split())
#: Names that tell how an element is laid out or what state it is in, not what it is.
STATE_NAMES = re.compile(r"(?:has|no|not|with|without|is|hide|show)[-_].*|.*[-_](?:open|opened|closed|on|off|enabled|disabled|left|right|layout|active|inactive|visible|hidden)")
#: Names of places for readers, whose articles are comments.
READER_NAMES = re.compile(r"(?<![a-z])(?:comments?|disqus|replies|respond)(?![a-z])")
#: Words of class, id and role that name furniture.
FURNITURE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|disqus|footer|gdpr|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promotion|related|replies|respond|search|share|sharing|sidebar|social|"
    r"sponsor|sponsored|subscribe|toolbar|widget)(?![a-z])"
)
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/][^>]*>|<[a-zA-Z/][^>]*\Z""", re.S)
NAMED = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

BLOCKS = "array<struct<text string, words int, linked int, place int>>"


def furniture(name: str, attributes: str, in_article: bool) -> int | None:
    """The place inside an element made for furniture, None for any other element."""
    if name in FURNITURE_TAGS or name == "header" and not in_article:
        return FURNITURE
    if name in ("html", "body", "main") or not any(key in attributes for key in ("class", "id", "role", "CLASS", "ID", "ROLE")):
        return None
    names = [n for value in NAMED.findall(attributes) for n in value.lower().strip("\"'").split() if not STATE_NAMES.fullmatch(n)]
    if any(map(READER_NAMES.search, names)):
        return FURNITURE
    return NAMED_ONLY if any(map(FURNITURE_NAMES.search, names)) else None


def text_blocks(html: str | None) -> list[tuple[str, int, int, int]]:
    """The page's text blocks in order: text, words, words inside links, and place.

    Tags that are never closed end with the element around them.
    """
    blocks: list[tuple[str, int, int, int]] = []
    open_tags: list[tuple[str, int, bool]] = []  # with the place inside each, and whether that is part of a link
    pieces: list[str] = []
    linked, marked, at, html = 0, False, 0, html or ""

    def place() -> int:
        return open_tags[-1][1] if open_tags else UNMARKED

    def end_block() -> None:
        nonlocal linked
        words = "".join(pieces).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), max(place(), FURNITURE)))
        pieces.clear()
        linked = 0

    def close(names: tuple[str, ...], within: set[str]) -> None:
        """Ends the innermost open element of ``names``, unless one of ``within`` lies further in."""
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in names:
                del open_tags[i:]
                return
            if open_tags[i][0] in within:
                return

    while True:
        tag = TAG.search(html, at)
        if text := html[at : tag.start() if tag else len(html)]:
            pieces.append(unescape(text))
            if open_tags and open_tags[-1][2]:
                linked += len(text.split())
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name in BLOCK:
            end_block()
        elif name == "br":
            pieces.append(" ")
        if tag[1]:
            close((name,), set())
        elif name in SILENT and not tag[3].endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*>" + r"|<body\b" * (name == "head"), re.I).search(html, at)
            at = len(html) if not end else end.start() if end[0][1] != "/" else end.end()
        elif name and name not in VOID:
            if name in BLOCK:
                close(("p",), BLOCK - {"p"})
            if name in ("article", "main"):  # never part of these
                close(("nav", "header", "footer"), {"article", "main", "aside", "section", "div"})
            inside = place()
            made_for = furniture(name, tag[3], inside == ARTICLE)
            if made_for is not None:
                inside = FURNITURE if inside == FURNITURE else made_for
            elif name in ("article", "main") and inside != FURNITURE:
                inside, marked = ARTICLE, True
            if name == "a":  # links don't nest, and one without a target is none
                close(("a",), BLOCK)
                in_link = "href" in tag[3].lower()
            else:
                in_link = bool(open_tags) and open_tags[-1][2]
            open_tags.append((name, inside, in_link))
    end_block()
    inside, outside = (sum(w - k for _, w, k, p in blocks if p == kind) for kind in (ARTICLE, UNMARKED))
    if outside > inside:  # the marks are on teasers, so the page counts as one without
        return [(t, w, k, UNMARKED if p == ARTICLE else p) for t, w, k, p in blocks]
    return [(t, w, k, OUTSIDE if marked and p == UNMARKED else p) for t, w, k, p in blocks]


def page_blocks(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    names = ("text", "words", "linked", "place")
    for html in pages:
        yield pd.Series([[dict(zip(names, b, strict=True)) for b in text_blocks(page)] for page in html], dtype=object)


def train_tree(spark: SparkSession, labelled: list[tuple] = LABELLED):
    """The root of a decision tree fitted to ``labelled`` (the features, then 1 for main text)."""
    rows = spark.createDataFrame([tuple(map(float, row)) for row in labelled], [*FEATURES, "label"])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    tree = DecisionTreeClassifier(maxDepth=8, maxBins=64, minInstancesPerNode=1, seed=1).fit(rows)
    return tree._call_java("rootNode")


def decide(node, features: list[Column]) -> Column:
    """The tree's answer for one block as a Spark expression."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction() == 1.0)
    split = node.split()
    left, right = decide(node.leftChild(), features), decide(node.rightChild(), features)
    return F.when(features[split.featureIndex()] <= split.threshold(), left).otherwise(right)


def extract_text(pages: DataFrame, html_col: str = "html", labelled: list[tuple] = LABELLED) -> DataFrame:
    """``pages`` with ``text``, the blocks of the main text joined by one space, and ``n_chars``, its code points.

    White space inside a block becomes one space and character references are
    decoded.  A null or empty page, and one without main text, has an empty
    text.  Broken markup never fails: what can't be read as a tag is text.
    Columns of ``pages`` named ``text`` or ``n_chars`` are replaced.  Each page
    is handled on its own, without a shuffle.
    """
    (blocks,) = unused(pages, "blocks")
    root = train_tree(pages.sparkSession, labelled)

    def is_main(block: Column, i: Column) -> Column:
        def density(b: Column) -> Column:
            return F.coalesce(b["linked"] / b["words"], F.lit(0.0))

        before, after = F.get(F.col(blocks), i - 1), F.get(F.col(blocks), i + 1)
        none = F.lit(0)
        return decide(root, [
            block["place"], block["words"], density(block),
            F.coalesce(before["words"], none), density(before), F.coalesce(after["words"], none), density(after),
        ])

    main = F.transform(F.filter(blocks, is_main), lambda b: b["text"])
    rows = pages.withColumn(blocks, F.pandas_udf(page_blocks, BLOCKS)(html_col))
    text = F.array_join(main, " ")
    return rows.select(*others(pages, ["text", "n_chars"]), text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
