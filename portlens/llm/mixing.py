"""Choice of documents so that a corpus meets target weights per group of sources.

The groups form a tree, for instance domain, language, source.  The token
budget flows from the root to the leaves by weight.  A group that has fewer
tokens than its share gives the rest to its siblings, by their weights; only
what all siblings together can't fill goes up to the siblings of the parent.
A leaf then takes its documents in a seeded random order up to its share, and
begins again when it has used all of them, up to ``max_epochs`` times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlens.llm.columns import others, unused
from portlens.session import materialize

#: Slices of a leaf's random order.  Only the slice in which a leaf's share
#: ends is looked at document by document.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def fill(groups: DataFrame, parents: list[str], budget: str, room: str, weight: str, out: str) -> DataFrame:
    """Splits each parent's ``budget`` among its groups by ``weight``, none above its ``room``.

    Groups are taken in the order in which they would be full.  Each gets the
    lesser of its room and its weighted part of what those before it left.
    """
    order = Window.partitionBy(*parents).orderBy(F.col(room) / F.col(weight), *[c for c in groups.columns if c not in (budget, room, weight)])
    before = F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col(budget) - before) / rest
    # Beyond the first group that isn't filled, the level per weight stays the same.
    ranked = groups.withColumn("level__", F.when(level * F.col(weight) < F.col(room), level))
    steady = F.first("level__", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return ranked.withColumn(out, F.coalesce(steady * F.col(weight), F.col(room))).drop("level__")


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: list[dict[str, float]], budget: float, max_epochs: int
) -> DataFrame:
    """Tokens each leaf may give: ``leaves`` (levels, ``tokens``) with ``share``.

    A value that ``weights`` does not name, null included, weighs as much as the
    lightest one named above 0, or 1 if its level names none.  A value of
    weight 0 is left out with all below it, and its tokens are nobody's room.
    """
    tree = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs))).filter("room > 0")
    for level, named in zip(levels, weights, strict=True):
        tree = tree.filter(~F.coalesce(F.col(level).isin([value for value, weight in named.items() if weight <= 0]), F.lit(False)))
    given = None
    for depth in range(1, len(levels) + 1):
        path, named = levels[:depth], weights[depth - 1]
        weight = reduce(lambda rest, kv: F.when(F.col(path[-1]) == kv[0], F.lit(float(kv[1]))).otherwise(rest), named.items(), F.lit(float(min((w for w in named.values() if w > 0), default=1.0))))
        groups = tree.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        if given is None:
            groups = groups.withColumn("budget", F.lit(float(budget)))
        else:
            same = reduce(lambda a, b: a & b, [groups[c].eqNullSafe(given[c]) for c in path[:-1]])
            groups = groups.join(given, same).select(groups["*"], given["share"].alias("budget"))
        given = materialize(fill(groups, path[:-1], "budget", "room", "weight", "share").select(*path, "share"))
    same = reduce(lambda a, b: a & b, [leaves[c].eqNullSafe(given[c]) for c in levels])
    return leaves.join(given, same).select(leaves["*"], "share")


def mix_to_weights(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: list[dict[str, float]],
    budget_share: float = 0.8,
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The chosen documents with ``epochs`` (how often each is used) and ``tokens`` (its words).

    ``levels`` names the tree's levels from the top, ``weights`` holds the
    target weights of each level's values.  The budget is ``budget_share`` of
    all tokens.  A leaf's last epoch ends with the document that reaches its
    share.  Documents without words use no budget and are left out; rows that
    are equal in ``id_col`` share their place in the order and are taken or
    left together.  Null is a value of its own in any level.  An empty table
    gives an empty result.  Columns of ``docs`` named ``epochs`` or ``tokens``
    are replaced.

    The order within a leaf is that of a hash of the id.  A document's place is
    thus known from its own row, and the choice is a comparison with the one
    hash at which its leaf's share ends: the texts are never shuffled.
    """
    kept = others(docs, ["epochs", "tokens"])
    spot = F.xxhash64(F.col(id_col), F.lit(seed))
    names = list(levels)
    slim = materialize(
        docs.select(*[e.alias(n) for n, e in levels.items()], spot.alias("spot"), word_count(F.col(text_col)).alias("tokens")).filter("tokens > 0")
    )
    # 64-bit hashes in order, cut into slices of equal width.
    piece = F.floor((F.col("spot") / F.lit(2.0**64) + 0.5) * SLICES)
    slices = materialize(slim.groupBy(*names, piece.alias("piece")).agg(F.sum("tokens").alias("tokens")))
    leaves = materialize(slices.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = leaf_budgets(leaves, names, weights, total * budget_share, max_epochs)
    # Whole epochs, and how many tokens the one begun last still gives.
    full = F.floor(F.col("share") / F.col("tokens") + 1e-9)
    rest = F.col("share") - full * F.col("tokens")
    shares = materialize(shares.select(*names, full.cast("int").alias("full"), F.when(rest >= 0.5, rest).otherwise(0.0).alias("rest")))

    def same(a: DataFrame, b: DataFrame) -> Column:
        return reduce(lambda x, y: x & y, [a[n].eqNullSafe(b[n]) for n in names])

    run = Window.partitionBy(*names).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    passed = slices.withColumn("before", F.coalesce(F.sum("tokens").over(run), F.lit(0)))
    last = materialize(
        passed.join(shares, same(passed, shares))
        .filter("before < rest and before + tokens >= rest")
        .select(*[passed[n] for n in names], "piece", "before", "rest")
    )
    within = slim.withColumn("piece", piece)
    within = within.join(last, same(within, last) & (within["piece"] == last["piece"])).select(*[within[n] for n in names], "spot", within["tokens"], "before", "rest")
    sums = Window.partitionBy(*names).orderBy("spot").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("before") + F.sum("tokens").over(sums)
    ends = within.withColumn("reached", reached).filter("reached >= rest - 1e-6").groupBy(*names).agg(F.min("spot").alias("end"))
    plan = materialize(shares.join(ends, same(shares, ends), "left").select(*[shares[n] for n in names], "full", "end"))

    own = unused(docs, *[f"level_{n}" for n in names], "spot", "words")
    marked = docs.select(*kept, *[e.alias(o) for o, e in zip(own, levels.values(), strict=False)], spot.alias(own[-2]), word_count(F.col(text_col)).alias(own[-1]))
    plan = plan.select(*[F.col(n).alias(f"plan_{i}") for i, n in enumerate(names)], F.col("full").alias("plan_full"), F.col("end").alias("plan_end"))
    match = reduce(lambda x, y: x & y, [marked[o].eqNullSafe(plan[f"plan_{i}"]) for i, o in enumerate(own[:-2])])
    epochs = plan["plan_full"] + F.when(marked[own[-2]] <= plan["plan_end"], 1).otherwise(0)
    return (
        marked.join(plan, match)
        .select(*[marked[k] for k in kept], epochs.cast("int").alias("epochs"), marked[own[-1]].alias("tokens"))
        .filter("epochs > 0 and tokens > 0")
    )
