"""Mixing sources to target weights within a token budget.

Documents hang on the leaves of a tree, for example domain, language and source. The budget
is passed down the tree: children share their parent's part by weight, but none gets more
than its documents can give in the allowed number of epochs. What a child cannot use goes to
its siblings first; only what a whole family cannot use reaches the family's own siblings.
Each leaf then takes whole epochs and, for the rest of its part, the beginning of one more
epoch in a seeded order.

Only counts and cut-off values per leaf are computed and moved. The texts are filtered where
they are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.llm.stored import stored

#: A word is a run without ASCII white space; words measure the length of a text.
WORD = r"[^\x20\x09-\x0D]+"


def _weight(column: str, weights: Mapping[str, float]) -> Column:
    """The weight of a node by its name; 1 unless ``weights`` names it."""
    out = F.lit(1.0)
    for name, weight in weights.items():
        out = F.when(F.col(column) == name, float(weight)).otherwise(out)
    return out


def share_among_siblings(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """``nodes`` (budget, capacity, weight, ...) with ``part``, each node's part of its parent's budget.

    Siblings get parts in proportion to their weights, except those whose capacity is
    smaller: they get their capacity, and the others share what is left. Sorted by capacity
    per weight, the full ones come first, so running sums find them in one pass.
    """
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = family.orderBy("ratio", "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    level = F.when(F.sum("weight").over(after) > 0, left / F.sum("weight").over(after)).otherwise(F.lit(0.0))
    return (
        nodes.withColumn("ratio", ratio)
        .withColumn("level", level)
        .withColumn("full", F.col("ratio") <= F.col("level"))
        .withColumn("rate", F.min(F.when(~F.col("full"), F.struct("ratio", "node", "level"))).over(family)["level"])
        .withColumn("part", F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * F.col("rate")))
        .drop("ratio", "level", "full", "rate")
    )


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column, epochs: int
) -> DataFrame:
    """(levels, tokens, part): the tokens that each leaf of ``leaves`` (levels, tokens) contributes."""
    tree = leaves.withColumn("part", budget)
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        nodes = tree.groupBy(*path).agg(
            (F.sum("tokens") * float(epochs)).alias("capacity"), F.first("part").alias("budget")
        )
        nodes = nodes.withColumns({"weight": _weight(level, weights.get(level, {})), "node": F.col(level)})
        nodes = share_among_siblings(nodes, levels[:depth]).select(*(F.col(c).alias(f"_{c}") for c in [*path, "part"]))
        same = [tree[c].eqNullSafe(nodes[f"_{c}"]) for c in path]
        tree = tree.join(nodes, same).select(*levels, "tokens", F.col("_part").alias("part"))
    return tree


def _drawn(seed: int, epoch: Column) -> Column:
    """A document's place in the seeded order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("doc_id"))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, str],
    weights: Mapping[str, Mapping[str, float]],
    share: float,
    epochs: int = 4,
    seed: int = 17,
) -> DataFrame:
    """``docs`` mixed to target weights: each document once per epoch that includes it.

    ``levels`` names the levels of the tree from the top, each with the SQL expression that
    gives a document's node. ``weights[level][node]`` is a node's weight among its
    siblings, 1 if not given. ``share`` is the budget as a part of all tokens, above 1 to
    repeat documents, at most ``epochs`` times each. Tokens are counted as words.

    All columns of ``docs`` are returned, with ``epoch`` (from 1) and ``n_tokens``, which
    replace input columns of these names. A leaf never exceeds its part; it stays below by
    less than the next document in its order. A null node is a node of its own, and rows
    with equal doc_id are taken together. Documents without words cost nothing and join
    every epoch that their place in the order reaches.
    """
    names = [f"mix_level_{k}" for k in range(len(levels))]
    by_name = {name: weights.get(level, {}) for name, level in zip(names, levels)}
    tokens = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    placed = docs.drop("epoch", "n_tokens").withColumns(dict(zip(names, map(F.expr, levels.values())))).withColumn("n_tokens", tokens)
    sizes = stored(placed.select(*names, "doc_id", F.col("n_tokens").alias("tokens")), "mix-sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budget = F.lit(float(share)) * F.sum("tokens").over(Window.partitionBy(F.lit(0)))  # one row per leaf
    parts = leaf_budgets(leaves, names, by_name, budget, epochs).withColumns(
        {"whole": F.when(F.col("tokens") > 0, F.least(F.floor(F.col("part") / F.col("tokens") + 1e-9), F.lit(epochs))).otherwise(1)}
    )
    parts = parts.withColumn("rest", F.greatest(F.lit(0.0), F.col("part") - F.col("whole") * F.col("tokens")))
    parts = stored(parts, "mix-parts")
    cuts = stored(_cut_offs(sizes, parts, names, seed), "mix-cuts")
    same = [placed[c].eqNullSafe(cuts[f"_{c}"]) for c in names]
    extra = (F.col("_last").isNotNull() & (_drawn(seed, F.col("_whole") + 1) <= F.col("_last"))).cast("int")
    return (
        placed.join(cuts, same)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_whole").cast("int") + extra)))
        .filter("epoch > 0")
        .drop(*names, *cuts.columns)
    )


def _cut_offs(sizes: DataFrame, parts: DataFrame, names: Sequence[str], seed: int) -> DataFrame:
    """Per leaf: how many whole epochs it gives and the last place taken in the next epoch.

    The order is cut into 4096 equal ranges. Sums per range find the one in which the part
    runs out, and only that range's documents are put in order, so that a leaf with a third
    of all documents is never sorted as a whole.
    """
    leaf = [f"_{c}" for c in names]
    known = parts.select(*(F.col(c).alias(f"_{c}") for c in names), F.col("whole").alias("_whole"), F.col("rest").alias("_rest"))
    same = [sizes[c].eqNullSafe(known[f"_{c}"]) for c in names]
    drawn = (
        sizes.join(known.filter("_rest > 0"), same)
        .withColumn("place", _drawn(seed, F.col("_whole") + 1))
        .select(*leaf, "_rest", "place", "tokens", F.shiftright("place", 52).alias("range"))
    )
    ranges = drawn.groupBy(*leaf, "_rest", "range").agg(F.sum("tokens").alias("tokens"), F.max("place").alias("last"))
    upto = Window.partitionBy(*leaf).orderBy("range")
    ranges = ranges.withColumn("sum", F.sum("tokens").over(upto))
    taken = ranges.filter("sum <= _rest").groupBy(*leaf).agg(F.max("last").alias("last"))
    broken = ranges.filter("sum > _rest and sum - tokens <= _rest").select(
        *(F.col(c).alias(f"{c}_") for c in leaf), F.col("range").alias("range_"), (F.col("sum") - F.col("tokens")).alias("before")
    )
    inside = drawn.join(broken, [drawn[c].eqNullSafe(broken[f"{c}_"]) for c in leaf] + [drawn["range"] == broken["range_"]])
    running = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    partly = inside.withColumn("sum", F.col("before") + running).filter("sum <= _rest").groupBy(*leaf).agg(F.max("place").alias("last"))
    lasts = taken.unionByName(partly).groupBy(*leaf).agg(F.max("last").alias("_last"))
    lasts = lasts.select(*(F.col(c).alias(f"{c}_") for c in leaf), "_last")
    return known.join(lasts, [known[c].eqNullSafe(lasts[f"{c}_"]) for c in leaf], "left").select(*leaf, "_whole", "_last")
