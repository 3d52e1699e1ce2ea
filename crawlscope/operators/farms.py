"""Link farms: groups of pages that link to nearly the same URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.operators.ranking import IndexedGraph
from crawlscope.operators.traversal import linked_groups
from crawlscope.session import checkpointed


def _rarest_first(lists: DataFrame) -> DataFrame:
    """(vid, targets) with the targets that fewest lists hold at the front."""
    links = lists.select("vid", F.explode("targets").alias("dst"))
    holders = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    ordered = links.join(holders, "dst").groupBy("vid").agg(F.sort_array(F.collect_list(F.struct("n", "dst"))).alias("t"))
    return ordered.select("vid", F.col("t.dst").alias("targets"))


def _level(size: Column) -> Column:
    """The size with all but its four leading binary digits set to zero: eight levels from each power of two to the next."""
    low = F.greatest(F.length(F.bin(size)) - 4, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size.cast("long"), low), low)


def _shared_keys(sets: DataFrame, part: int, whole: int) -> DataFrame:
    """(target, low, high, vid, is_low, is_high): keys of which two alike sets have at least one in common.

    Alike sets of s and t targets share at least ``part * (s + t) / (part + whole)``, rounded up to n. In any
    fixed order, the first s - n + 1 targets of one and the first t - n + 1 of the other then have
    one in common. As n depends on both sizes, a set has keys for every level of size that a partner
    can have. Rare targets come first, so the links that a whole site repeats are seldom keys.
    """
    size = F.size("targets")
    least = F.ceil(part * size / whole)
    levels = F.array_distinct(F.transform(F.sequence(least, F.floor(whole * size / part)), _level))
    needed = F.ceil(part * (F.col("size") + F.greatest("level", "least")) / (part + whole))
    keys = (
        sets.select("vid", "targets", size.alias("size"), least.alias("least"), F.explode(levels).alias("level"))
        .withColumn("own", _level(F.col("size")))
        .withColumn("first", F.slice("targets", F.lit(1), (F.col("size") - needed + 1).cast("int")))
    )
    return keys.select(
        F.explode("first").alias("target"), F.least("own", "level").alias("low"), F.greatest("own", "level").alias("high"),
        "vid", (F.col("own") <= F.col("level")).alias("is_low"), (F.col("own") >= F.col("level")).alias("is_high"),
    )


def _alike(pairs: DataFrame, sets: DataFrame, part: int, whole: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``part / whole`` of their targets."""
    both = pairs.distinct().join(sets.toDF("a", "targets_a"), "a").join(sets.toDF("b", "targets_b"), "b")
    shared = F.size(F.array_intersect("targets_a", "targets_b"))
    return both.filter(shared * (part + whole) >= part * (F.size("targets_a") + F.size("targets_b"))).select("a", "b")


def link_farms(graph: IndexedGraph, part: int = 4, whole: int = 5) -> DataFrame:
    """(vid, farm, targets): crawled pages in a chain of pages that share at least part/whole of their link targets.

    ``farm`` is the smallest vid of the group and ``targets`` the page's number of distinct targets.
    Pages outside any group have no row.

    Pages with equal targets are joined by a digest and compared once. The rest meet under shared
    keys, in two steps. First each set is compared with one other per key, which already
    joins pages made from one template. Then sets under one key are compared if they are still
    in different groups. So a farm of n pages costs about n comparisons, not n squared; what is
    left are sets that look alike by their rarest targets but are not.
    """
    pages = graph.vertices.filter("doc_id >= 0").select(F.col("vid").alias("src"))
    lists = graph.edges.join(pages, "src", "left_semi").groupBy(F.col("src").alias("vid")).agg(
        F.sort_array(F.collect_set("dst")).alias("targets")
    )
    digest = F.sha2(F.array_join(F.col("targets").cast("array<string>"), ","), 256)
    lists = checkpointed(lists.withColumn("digest", digest))
    firsts = checkpointed(lists.groupBy("digest").agg(F.min("vid").alias("first")))
    sets = lists.join(firsts.select(F.col("first").alias("vid")), "vid", "left_semi").select("vid", "targets")
    sets = checkpointed(_rarest_first(sets))

    keys = checkpointed(_shared_keys(sets, part, whole))
    key = ["target", "low", "high"]
    least = lambda role: F.min(F.when(F.col(role), F.col("vid")))
    heads = keys.groupBy(key).agg(least("is_low").alias("a_low"), least("is_high").alias("a_high"), F.count(F.lit(1)).alias("n"))
    partner = F.explode(F.array(F.when(F.col("is_high"), F.col("a_low")), F.when(F.col("is_low"), F.col("a_high"))))
    stars = keys.join(heads.filter("n > 1"), key).select(F.col("vid").alias("b"), partner.alias("a")).filter("a <> b")
    links = checkpointed(_alike(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), sets, part, whole))

    groups = linked_groups(links)
    grouped = keys.join(groups, "vid", "left").withColumn("component", F.coalesce("component", "vid"))
    grouped = checkpointed(grouped)
    mixed = grouped.groupBy(key).agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y").select(key)
    open_keys = grouped.join(mixed, key, "left_semi")
    low = open_keys.filter("is_low").select(*key, F.col("vid").alias("a"), F.col("component").alias("group_a"))
    high = open_keys.filter("is_high").select(*key, F.col("vid").alias("b"), F.col("component").alias("group_b"))
    rest = low.join(high, key).filter("group_a <> group_b and (low < high or a < b)").select("a", "b")
    groups = linked_groups(links.unionByName(_alike(rest, sets, part, whole)))

    farms = lists.join(firsts, "digest").select("vid", F.size("targets").cast("long").alias("targets"), "first")
    farms = farms.join(groups.withColumnRenamed("vid", "first"), "first", "left").select(
        "vid", F.coalesce("component", "first").alias("farm"), "targets"
    )
    farms = checkpointed(farms)
    several = farms.groupBy("farm").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("farm")
    return farms.join(several, "farm", "left_semi").select("vid", "farm", "targets")
