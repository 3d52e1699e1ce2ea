"""Traversals of the indexed link graph: hop distances, weakly connected components, and the bow tie.

Both iterate with joins and aggregates over the pre-partitioned edges, and every round
is written out so the lineage never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.operators.ranking import IndexedGraph
from crawlscope.session import checkpointed, scratch_path, write_new


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once to a new ``path`` and read back."""
    write_new(df, path)
    return df.sparkSession.read.parquet(path)


def levels_from(edges: DataFrame, start: DataFrame) -> DataFrame:
    """(vid, hops): least number of ``edges`` (src, dst) from any vertex of ``start`` (vid).

    Breadth-first: a round expands only the newest level and keeps targets not yet
    reached, so each edge is followed at most once over the whole run. Each level is
    written once as its own ``hops=k`` folder; the reached set is read back from all of
    them, so nothing already reached is rewritten.
    """
    spark = edges.sparkSession
    levels = f"{scratch_path(spark, 'hops')}/levels"
    front = written(start.select("vid"), f"{levels}/hops=0")
    k = 0
    while not front.isEmpty():
        k += 1
        reached = spark.read.parquet(levels).select("vid")
        nxt = (
            edges.join(front.select(F.col("vid").alias("src")), "src")
            .select(F.col("dst").alias("vid"))
            .distinct()
            .join(reached, "vid", "left_anti")
        )
        front = written(nxt, f"{levels}/hops={k}")
    return spark.read.parquet(levels).select("vid", F.col("hops").cast("int").alias("hops"))


def link_hops(graph: IndexedGraph, start_url: str) -> DataFrame:
    """(vid, hops): least number of links from ``start_url`` to every reachable vertex."""
    start = graph.vertices.filter(F.col("url") == start_url)
    return levels_from(graph.edges.select("src", "dst"), start)


def undirected(pairs: DataFrame) -> DataFrame:
    """Distinct undirected edges (u, v) with u < v from (a, b) pairs; self-links dropped."""
    return (
        pairs.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
        .distinct()
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour of a vertex that is greater than it to the least vertex
    of its closed neighbourhood."""
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    out = both.filter(F.col("y") > F.col("x")).join(least, "x")
    return undirected(out.select(F.col("m").alias("a"), F.col("y").alias("b")))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a vertex and all its smaller neighbours to the least of them."""
    least = edges.groupBy("v").agg(F.min("u").alias("m"))
    neighbours = edges.join(least, "v").select(F.col("m").alias("a"), F.col("u").alias("b"))
    centre = least.select(F.col("m").alias("a"), F.col("v").alias("b"))
    return undirected(neighbours.unionByName(centre))


def is_star_forest(edges: DataFrame) -> bool:
    """True when every vertex is either a centre or a leaf with exactly one centre."""
    roles = edges.select(F.col("u").alias("n"), F.lit(0).alias("leaf")).unionByName(
        edges.select(F.col("v").alias("n"), F.lit(1).alias("leaf"))
    )
    counts = roles.groupBy("n").agg(F.sum("leaf").alias("l"), F.count(F.lit(1)).alias("c"))
    return counts.filter((F.col("l") > 1) | ((F.col("l") == 1) & (F.col("c") > 1))).isEmpty()


def linked_groups(pairs: DataFrame) -> DataFrame:
    """(vid, component): every vertex of ``pairs`` (a, b) that can reach a smaller one, with the smallest it reaches.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) over the undirected pairs until every component
    is a star around its least vertex; that takes O(log^2 n) rounds rather than one per
    link on the longest shortest path. Every round keeps at most as many pairs as there
    were and is written out, so the lineage never grows.
    """
    store = scratch_path(pairs.sparkSession, "components")
    edges = written(undirected(pairs), f"{store}/edges=0")
    k = 0
    while not is_star_forest(edges):
        k += 1
        larger = written(large_star(edges), f"{store}/large={k}")
        edges = written(small_star(larger), f"{store}/edges={k}")
    return edges.select(F.col("v").alias("vid"), F.col("u").alias("component"))


def link_components(graph: IndexedGraph) -> DataFrame:
    """(vid, component): the smallest vid in each weakly connected component.

    Vertex numbers follow URL byte order, so the smallest vid is the smallest URL.
    """
    centres = linked_groups(graph.edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return checkpointed(graph.vertices.select("vid").join(centres, "vid", "left").select(
        "vid", F.coalesce("component", "vid").alias("component")
    ))


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _greatest_sources(edges: DataFrame, turn: int) -> DataFrame:
    """(vid, own, colour): each vertex with its number of this turn and the greatest that reaches it.

    The numbers are hashes of the vertex and the turn, which differ between vertices, so each
    turn looks at the graph in a new random order. Only vertices whose colour has just changed
    pass it on.
    """
    store = scratch_path(edges.sparkSession, "colours")
    own = F.xxhash64(F.lit(turn), "vid")
    vids = edges.select(F.col("src").alias("vid")).union(edges.select("dst")).distinct()
    state = written(vids.select("vid", own.alias("own"), own.alias("colour"), F.lit(True).alias("changed")), f"{store}/0")
    k = 0
    while not state.filter("changed").isEmpty():
        k += 1
        senders = state.filter("changed").select(F.col("vid").alias("src"), "colour")
        offers = edges.join(senders, "src").groupBy(F.col("dst").alias("vid")).agg(F.max("colour").alias("offer"))
        better = F.coalesce(F.col("offer") > F.col("colour"), F.lit(False))
        state = written(
            state.join(offers, "vid", "left").select(
                "vid", "own", F.greatest("colour", "offer").alias("colour"), better.alias("changed")
            ),
            f"{store}/{k}",
        )
    return state.select("vid", "own", "colour")


def largest_strong_group(graph: IndexedGraph) -> DataFrame:
    """(vid): the most vertices that all reach each other; of equal groups, the one with the smallest URL.

    Each turn colours every vertex with the greatest number that reaches it. The vertices of
    one colour that lead back to the owner of that number form a strong group (Orzan, "On
    Distributed Verification and Verified Distribution", 2004), and no group spans two colours.
    Groups found are taken out, and so are colours with fewer vertices left than the largest
    group so far, as it cannot be beaten there. As the numbers are random, few turns are needed.
    """
    spark = graph.vertices.sparkSession
    store = scratch_path(spark, "strong-groups")
    core = graph.vertices.agg(F.min("vid").alias("vid")).filter("vid is not null")
    size, least = 1, None
    edges = written(graph.edges.filter("src <> dst").select("src", "dst"), f"{store}/edges=0")
    turn = 0
    while True:
        turn += 1
        # A vertex without links in both directions is a group by itself.
        edges = edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi").join(
            edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"
        )
        edges = written(edges.select("src", "dst"), f"{store}/trimmed={turn}")
        if edges.isEmpty():
            return core
        colours = _greatest_sources(edges, turn)
        ends = colours.select("vid", "colour")
        inside = edges.join(ends.toDF("src", "colour"), "src").join(ends.toDF("dst", "colour"), ["dst", "colour"])
        inside = written(inside.select("src", "dst", "colour"), f"{store}/inside={turn}")
        back = levels_from(_reversed(inside), colours.filter("own = colour"))
        members = written(ends.join(back, "vid").select("vid", "colour"), f"{store}/members={turn}")
        groups = members.groupBy("colour").agg(F.count(F.lit(1)).alias("n"), F.min("vid").alias("least"))
        top = groups.orderBy(F.desc("n"), "least").first()
        if top.n > size or (top.n == size and least is not None and top.least < least):
            size, least = top.n, top.least
            core = members.filter(F.col("colour") == top.colour).select("vid")
        left = ends.join(members.select("vid"), "vid", "left_anti")
        open_colours = left.groupBy("colour").count().filter(F.col("count") >= size).select("colour")
        left = left.join(open_colours, "colour", "left_semi").select("vid")
        edges = inside.join(left.toDF("src"), "src", "left_semi").join(left.toDF("dst"), "dst", "left_semi")


def bow_tie(graph: IndexedGraph) -> DataFrame:
    """(vid, part): ``core`` for the largest strong group, ``in`` for vertices that lead into it,
    ``out`` for those that it leads to, ``other`` for the rest."""
    core = largest_strong_group(graph)
    edges = graph.edges.select("src", "dst")
    after = levels_from(edges, core).select("vid", (F.col("hops") == 0).alias("core"))
    before = levels_from(_reversed(edges), core).select("vid", F.lit(True).alias("before"))
    part = (
        F.when(F.col("core"), "core").when(F.col("before"), "in").when(F.col("core").isNotNull(), "out").otherwise("other")
    )
    return graph.vertices.select("vid").join(after, "vid", "left").join(before, "vid", "left").select("vid", part.alias("part"))
