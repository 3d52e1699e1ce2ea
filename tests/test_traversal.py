"""Hop distances and weakly connected components on graphs built here, against brute force."""

import collections
import random

from pyspark.sql import functions as F

from crawlscope.operators import ranking as R
from crawlscope.operators import traversal as TR


def make_graph(spark, urls, edges):
    weights = collections.Counter(edges)
    out = collections.Counter()
    for (s, _), w in weights.items():
        out[s] += w
    nodes = spark.createDataFrame(
        [(u, i, out[u]) for i, u in enumerate(urls)], "url string, doc_id bigint, out_degree bigint"
    )
    w = spark.createDataFrame([(s, d, n) for (s, d), n in weights.items()], "src string, dst string, weight bigint")
    return R.index_graph(nodes, w)


def union_find(urls, edges):
    parent = {u: u for u in urls}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {u: find(u) for u in urls}


def bfs(edges, start):
    adj = collections.defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    dist, front = {start: 0}, [start]
    while front:
        nxt = []
        for u in front:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        front = nxt
    return dist


def chain_ring_and_isolated(length, seed=7):
    """A chain with shuffled names, a ring with a chord, self-links and repeats, two lone pages."""
    chain = [f"http://c.example/{i:04d}" for i in range(length)]
    random.Random(seed).shuffle(chain)
    edges = [(chain[i], chain[i + 1]) for i in range(len(chain) - 1)]
    ring = [f"http://r.example/{i}" for i in range(12)]
    edges += [(ring[i], ring[(i + 1) % len(ring)]) for i in range(len(ring))]
    edges += [(ring[0], ring[0]), (ring[3], ring[5]), (ring[3], ring[5])]
    lonely = ["http://z.example/", "http://a.example/"]
    return chain, chain + ring + lonely, edges


def test_components_of_long_chain(spark):
    _, urls, edges = chain_ring_and_isolated(300)
    g = make_graph(spark, urls, edges)
    got = {r.url: r.component for r in _component_urls(g)}
    assert got == union_find(urls, edges)
    assert got["http://z.example/"] == "http://z.example/"


def test_hops_along_chain(spark):
    chain, urls, edges = chain_ring_and_isolated(25)
    g = make_graph(spark, urls, edges)
    got = {r.url: r.hops for r in R.with_urls(g, TR.link_hops(g, chain[0])).collect()}
    assert got == bfs(edges, chain[0])
    assert max(got.values()) == len(chain) - 1
    ring_start = {r.url: r.hops for r in R.with_urls(g, TR.link_hops(g, "http://r.example/3")).collect()}
    assert ring_start == bfs(edges, "http://r.example/3")


def test_hops_from_unknown_start_is_empty(spark):
    g = make_graph(spark, ["http://a.example/", "http://b.example/"], [("http://a.example/", "http://b.example/")])
    assert TR.link_hops(g, "http://nowhere.example/").count() == 0


def test_star_forest_check(spark):
    star = spark.createDataFrame([(1, 2), (1, 3), (5, 6)], "u long, v long")
    assert TR.is_star_forest(star)
    path = spark.createDataFrame([(1, 2), (2, 3)], "u long, v long")
    assert not TR.is_star_forest(path)
    two_centres = spark.createDataFrame([(1, 3), (2, 3)], "u long, v long")
    assert not TR.is_star_forest(two_centres)


def _component_urls(g):
    labels = TR.link_components(g)
    names = g.vertices.select(F.col("vid").alias("component"), F.col("url").alias("name"))
    return R.with_urls(g, labels).join(names, "component").select("url", F.col("name").alias("component")).collect()


def brute_bow_tie(urls, edges):
    reach = {u: set(bfs(edges, u)) for u in urls}
    groups = {frozenset(v for v in reach[u] if u in reach[v]) for u in urls}
    core = min(groups, key=lambda g: (-len(g), min(g)))
    one = next(iter(core))
    part = lambda u: "core" if u in core else "in" if one in reach[u] else "out" if u in reach[one] else "other"
    return {u: part(u) for u in urls}


def test_bow_tie_of_random_graphs(spark):
    for seed, links in ((1, 14), (2, 26), (3, 34)):
        r = random.Random(seed)
        urls = [f"http://n.example/{i:02d}" for i in range(24)]
        edges = [(r.choice(urls), r.choice(urls)) for _ in range(links)]
        g = make_graph(spark, urls, edges)
        got = {x.url: x.part for x in R.with_urls(g, TR.bow_tie(g)).collect()}
        assert got == brute_bow_tie(urls, edges), seed


def test_bow_tie_takes_the_smaller_url_of_equal_cores(spark):
    a, b, c, d, e = (f"http://{x}.example/" for x in "abcde")
    g = make_graph(spark, [a, b, c, d, e], [(d, e), (e, d), (b, c), (c, b), (c, d), (a, a)])
    got = {x.url: x.part for x in R.with_urls(g, TR.bow_tie(g)).collect()}
    assert got == {a: "other", b: "core", c: "core", d: "out", e: "out"}
    lines = make_graph(spark, [a, b, c], [(b, a), (a, c)])
    assert {x.url: x.part for x in R.with_urls(lines, TR.bow_tie(lines)).collect()} == {a: "core", b: "in", c: "out"}
    assert TR.bow_tie(make_graph(spark, [a], [(a, a)])).count() == 1
