"""Link graph, PageRank and HITS on a three-page crawl with known scores."""

import os
from glob import glob
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from crawlscope.operators import ranking as R
from crawlscope.plans import jobs
from crawlscope.plans.crawl import crawl_stages
from crawlscope.session import checkpoint_root
from tests.conftest import crawl_tables

A, B, C, D = "http://a.com", "http://a.com/b", "http://a.com/dir/c", "http://a.com/d"

PAGES = [
    (1, "https://www.a.com/", '<a href="/b">1</a><a href="https://www.a.com/b/">2</a><a href="dir/c">3</a>'),
    (2, "http://a.com/b", "<A HREF='/dir/c'>1</A><!-- <a href=\"/no\"> --><a name=\"x\"></a><a href=\"javascript:f()\">2</a>"),
    (3, "http://a.com/dir/c", '<a href="/">1</a><a href="d">2</a>'),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return crawl_tables(tmp_path_factory.mktemp("abc"), PAGES)


def by_url(df, *cols):
    return {r["url"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_links_of_small_crawl(spark, tables):
    links = jobs.extract_links(spark, tables).orderBy("doc_id", "pos").collect()
    assert [(r.src, r.dst) for r in links] == [(A, B), (A, B), (A, C), (B, C), (C, A), (C, D)]
    assert [r.pos for r in links] == [0, 1, 2, 0, 0, 1]
    assert [r.url for r in jobs.frontier(spark, tables).collect()] == [D]


def test_totals(spark, tables):
    assert jobs.rank_report_totals(spark, tables).first().asDict() == {"total_nodes": 4, "total_leaves": 1}
    assert jobs.hits_report_totals(spark, tables).first().asDict() == {"total_nodes": 4, "total_leaves": 1}


@pytest.mark.parametrize(
    "rounds,expected",
    [
        (1, {A: 0.7875, B: 0.9291667, C: 1.4958333, D: 0.7875}),
        (2, {A: 0.9530729, B: 0.7635937, C: 1.3302604, D: 0.9530729}),
        (7, {A: 0.9035210, B: 0.8574282, C: 1.3355297, D: 0.9035210}),
    ],
)
def test_pagerank_scores(spark, tables, rounds, expected):
    g = crawl_stages(spark, tables).indexed
    got = by_url(R.with_urls(g, R.pagerank(g, rounds)), "rank")
    assert set(got) == set(expected)
    for url, want in expected.items():
        assert got[url][0] == pytest.approx(want, abs=1e-6)


def test_pagerank_resume_equals_straight_run(spark, tables):
    c = crawl_stages(spark, tables)
    g = c.indexed
    R.pagerank(g, 3)
    resumed = by_url(R.with_urls(g, R.pagerank(g, 7)), "rank")
    fresh = R.index_graph(c.nodes, c.weights)
    straight = by_url(R.with_urls(fresh, R.pagerank(fresh, 7)), "rank")
    for url in straight:
        assert resumed[url][0] == pytest.approx(straight[url][0], abs=1e-12)


def test_rank_report_order(spark, tables):
    top = jobs.rank_report_top30(spark, tables).orderBy("pos").collect()
    assert [r.url for r in top] == [C, D, A, B]
    assert [r.pos for r in top] == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "rounds,auth,hub",
    [
        (1, {A: 0.1, B: 0.2, C: 0.2, D: 0.1}, {A: 0.3, B: 0.1, C: 0.2, D: 0.0}),
        (2, {A: 0.02, B: 0.06, C: 0.04, D: 0.02}, {A: 0.06, B: 0.02, C: 0.02, D: 0.0}),
        (5, {A: 0.00004, B: 0.00064, C: 0.0004, D: 0.00004}, {A: 0.00084, B: 0.0002, C: 0.00008, D: 0.0}),
    ],
)
def test_hits_scores(spark, tables, rounds, auth, hub):
    g = crawl_stages(spark, tables).indexed
    got = by_url(R.with_urls(g, R.hits(g, rounds)), "authority", "hub")
    for url in auth:
        assert got[url][0] == pytest.approx(auth[url], abs=1e-12)
        assert got[url][1] == pytest.approx(hub[url], abs=1e-12)


def test_hits_report_order(spark, tables):
    top = jobs.hits_report_top30(spark, tables).orderBy("pos").collect()
    assert [r.url for r in top] == [B, C, D, A]


def test_snapshots_and_dangling_mass(spark, tables):
    dm = {r.iteration: r for r in jobs.dangling_mass(spark, tables).collect()}
    assert sorted(dm) == list(range(8))
    assert dm[0].leaf_rank == pytest.approx(1.0)
    assert all(r.total_nodes == 4 for r in dm.values())
    snaps = jobs.rank_snapshots(spark, tables)
    r1 = {r.url: r.rank for r in snaps.filter(F.col("iteration") == 1).collect()}
    assert r1[C] == pytest.approx(1.4958333, abs=1e-6)


def test_converged_is_fixed_point(spark, tables):
    rows = jobs.pagerank_converged(spark, tables).collect()
    ranks = {r.url: r.rank for r in rows}
    assert sum(ranks.values()) == pytest.approx(4.0, abs=1e-8)
    n = 4
    leaf = ranks[D]
    nxt = {
        A: 0.85 * (ranks[C] / 2 + leaf / n) + 0.15,
        B: 0.85 * (ranks[A] * 2 / 3 + leaf / n) + 0.15,
        C: 0.85 * (ranks[A] / 3 + ranks[B] + leaf / n) + 0.15,
        D: 0.85 * (ranks[C] / 2 + leaf / n) + 0.15,
    }
    for u in ranks:
        assert nxt[u] == pytest.approx(ranks[u], rel=1e-9)
    assert len({r.rounds for r in rows}) == 1


def test_hits_normalized_matches_power_iteration(spark, tables):
    import numpy as np

    idx = {A: 0, B: 1, C: 2, D: 3}
    m = np.zeros((4, 4))
    for s, d in [(A, B), (A, B), (A, C), (B, C), (C, A), (C, D)]:
        m[idx[s], idx[d]] += 1
    h = np.ones(4)
    for _ in range(2000):
        a = m.T @ h
        a /= np.linalg.norm(a)
        h = m @ a
        h /= np.linalg.norm(h)
    got = {r.url: (r.authority, r.hub) for r in jobs.hits_normalized(spark, tables).collect()}
    for u, i in idx.items():
        assert got[u][0] == pytest.approx(a[i], abs=1e-9)
        assert got[u][1] == pytest.approx(h[i], abs=1e-9)


def test_compat_graph_defects(spark, tmp_path):
    # Page P links only to Q, which is in the dictionary but was never crawled.
    pages = [(1, "http://p.com/p", '<a href="/q">q</a>')]
    t = crawl_tables(tmp_path, pages, extra_dictionary=[(2, "http://p.com/q")])
    c = crawl_stages(spark, t)
    g = c.indexed
    r1 = by_url(R.with_urls(g, R.pagerank(g, 1)), "rank")
    assert r1["http://p.com/p"][0] == pytest.approx(0.575)
    assert r1["http://p.com/q"][0] == pytest.approx(1.425)
    r2 = by_url(R.with_urls(g, R.pagerank(g, 2)), "rank")
    assert r2["http://p.com/p"][0] == pytest.approx(0.755625)
    compat = by_url(jobs.pagerank_compat(spark, t), "rank", "doc_id", "is_leaf")
    # After seven rounds P keeps 0.15 and Q has leaked down from 1.0.
    assert compat["http://p.com/p"][0] == pytest.approx(0.15)
    q = 1.0
    for _ in range(6):
        q = 0.85 * 0.15 + 0.15
    assert compat["http://p.com/q"][0] == pytest.approx(q)
    assert compat["http://p.com/q"][2] is False


def test_page_without_links_and_duplicates(spark, tmp_path):
    pages = [
        (4, "http://c.com/none", "<p>no links</p>"),
        (7, "https://b.com/", '<a href="/x">x</a>'),
        (8, "http://www.b.com", '<a href="/y">y</a>'),
    ]
    t = crawl_tables(tmp_path, pages)
    dd = {r.url: (r.doc_id, r.dropped) for r in jobs.dedupe_pages(spark, t).collect()}
    assert dd["http://b.com"] == (7, 1)
    rank = by_url(jobs.build_rank_graph(spark, t), "doc_id", "is_leaf")
    assert rank["http://c.com/none"] == (4, True)
    assert "http://b.com/y" not in rank
    assert jobs.rank_report_totals(spark, t).first().total_leaves == 2
    assert jobs.hits_report_totals(spark, t).first().total_leaves == 1
    compat = by_url(jobs.pagerank_compat(spark, t), "doc_id", "is_leaf")
    assert compat["http://c.com/none"] == (-1, True)


def brute_force_host_rank(pairs, rounds=7, d=0.85):
    """Dense PageRank over (src_host, dst_host, links) rows, for comparison."""
    hosts = sorted({h for s, t, _ in pairs for h in (s, t)})
    out = {h: 0 for h in hosts}
    for s, t, w in pairs:
        if s != t:
            out[s] += w
    rank = {h: 1.0 for h in hosts}
    for _ in range(rounds):
        leaf = sum(r for h, r in rank.items() if out[h] == 0)
        new = {h: d * leaf / len(hosts) + (1 - d) for h in hosts}
        for s, t, w in pairs:
            if s != t:
                new[t] += d * rank[s] * w / out[s]
        rank = new
    return rank, {h: out[h] == 0 for h in hosts}


def test_host_rank_matches_brute_force(spark, tmp_path):
    pages = [
        (1, "http://a.com/", '<a href="http://b.com/x">1</a><a href="http://b.com/y">2</a><a href="/z">3</a>'),
        (2, "http://a.com/z", '<a href="http://c.org/">1</a><a href="http://b.com/x">2</a>'),
        (3, "http://b.com/x", '<a href="http://c.org/p">1</a><a href="mailto:me@b.com">2</a>'),
        (4, "http://c.org/", '<a href="/q">1</a><a href="http://D.net:8080/">2</a>'),
        (5, "http://e.com/", '<a href="/self">1</a>'),
    ]
    tables = crawl_tables(tmp_path, pages)
    pairs = [(r.src_host, r.dst_host, r.links) for r in jobs.host_links(spark, tables).collect()]
    want, leaves = brute_force_host_rank(pairs)
    got = {r.host: (r.rank, r.is_leaf) for r in jobs.host_rank(spark, tables).collect()}
    assert set(got) == set(want) == {"a.com", "b.com", "c.org", "D.net", "e.com"}
    for host, rank in want.items():
        assert got[host][0] == pytest.approx(rank, abs=1e-9)
        assert got[host][1] == leaves[host]
    assert got["e.com"][1] and got["D.net"][1] and not got["a.com"][1]
    assert sum(r for r, _ in got.values()) == pytest.approx(len(got), abs=1e-9)


def test_converged_ranks_keep_two_rounds(spark, tables):
    root = urlparse(checkpoint_root(spark)).path
    before = set(glob(f"{root}/crawlscope-pagerank-converged-*"))
    assert jobs.pagerank_converged(spark, tables).first().rounds > 2
    (store,) = set(glob(f"{root}/crawlscope-pagerank-converged-*")) - before
    assert {os.path.basename(path) for path in glob(f"{store}/*")} == {"round=0", "round=1"}
