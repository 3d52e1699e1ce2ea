"""Jobs over the sf0.01 tables: equal to DuckDB SQL, brute-force laws."""

import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from crawlscope.operators import ranking as R
from crawlscope.operators import traversal as TR
from crawlscope.plans import jobs
from crawlscope.plans import reports_sql as SQL
from crawlscope.plans.crawl import crawl_stages

TABLES = ["search_log", "url_dictionary", "crawl_dump", "page_cells", "site_cells", "corpus_lines"]


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    con.execute("SET TimeZone='UTC'")
    return con


def normalize(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("job, sql", [
    (jobs.word_count, SQL.WORD_COUNT_SQL),
    (jobs.word_count_per_file, SQL.WORD_COUNT_PER_FILE_SQL),
    (jobs.top_words, SQL.TOP_WORDS_SQL),
    (jobs.late_log_rows, SQL.LATE_LOG_ROWS_SQL),
    (jobs.tokenize_corpus, SQL.TOKENIZE_CORPUS_SQL),
    (jobs.approx_heavy_words, SQL.HEAVY_WORDS_SQL),
    (jobs.sites_view, SQL.SITES_VIEW_SQL),
])
def test_equals_sql(spark, sf, duck, job, sql):
    found = job(spark, sf)
    want = normalize(duck.execute(f"SELECT {', '.join(found.columns)} FROM ({sql})").fetchall())
    assert normalize(tuple(r) for r in found.collect()) == want


def test_search_log_laws(spark, sf):
    counts = jobs.host_query_counts(spark, sf).collect()
    best = {r.host: (r.query, r.n) for r in jobs.best_query_per_host(spark, sf).collect()}
    per_host = collections.defaultdict(list)
    for r in counts:
        per_host[r.host].append((r.n, r.query.encode("utf-8"), r.query))
    for host, items in per_host.items():
        n, _, q = max(items)
        assert best[host] == (q, n)
    parsed = jobs.parse_search_log(spark, sf)
    assert parsed.count() == parsed.select("log_id").distinct().count()
    accepted = parsed.filter(F.col("error").isNull()).count()
    assert sum(r.n for r in counts) == accepted


def test_link_laws(spark, sf):
    c = crawl_stages(spark, sf)
    links = c.links.count()
    inv = jobs.invert_links(spark, sf)
    assert inv.agg(F.sum("in_degree")).first()[0] == links
    assert c.weights.agg(F.sum("weight")).first()[0] == links
    known = {r.url for r in c.dictionary.collect()}
    assert not any(r.url in known for r in jobs.frontier(spark, sf).collect())
    hits = jobs.build_hits_graph(spark, sf).collect()
    outs = collections.Counter((r.url, d) for r in hits for d in r.out_links)
    ins = collections.Counter((s, r.url) for r in hits for s in r.in_links)
    assert outs == ins
    rank = jobs.build_rank_graph(spark, sf).collect()
    urls = {r.url for r in rank}
    assert all(d in urls for r in rank for d in r.links)
    assert all(r.is_leaf == (len(r.links) == 0) for r in rank)


def test_pagerank_laws(spark, sf):
    rows = jobs.pagerank_rounds(spark, sf).collect()
    assert sum(r.rank for r in rows) == pytest.approx(len(rows), rel=1e-9)
    assert min(r.rank for r in rows) >= 0.15 - 1e-12


def test_hits_reversal_swaps_scores(spark, sf):
    c = crawl_stages(spark, sf)
    g = c.indexed
    fwd = {r.url: (r.authority, r.hub) for r in R.with_urls(g, R.hits(g, 5)).collect()}
    rev_w = c.weights.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    out_deg = rev_w.groupBy("src").agg(F.sum("weight").alias("od"))
    nodes = c.nodes.drop("out_degree").join(out_deg.withColumnRenamed("src", "url"), "url", "left").select(
        "url", "doc_id", F.coalesce("od", F.lit(0)).cast("bigint").alias("out_degree")
    )
    rg = R.index_graph(nodes, rev_w)
    rev = {r.url: (r.authority, r.hub) for r in R.with_urls(rg, R.hits(rg, 5)).collect()}
    for u, (a, h) in fwd.items():
        assert rev[u][0] == pytest.approx(h, abs=1e-12)
        assert rev[u][1] == pytest.approx(a, abs=1e-12)


def test_traversals_match_brute_force(spark, sf):
    c = crawl_stages(spark, sf)
    g = c.indexed
    edges = [(r.src, r.dst) for r in c.weights.collect()]
    urls = [r.url for r in c.nodes.collect()]
    adj = collections.defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    start = jobs.HOT_SHOP_HOME
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r.url: r.hops for r in R.with_urls(g, TR.link_hops(g, start)).collect()}
    assert got == (dist if start in set(urls) else {})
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
    comp = collections.defaultdict(list)
    for u in urls:
        comp[find(u)].append(u)
    want = {u: min(m, key=lambda x: x.encode("utf-8")) for m in comp.values() for u in m}
    got = {r.url: r.component for r in jobs.link_components(spark, sf).collect()}
    assert got == want


def test_host_rank_laws(spark, sf):
    from tests.test_ranking import brute_force_host_rank

    pairs = [(r.src_host, r.dst_host, r.links) for r in jobs.host_links(spark, sf).collect()]
    want, leaves = brute_force_host_rank(pairs)
    got = {r.host: (r.rank, r.is_leaf) for r in jobs.host_rank(spark, sf).collect()}
    assert set(got) == set(want)
    assert sum(r for r, _ in got.values()) == pytest.approx(len(got), rel=1e-9)
    for host, rank in want.items():
        assert got[host][0] == pytest.approx(rank, rel=1e-9)
        assert got[host][1] == leaves[host]


def test_approximate_reports_within_their_bounds(spark, sf):
    import bisect

    counts = jobs.host_query_counts(spark, sf).collect()
    distinct = collections.Counter(r.host for r in counts)
    est = {r.host: r.queries for r in jobs.approx_distinct_queries(spark, sf).collect()}
    assert set(est) == set(distinct)
    for host, d in distinct.items():
        assert est[host] == d if d < 100 else abs(est[host] - d) <= 0.05 * d

    per_query = collections.Counter()
    for r in counts:
        per_query[r.query] += r.n
    total = sum(per_query.values())
    heavy = {r.query: r.n for r in jobs.approx_heavy_queries(spark, sf).collect()}
    assert heavy
    for q, n in per_query.items():
        if n * 1000 >= total:
            assert q in heavy
        if n * 2000 < total:
            assert q not in heavy
    for q, n in heavy.items():
        assert abs(n - per_query[q]) <= 0.01 * per_query[q]

    degs = sorted(r.in_degree for r in jobs.invert_links(spark, sf).select("in_degree").collect())
    slack = max(0.001 * len(degs), 1.0)
    quantiles = {r.p: r.value for r in jobs.approx_in_degree_quantiles(spark, sf).collect()}
    assert sorted(quantiles) == [0.5, 0.9, 0.99, 0.999]
    for p, value in quantiles.items():
        first, last = bisect.bisect_left(degs, value) + 1, bisect.bisect_right(degs, value)
        assert first <= last, value
        target = p * len(degs)
        assert first - slack <= target <= last + slack
