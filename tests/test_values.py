"""Values of the smaller reports on tables small enough to work out by hand."""

import pandas as pd
import pytest

from crawlscope.functions.html_links import text_stretches
from crawlscope.plans import jobs
from tests.conftest import compress, write_tables

T = lambda text: pd.Timestamp(text, tz="UTC")

#: A made-up crawl: two shop pages, a blog page, a page of an unknown id, one without a host and one corrupt.
HTML = {
    1: "<a href=/b>b</a><a href='http://blog.example/p'>p</a><a href='javascript:f()'>x</a>",
    2: "<a href=/a>a</a><a href=/a>again</a><a href='http://www.shop.example:x/'>bad</a><a href='tel:1'>call</a>",
    3: "<a href='http://shop.example/a'>a</a>",
    4: "no id", 5: "no host",
}
URLS = {1: "http://shop.example/a", 2: "http://www.shop.example/b/", 3: "http://blog.example/p", 5: "mailto:x@y.example", 6: "http://blog.example/q"}

#: Made-up searches, one of them delivered twice, one without a tab and one a day late.
LOG = [
    (1, "2026-05-01 10:05", "2026-05-01 10:05", "Red shoes\thttp://shop.example/a"),
    (1, "2026-05-01 10:05", "2026-05-01 10:05", "Red shoes\thttp://shop.example/a"),
    (2, "2026-05-01 10:59", "2026-05-02 10:59", "Red shoes\thttp://shop.example/a/"),
    (3, "2026-05-01 11:00", "2026-05-01 11:00", "hats\thttp://shop.example/b"),
    (4, "2026-05-01 11:10", "2026-05-01 11:10", "hats\thttp://news.example/"),
    (5, "2026-05-01 11:10", "2026-05-01 11:10", "no tab"),
]


def cells(rows, columns):
    return pd.DataFrame([(k, f, q, t, v.encode()) for k, f, q, t, v in rows], columns=columns)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    columns = ["row_key", "family", "qualifier", "ts", "value"]
    crawl = [(d, T(f"2026-05-0{d}"), compress(h)) for d, h in HTML.items()] + [(6, T("2026-05-06"), "!!"), (3, T("2026-05-03"), compress(HTML[3]))]
    return write_tables(
        tmp_path_factory.mktemp("values"),
        crawl_dump=pd.DataFrame(crawl, columns=["doc_id", "fetched_at", "payload"]),
        url_dictionary=pd.DataFrame(list(URLS.items()), columns=["doc_id", "url"]),
        search_log=pd.DataFrame([(i, T(a), T(b), x) for i, a, b, x in LOG], columns=["log_id", "logged_at", "received_at", "line"]),
        page_cells=cells(
            [("k1", "docs", "url", 1, "http://shop.example/a"), ("k1", "docs", "title", 1, "Red shoes, red"), ("k2", "docs", "url", 1, "http://blog.example/p"), ("k3", "docs", "title", 1, "lost")],
            columns,
        ),
        site_cells=cells([("s1", "info", "site", 1, "http://shop.example"), ("s1", "info", "robots", 1, "Disallow: /x")], columns),
    )


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_pages(spark, tables):
    found = {r.doc_id: (r.url, r.host, r.error) for r in jobs.attach_urls(spark, tables).collect()}
    assert found[1] == ("http://shop.example/a", "shop.example", None)
    assert found[2] == ("http://shop.example/b", "shop.example", None)
    assert found[4][1:] == (None, "unknown_id") and found[5][1:] == (None, "no_host") and 6 not in found
    fresh = values(jobs.crawl_freshness(spark, tables), "host", "pages")
    assert ("shop.example", 2) in fresh


def test_page_index(spark, tables):
    found = values(jobs.page_index(spark, tables), "word", "url", "n")
    a, b, p = "http://shop.example/a", "http://shop.example/b", "http://blog.example/p"
    assert found == sorted([("b", a, 1), ("p", a, 1), ("x", a, 1), ("a", b, 1), ("again", b, 1), ("bad", b, 1), ("call", b, 1), ("a", p, 1)], key=repr)


def test_text_between_tags():
    html = "<title>T &amp; t</title><style>no</style>a<b>b</b> <!-- no -->__ x<script>no</script"
    assert text_stretches(html) == ["T & t", "a", "b", "__ x"]


def test_links(spark, tables):
    a, b, p = "http://shop.example/a", "http://shop.example/b", "http://blog.example/p"
    assert values(jobs.extract_links(spark, tables), "src", "pos", "dst") == [(p, 0, a), (a, 0, b), (a, 1, p), (b, 0, a), (b, 1, a)]
    rejects = values(jobs.link_rejects(spark, tables), "src", "pos", "href", "reason")
    assert rejects == [(a, 2, "javascript:f()", "javascript"), (b, 2, "http://www.shop.example:x/", "malformed"), (b, 3, "tel:1", "unknown_scheme")]
    assert values(jobs.out_degree_histogram(spark, tables), *jobs.out_degree_histogram(spark, tables).columns) == [(1, 1), (2, 2)]
    assert jobs.unlinked_pages(spark, tables).count() == 0
    top = jobs.top_in_degree(spark, tables).orderBy("pos").first()
    assert (top.url, top.in_degree, top.distinct_sources) == (a, 3, 2)  # the repeated link counts twice


def test_sites_and_snapshots(spark, tables):
    scores = {r.host: (r.authority, r.hub) for r in jobs.host_hits(spark, tables).collect()}
    # One link each way between the two hosts: every round multiplies both scores by a tenth.
    assert scores == {h: (pytest.approx(1e-5), pytest.approx(1e-5)) for h in ("shop.example", "blog.example")}
    first = {r.url: (r.authority, r.hub) for r in jobs.hits_snapshots(spark, tables).filter("iteration = 1").collect()}
    assert first["http://shop.example/a"] == (pytest.approx(0.3), pytest.approx(0.2))


def test_searches(spark, tables):
    assert values(jobs.query_totals(spark, tables), "query", "n") == [("Red shoes", 2), ("hats", 2)]
    assert ("http://shop.example/a", 2) in values(jobs.log_url_hits(spark, tables), "url", "n")
    best = {r.url: (r.query, r.n) for r in jobs.best_query_per_page(spark, tables).collect()}
    assert best["http://shop.example/a"] == ("Red shoes", 2) and best["http://shop.example/b"] == ("hats", 1)
    assert values(jobs.search_crawl_coverage(spark, tables), "host", "searches", "pages") == [("news.example", 1, 0), ("shop.example", 3, 2)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_hours_are_utc_in_any_session(spark, tables, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = jobs.hourly_host_traffic(spark, tables).selectExpr("host", "unix_seconds(hour) % 86400 / 3600 as hour", "n", "queries")
        assert values(hours, "host", "hour", "n", "queries") == [("news.example", 11, 1, 1), ("shop.example", 10, 2, 1), ("shop.example", 11, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stored_pages_and_rejects(spark, tables):
    assert values(jobs.pages_without_site(spark, tables), "row_key", "host") == [("k2", "blog.example")]
    words = {r[0] for r in jobs.title_index(spark, tables).collect()}
    assert "red" in {w.lower() for w in words} and "shoes" in words
    rejected = {(str(r.key), r.error) for r in jobs.rejected_rows(spark, tables).collect()}
    assert {("4", "unknown_id"), ("5", "no_host"), ("6", "bad_payload"), ("5", "no_tab")} <= rejected
