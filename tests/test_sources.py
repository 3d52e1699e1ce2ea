"""Payload decoding, wide-table exports, canonical URLs and node-record round trips."""

import time

import pytest
from pyspark.sql import functions as F

from crawlscope.functions.html_links import anchors, resolve, text_stretches
from crawlscope.functions.urls import canonical_url
from crawlscope.sources import graph_records as GR
from crawlscope.operators.links import crawl_freshness
from crawlscope.sources.crawl import decode_crawl, one_fetch_per_page
from tests.conftest import compress

CANONICAL = [
    ("https://www.a.com/", "http://a.com"),
    ("//a.com/x<br>", "http://a.com/x"),
    ("http://a.com/x/../y", "http://a.com/y"),
    ("http://a.com/x//y", "http://a.com/x/y"),
    ("http://a.com/x/.", "http://a.com/x/"),
    ("http://a.com/../y", "http://a.com/../y"),
    ("http://awww.b.com/?u=https://c", "http://ab.com/?u=http://c"),
    ("HTTP://A.com:80/./x?b=/../#f", "HTTP://A.com:80/x?b=/../#f"),
    ("http://a.com/x/../a|b", "http://a.com/x/../a|b"),
    ("http://a.com/a/b/..", "http://a.com/a/"),
]


def test_canonical_urls(spark):
    df = spark.createDataFrame(CANONICAL, "u string, want string")
    for r in df.select("want", canonical_url("u").alias("got")).collect():
        assert r.got == r.want


@pytest.mark.parametrize(
    "ref,want",
    [
        ("d", "http://a.com/d"),
        ("#top", "http://a.com#top"),
        ("javascript:f()", ""),
        ("mailto:x@y.example", "mailto:x@y.example"),
        ("?q", "http://a.com/?q"),
        ("./f", "http://a.com/f"),
        ("../f", "http://a.com/../f"),
        ("http://b.com:x/", ""),
    ],
)
def test_resolve(ref, want):
    assert resolve("http://a.com", ref) == want


def test_payloads(spark):
    rows = [
        (1, "eJyzSVTIKEpNs1XST1KyS7LRT7QDADJrBR8="),
        (2, "eJyzSVTIKEpNs1XS"),
        (3, "bm90IHpsaWI="),
        (4, ""),
        (5, "!!not base64!!"),
        (1, "eJyzSVTIKEpNs1XST1KyS7LRT7QDADJrBR8="),
        (6, "eJyzSVTIKEpNs1XST1KyS7LRT7QDADJrBR8=".replace("+", "-").replace("/", "_")),
    ]
    df = spark.createDataFrame(rows, "doc_id long, payload string")
    got = {r.doc_id: (r.html, r.error) for r in decode_crawl(df).collect()}
    assert got[1] == ('<a href="/b">b</a>', None)
    assert got[6] == ('<a href="/b">b</a>', None)
    for bad in (2, 3, 4, 5):
        assert got[bad] == (None, "bad_payload")
    assert len(got) == 6


def test_node_record_round_trip(spark, tmp_path):
    rank = spark.createDataFrame(
        [("http://a.com", 1.0e-5, 3, False, ["http://a.com/x:=y", "http://a.com"]), ("http://b.com", 0.15, -1, True, [])],
        "url string, rank double, doc_id long, is_leaf boolean, links array<string>",
    )
    path = str(tmp_path / "rank")
    GR.write_rank_graph(rank, path)
    line = spark.read.text(path).filter(F.col("value").startswith("url:=http://a.com ")).first().value
    assert line.startswith("url:=http://a.com <<sep>> pageRank:=1.0E-5 <<sep>> docId:=3 <<sep>> isLeaf:=false")
    assert line.endswith("links:=http://a.com/x:=y <<urlSep>> http://a.com <<urlSep>> ")
    back = GR.read_rank_graph(spark, path)
    assert sorted(back.collect()) == sorted(rank.collect())
    hits = spark.createDataFrame(
        [("http://a.com", 0.1, 0.3, 1, ["http://c.com"], ["http://b.com", "http://b.com"])],
        "url string, authority double, hub double, doc_id long, in_links array<string>, out_links array<string>",
    )
    hpath = str(tmp_path / "hits")
    GR.write_hits_graph(hits, hpath)
    assert GR.read_hits_graph(spark, hpath).collect() == hits.collect()


def test_links_behind_odd_markup():
    found = lambda html: anchors(html)[1]
    assert found('<![foo[x]]><a href="/b">') == ["/b"]
    assert found("<title><a href=/no></title><textarea><a href=/no></textarea><A HREF=/yes>") == ["/yes"]
    assert found("<a name=x><a href><a title='>' href='/a?b=1&amp;c=2&copy=3'><!-- <a href=/no> --><a href=\"/z\"/>") == ["", "/a?b=1&c=2&copy=3", "/z"]
    assert found("<script>'<a href=/no>'</script ><a href=/1 href=/2><a 'odd\" href=/3>") == ["/1", "/3"]
    assert anchors("<base target=x><base href='/d/'><base href='/e/'>")[0] == "/d/"


def test_stray_quotes_lose_no_link():
    found = lambda html: anchors(html)[1]
    assert found('<img alt="5" tall"><a href="/x">') == ["/x"]
    assert found("<a title=Bob's href=/1><a href='/2'>") == ["/1", "/2"]
    assert found('<a href=/1><a href="/2>text</a>') == ["/1", "/2"]


@pytest.mark.parametrize("cut", ['<img a="x" ' + 'b="y" ' * 10_000, "<a href=" * 50_000, "<a b=\"'" * 50_000, "<!x" * 100_000])
def test_page_cut_off_inside_a_tag_is_scanned_at_once(cut):
    start = time.process_time()
    assert anchors("<a href=/1>" + cut)[1][:1] == ["/1"]
    assert text_stretches("text" + cut) == ["text"]
    assert time.process_time() - start < 1


def test_latest_fetch_counts(spark):
    rows = [(1, 1, "a"), (1, 3, "b"), (1, 3, "c"), (1, 2, "d"), (2, 1, "e"), (2, 1, "e")]
    crawl = spark.createDataFrame(rows, "doc_id long, fetched_at long, payload string")
    assert sorted(map(tuple, one_fetch_per_page(crawl).collect())) == [(1, "c"), (2, "e")]


def test_freshness_counts_every_fetch(spark):
    rows = [(1, 5), (1, 1), (1, 9), (2, 4)]
    dictionary = spark.createDataFrame([(1, "http://a.example/1"), (2, "http://a.example/2")], "doc_id long, url string")
    found = crawl_freshness(spark.createDataFrame(rows, "doc_id long, fetched_at long"), dictionary)
    assert [tuple(r) for r in found.collect()] == [("a.example", 2, 1, 9)]


def test_records_with_line_breaks_and_backslashes(spark, tmp_path):
    odd = ["http://a.example/x\ny", "http://a.example/\\n\r", "http://a.example/\\\\", "http://a.example/plain"]
    graph = spark.createDataFrame([(u, 1.0, 1, False, odd) for u in odd], "url string, rank double, doc_id long, is_leaf boolean, links array<string>")
    GR.write_rank_graph(graph, f"{tmp_path}/g")
    assert sorted(GR.read_rank_graph(spark, f"{tmp_path}/g").collect()) == sorted(graph.collect())
    assert any(r.value.startswith("url:=http://a.example/plain <<sep>> ") for r in spark.read.text(f"{tmp_path}/g").collect())


def test_damaged_later_fetch_does_not_hide_a_page(spark):
    # The payloads starting with "zz" are made up to be damaged.
    rows = [(1, 1, compress("good")), (1, 2, "zz!!"), (2, 1, "zz!!"), (2, 2, "zz??")]
    crawl = spark.createDataFrame(rows, "doc_id long, fetched_at int, payload string")
    assert {r.doc_id: (r.html, r.error) for r in decode_crawl(crawl).collect()} == {1: ("good", None), 2: (None, "bad_payload")}
