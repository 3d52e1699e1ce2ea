"""Answers to queries, the crawl queue and landing pages on rows small enough to work out by hand."""

import random
from crawlscope.operators.crawl_queue import crawl_queue, places

SITE = "http://shop.example"


def test_places_of_a_key_that_spans_parts(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 'small', 'large') AS key", "id * 7919 % 3001 AS value")
    placed = places(rows.repartition(16), "key", rows["value"].desc()).collect()
    for key in ("small", "large"):
        ordered = sorted((r for r in placed if r.key == key), key=lambda r: -r.value)
        assert [r.pos for r in ordered] == list(range(1, len(ordered) + 1))


def test_crawl_queue(spark):
    known = [f"{SITE}/a", f"{SITE}/b/", f"{SITE}/private/x", f"{SITE}/seen", "mailto:x@y.example", "ftp://shop.example/f"]
    ranks = [(f"{SITE}/b#top", 2.0, -1), (f"{SITE}/b", 1.0, -1), (f"{SITE}/seen/#x", 9.0, -1), (f"{SITE}/seen", 5.0, 4), (f"{SITE}/c", 2.0, -1)]
    rules = [("www.shop.example", "prefix", "/private"), ("shop.example", "suffix", ".pdf"), ("other.example", "contains", "")]
    queue = crawl_queue(
        spark.createDataFrame([(u,) for u in known + [f"{SITE}/x.pdf?d=1"]], "url string"),
        spark.createDataFrame(ranks, "url string, rank double, doc_id long"),
        spark.createDataFrame(rules, "host string, kind string, pattern string"),
    )
    assert sorted(tuple(r) for r in queue.collect()) == [
        (f"{SITE}/a", "shop.example", 0.0, 3), (f"{SITE}/b", "shop.example", 2.0, 2), (f"{SITE}/c", "shop.example", 2.0, 1),
    ]
