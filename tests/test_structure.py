"""Triangles, cores and harmonic centrality of made-up graphs against brute force, with a hub that all vertices meet."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from crawlscope.operators.querylog import distinct_queries, hourly_summaries, rolling_distinct_queries
from crawlscope.operators.ranking import laid_out, with_urls
from tests.test_traversal import make_graph


@pytest.fixture(scope="module")
def web(spark):
    rng = random.Random(8)
    urls = [f"u{k:02}" for k in range(60)]
    edges = [(rng.choice(urls[:40]), rng.choice(urls[:40])) for _ in range(110)]
    edges += [("u00", u) for u in urls[1:50]] + [(urls[k], urls[k + 1]) for k in range(48, 56)] + [("u05", "u05")]
    near = {u: set() for u in urls}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return urls, edges, near, make_graph(spark, urls, edges)


def by_url(graph, table, *columns):
    return {r.url: tuple(r[c] for c in columns) for r in with_urls(graph, table).collect()}


def test_distinct_queries_of_any_range(spark):
    rng = random.Random(9)
    start = datetime(2026, 5, 1)
    log = [(h, start + timedelta(minutes=rng.randint(0, 4000)), f"q{rng.randint(0, 900)}") for h in ("a", "b", "") for _ in range(1500)]
    summaries = hourly_summaries(spark.createDataFrame(log, "host string, logged_at timestamp, query string"))
    hour = lambda t: t.replace(minute=0)
    got = {(r.host, r.hour): r.queries for r in rolling_distinct_queries(summaries).collect()}
    rows = {(h, hour(t)) for h, t, _ in log} | {("*", hour(t)) for _, t, _ in log}
    assert set(got) == rows
    for host, at in rng.sample(sorted(rows), 60):
        exact = len({q for h, t, q in log if host in ("*", h) and at - timedelta(hours=23) <= hour(t) <= at})
        assert got[host, at] == pytest.approx(exact, rel=0.1)
    some = distinct_queries(summaries, summaries["hour"] < start + timedelta(hours=9), ["a", ""]).first().queries
    assert some == pytest.approx(len({q for h, t, q in log if h != "b" and t < start + timedelta(hours=9)}), rel=0.1)


def test_links_stay_with_their_end(spark):
    links = laid_out(spark.range(400).selectExpr("id % 40 AS src", "id AS dst"), "src")
    parts = links.select("src", F.spark_partition_id().alias("part")).distinct()
    assert links.is_cached and links.count() == 400 and parts.count() == 40
    links.unpersist()
