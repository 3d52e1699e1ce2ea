"""Tokens, search-log parsing and the best-query tie rule."""

import pytest
from pyspark.sql import functions as F
from crawlscope.operators import querylog as Q
from crawlscope.sources.search_log import parse_lines

TOKEN_CASES = [
    ("Hello, world!", ["Hello", ",", "world", "!"]),
    ("Hello hello", ["Hello", "hello"]),
    ("a , . b", ["a", ", .", "b"]),
    ("don't stop_me 3.14", ["don", "'", "t", "stop_me", "3", ".", "14"]),
    ("  (x) ", ["  (", "x", ") "]),
    ("   ", ["   "]),
    ("", []),
    ("été Привет", ["été", "Привет"]),
    ("a\r\nb\n\nc\r", ["a", "b", "c"]),
]


LOG = [
    ("apple\thttp://a.com/1", None, "a.com"),
    ("pear\thttps://a.com:8443/2", None, "a.com"),
    ("apple\thttp://www.a.com/1", None, "www.a.com"),
    ("apple\thttp://www.a.com/2", None, "www.a.com"),
    ("pear\thttp://www.a.com/1", None, "www.a.com"),
    ("fig\thttp://a.com/a b", None, ""),
    ("kiwi\ta.com/x", "no_host", None),
    ("no tab here", "no_tab", None),
    ("", "no_tab", None),
    ("q\t", "no_url", None),
    ("q\thttp://a_b.com/x\textra", "no_host", None),
    ("q\thttp://nonasciiü.example/x", "no_host", None),
]


@pytest.fixture()
def log(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(LOG)]
    return parse_lines(spark.createDataFrame(rows, "log_id long, line string"))


def test_parse_errors_and_hosts(log):
    got = {r.log_id: (r.error, r.host) for r in log.collect()}
    assert got == {i: (e, h) for i, (_, e, h) in enumerate(LOG)}
    row = log.filter(F.col("log_id") == 10).first()
    assert (row.query, row.url) == ("q", "http://a_b.com/x")
    assert log.filter(F.col("log_id") == 7).first().url is None


def test_best_query_tie_goes_to_greatest(log):
    best = {r.host: (r.query, r.n) for r in Q.top_query_per_host(log.filter(F.col("error").isNull())).collect()}
    assert best == {"a.com": ("pear", 1), "www.a.com": ("apple", 2), "": ("fig", 1)}


def test_log_paths_keep_plus(spark):
    rows = spark.createDataFrame([(1, "q\thttp://a.com/%70a+b?x=1")], "log_id long, line string")
    p = Q.log_paths(parse_lines(rows).filter(F.col("error").isNull())).first()
    assert (p.host, p.path) == ("a.com", "/pa+b")
