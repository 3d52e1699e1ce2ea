"""Batch jobs write what the corresponding queries return, and never write in place."""

import collections
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crawlscope.__main__ import main, parser
from crawlscope.operators.ranking import read_snapshots
from crawlscope.plans import jobs
from crawlscope.session import write_new
from tests.conftest import compress, crawl_tables
from tests.test_ranking import PAGES

# Made-up search log lines, including unusable ones.
LOG_LINES = [
    "shoes\thttp://a.example/x",
    "shoes\thttp://a.example/y",
    "boots\thttp://a.example/z",
    "boots\thttp://a.example/z",
    "hats\thttp://b.example/",
    "no tab here",
    "empty url\t",
    "bad\thttp://a b.example/",
    "hostless\tmailto:x@b.example",
]


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    return crawl_tables(tmp_path_factory.mktemp("crawl"), PAGES)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_robots_flags_on_small_tables(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "robots")
    main(["robots-flags", tables, out])
    changes = rows(spark.read.parquet(f"{out}/changes"), "row_key", "url", "disabled")
    assert changes == rows(jobs.robots_flag_changes(spark, tables), "row_key", "url", "disabled")
    assert spark.read.parquet(f"{out}/pages").count() == jobs.robots_apply_changes(spark, tables).count()
    stages = collections.Counter(r.stage for r in spark.read.parquet(f"{out}/rejected").collect())
    assert set(stages) <= {"pages", "sites"}


def test_outputs_are_never_overwritten(spark, tmp_path):
    df = spark.range(3)
    write_new(df, str(tmp_path / "t"))
    with pytest.raises(FileExistsError):
        write_new(df, str(tmp_path / "t"))
    (tmp_path / "partial").mkdir()
    with pytest.raises(FileExistsError):
        write_new(df, str(tmp_path / "partial"))
    assert spark.read.parquet(str(tmp_path / "t")).agg(F.sum("id")).first()[0] == 3


def test_command_line_knows_every_job():
    p = parser()
    for argv in (
        ["word-count", "in", "out"],
        ["best-query", "t", "o", "--rejected", "r"],
        ["rank-graph", "t", "o"],
        ["hits-graph", "t", "o"],
        ["pagerank", "g", "o", "--rounds", "3"],
        ["hits", "g", "o", "--scale", "0.2"],
        ["rank-report", "g", "o"],
        ["hits-report", "g", "o"],
        ["robots-flags", "t", "o", "--compat"],
    ):
        assert p.parse_args(argv).job == argv[0]
