"""Physical plans: Python runs once where it must and nowhere else, top-k is a top-k,
iterations do not grow their plans, and results do not depend on partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from crawlscope.functions.urls import canonical_url
from crawlscope.operators import links as L
from crawlscope.operators import ranking as R
from crawlscope.plans import jobs
from crawlscope.plans.crawl import crawl_stages
from crawlscope.sources.crawl import crawl_anchors, decode_crawl
from crawlscope.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def python_evals(df):
    text = plan(df)
    return text.count("ArrowEvalPython") + text.count("BatchEvalPython")


def test_crawl_scans_run_python_once(spark, sf):
    crawl = read_table(spark, sf, "crawl_dump")
    assert python_evals(crawl_anchors(crawl)) == 1
    assert python_evals(decode_crawl(crawl)) == 1
    c = crawl_stages(spark, sf)
    hrefs = c.pages.select("url", "doc_id").join(c.anchors.select("doc_id", "base_href", "hrefs"), "doc_id")
    assert python_evals(L.extract_links(hrefs)) == 1


@pytest.mark.parametrize(
    "name",
    ["best_query_per_host", "host_query_counts", "query_totals", "log_url_hits", "word_count",
     "top_words", "flag_disallowed", "robots_flag_changes", "site_rules", "pages_view"],
)
def test_jobs_without_python(spark, sf, name):
    assert python_evals(getattr(jobs, name)(spark, sf)) == 0


@pytest.mark.parametrize("name", ["top_words", "top_in_degree"])
def test_top_k_does_not_sort_everything(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    assert "TakeOrderedAndProject" in text


def test_rounds_read_back_as_scans(spark, sf):
    g = crawl_stages(spark, sf).indexed
    for rounds in (1, 7):
        text = plan(R.pagerank(g, rounds))
        assert "Join" not in text and "Exchange" not in text
    assert "Join" not in plan(R.hits(g, 5))


def test_results_do_not_depend_on_partitioning(spark, sf):
    def run():
        out = {}
        out["best"] = sorted(map(tuple, jobs.best_query_per_host(spark, sf).collect()))
        out["words"] = sorted(map(tuple, jobs.word_count(spark, sf).collect()))
        out["flags"] = sorted(map(tuple, jobs.robots_flag_changes(spark, sf).collect()))
        ranks = jobs.pagerank_rounds(spark, sf).select("url", F.round("rank", 9).alias("r")).collect()
        out["ranks"] = sorted(map(tuple, ranks))
        return out

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = run()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_canonical_url_computes_each_step_once(spark):
    text = plan(spark.createDataFrame([("http://a.example/",)], "u string").select(canonical_url("u")))
    assert text.count("replace(") < 40


def test_pages_are_not_parsed_where_no_links_are_needed(spark, sf):
    c = crawl_stages(spark, sf)
    c.pages.count()
    assert "anchors" not in vars(c)
