"""Which known URLs to fetch next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.functions.urls import decoded_path, uri_host
from crawlscope.operators.robots import host_rule_lists, rule_matches
from crawlscope.session import checkpointed


def page_address(url: Column) -> Column:
    """``url`` without its fragment and then without one trailing slash."""
    return F.regexp_replace(F.substring_index(url, "#", 1), "/$", "")


def places(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """``rows`` with ``pos``, the place of each among those of the same ``key``, from 1.

    All rows are sorted together, and each sorted part counts on from the parts before it, so
    a key that holds a third of all rows is spread over many tasks.
    """
    numbered = checkpointed(rows.orderBy(key, *order).withColumn("row_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("part", F.shiftright("row_id", 33))
    runs = numbered.groupBy(key, "part").agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(key, "part", "first_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    pos = F.col("row_id") - F.col("first_id") + F.col("before") + 1
    return numbered.join(runs, [key, "part"]).select(*rows.columns, pos.cast("int").alias("pos"))


def crawl_queue(dictionary: DataFrame, ranks: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, host, rank, pos): allowed URLs that were not crawled yet, the best of each host first.

    ``dictionary`` is (url), ``ranks`` (url, rank, doc_id) with a doc_id of at least 0 for
    crawled pages, and ``rules`` the site rules. URLs that differ in a fragment or a trailing
    slash are one, with the greatest of their ranks. Canonical URLs have no ``www.``, so the
    rules of a host with and without it apply together.
    """
    crawled = F.col("doc_id") >= 0
    known = dictionary.select("url", F.lit(0.0).alias("rank"), F.lit(False).alias("crawled")).unionByName(
        ranks.select("url", "rank", crawled.alias("crawled"))
    )
    waiting = (
        known.groupBy(page_address(F.col("url")).alias("url"))
        .agg(F.max("rank").alias("rank"), F.max("crawled").alias("crawled"))
        .filter(~F.col("crawled") & F.col("url").startswith("http://"))
        .select("url", uri_host("url").alias("host"), "rank")
        .filter(F.col("host").isNotNull())
    )
    by_host = host_rule_lists(rules.withColumn("host", F.replace("host", F.lit("www."), F.lit(""))))
    path = F.coalesce(decoded_path("url"), F.lit(""))
    blocked = F.exists("rules", lambda rule: rule_matches(F.col("path"), rule))
    allowed = (
        waiting.withColumn("path", path).join(by_host, "host", "left").filter(~F.coalesce(blocked, F.lit(False)))
    )
    return places(allowed.select("url", "host", "rank"), "host", F.desc(F.round("rank", 6)), F.desc("url"))
