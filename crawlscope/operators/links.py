"""From the crawl dump to a link table.

The crawl is scanned where it is read (:func:`crawlscope.sources.crawl.crawl_anchors`),
so later joins and shuffles move only ids, URLs and hrefs, never page HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.functions.html_links import rejections_udf, resolve_hrefs_udf
from crawlscope.functions.urls import authority_host, canonical_url, uri_host


def attach_urls(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Give each page its canonical URL and host.

    ``pages`` has a ``doc_id`` (decoded without error); ``dictionary`` is the clean URL
    dictionary. error is ``unknown_id`` when the dictionary lacks the id and ``no_host``
    when the URL has no host; host is NULL on error. The dictionary side is small per
    page and the planner broadcasts it only when its measured size allows.
    """
    joined = pages.join(dictionary, "doc_id", "left")
    host = uri_host("url")
    error = F.when(F.col("url").isNull(), F.lit("unknown_id")).when(host.isNull(), F.lit("no_host"))
    return joined.withColumn("error", error).withColumn(
        "host", F.when(F.col("error").isNull(), host)
    )


def dedupe_pages(attached: DataFrame) -> DataFrame:
    """(url, doc_id, dropped): the lowest doc_id per canonical url and how many others share it."""
    return attached.groupBy("url").agg(
        F.min("doc_id").alias("doc_id"), (F.count(F.lit(1)) - 1).alias("dropped")
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Link table (doc_id, src, pos, dst) from pages with ``url``, ``base_href`` and ``hrefs``.

    Every a-href in document order, resolved against ``http://<host>`` (or the page's
    base href) and canonicalized; links that resolve to '' (``javascript:``, malformed)
    are dropped before ``pos`` is numbered. Repeats and self-links stay.
    """
    resolved = resolve_hrefs_udf(uri_host("url"), F.col("base_href"), F.col("hrefs"))
    kept = pages.select(
        "doc_id", F.col("url").alias("src"), F.filter(resolved, lambda x: x != "").alias("targets")
    )
    # The outer form keeps the optimizer from inferring a non-empty filter on the
    # targets below this point, which would evaluate the Python resolver twice.
    exploded = kept.select("doc_id", "src", F.posexplode_outer("targets").alias("pos", "raw"))
    return exploded.filter(F.col("raw").isNotNull()).select(
        "doc_id", "src", "pos", canonical_url("raw").alias("dst")
    )


def link_rejects(pages: DataFrame) -> DataFrame:
    """(doc_id, src, pos, href, reason) of every a-href that :func:`extract_links` drops.

    ``pos`` counts all of the page's hrefs, kept or dropped.
    """
    both = F.arrays_zip(F.col("hrefs").alias("href"), rejections_udf("hrefs").alias("reason"))
    exploded = pages.select("doc_id", F.col("url").alias("src"), F.posexplode_outer(both).alias("pos", "link"))
    return exploded.select("doc_id", "src", "pos", "link.href", "link.reason").filter(F.col("reason").isNotNull())


def link_weights(links: DataFrame) -> DataFrame:
    """(src, dst, weight): repeated links collapsed into a count, self-links included."""
    return links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def frontier(links: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(url, n_links): link targets that no dictionary URL equals, with their link counts."""
    targets = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n_links"))
    known = dictionary.select(F.col("url").alias("dst")).distinct()
    return targets.join(known, "dst", "left_anti").select(F.col("dst").alias("url"), "n_links")


def invert_links(links: DataFrame) -> DataFrame:
    """(url, in_links, in_degree): sources of every link into a URL, sorted, repeats kept.

    This is the array export of the backlink index, where a popular URL's list is one unbounded
    row. :func:`backlink_chunks` gives the same lists in rows of bounded size, and counting
    jobs use :func:`link_weights`.
    """
    return links.groupBy("dst").agg(
        F.sort_array(F.collect_list("src")).alias("in_links"),
        F.count(F.lit(1)).alias("in_degree"),
    ).withColumnRenamed("dst", "url")


def backlink_chunks(links: DataFrame, size: int = 10_000) -> DataFrame:
    """(url, chunk, in_links): the backlink index in rows of about ``size`` links at most.

    Every link is in one chunk of its target, numbered from 0 and sorted within. Links are dealt to chunks
    by a hash of their place, so a URL with a third of all links is spread over many tasks.
    """
    many = links.groupBy("dst").agg(F.ceil(F.count(F.lit(1)) / size).alias("chunks")).filter("chunks > 1")
    chunk = F.pmod(F.xxhash64("src", "pos"), F.coalesce("chunks", F.lit(1)))
    dealt = links.join(many, "dst", "left").select(F.col("dst").alias("url"), chunk.alias("chunk"), "src")
    return dealt.groupBy("url", "chunk").agg(F.sort_array(F.collect_list("src")).alias("in_links"))


def in_degrees(weights: DataFrame) -> DataFrame:
    """(url, in_degree, distinct_sources) from weighted edges."""
    return weights.groupBy("dst").agg(
        F.sum("weight").cast("bigint").alias("in_degree"),
        F.count(F.lit(1)).alias("distinct_sources"),
    ).withColumnRenamed("dst", "url")


def host_links(links: DataFrame) -> DataFrame:
    """(src_host, dst_host, links, pages): link counts between hosts (authority without port).

    Targets without an authority (``mailto:``) are left out; pages counts distinct sources.
    """
    hosts = links.select(
        "src", authority_host("src").alias("src_host"), authority_host("dst").alias("dst_host")
    ).filter(F.col("dst_host").isNotNull() & F.col("src_host").isNotNull())
    return hosts.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("pages")
    )


def crawl_freshness(crawl: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(host, pages, first_fetch, last_fetch) over crawl rows whose id has a URL with a host.

    All fetches of a doc_id are gathered into one row first and the dictionary has one URL
    per id, so each joined row is a distinct page and a plain count gives the distinct pages.
    """
    fetched = crawl.groupBy("doc_id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    hosted = fetched.join(dictionary, "doc_id").withColumn("host", uri_host("url"))
    return hosted.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("first").alias("first_fetch"),
        F.max("last").alias("last_fetch"),
    )
