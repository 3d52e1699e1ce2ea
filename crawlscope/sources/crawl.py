"""The crawl dump: ``doc_id`` and base64 text of a zlib-compressed page.

The base64 step runs on the JVM (the URL-safe alphabet is mapped to the standard one
first); only the inflate, and for link extraction the HTML scan, run in Python, as
Arrow-batched UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.functions.html_links import page_hrefs_udf
from crawlscope.functions.inflate import inflate_udf, inflates_udf
from crawlscope.session import scratch_path, write_new


def payload_bytes(payload: Column) -> Column:
    """Base64 text (standard or URL-safe alphabet, line breaks ignored) to bytes; NULL if not base64."""
    text = F.translate(F.regexp_replace(payload, r"\s+", ""), "-_", "+/")
    return F.try_to_binary(text, F.lit("base64"))


def one_fetch_per_page(crawl: DataFrame) -> DataFrame:
    """(doc_id, payload) of the latest fetch of each doc_id that can be decoded; of equally late ones, the greatest payload."""
    return latest_fetches(crawl, inflates_udf(payload_bytes(F.col("payload"))), ["payload"])


def distinct_fetches(crawl: DataFrame) -> DataFrame:
    """(doc_id, fetched_at, payload) of every fetch; of several payloads, the greatest that can be decoded."""
    return latest_fetches(crawl, inflates_udf(payload_bytes(F.col("payload"))), ["payload"], ("doc_id", "fetched_at"))


def latest_fetches(fetches: DataFrame, whole: Column, kept: list[str], keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` and ``kept`` columns of one fetch per key, chosen by ``whole``, then time, then payload.

    Few ids are fetched or delivered more than once. They are found by ids alone, and only
    their rows are shuffled. The fetches chosen among them are stored, so that a later scan
    reads them like any other and needs no second look at their payloads.
    """
    spark = fetches.sparkSession

    def saved(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        write_new(rows, path)
        return spark.read.schema(rows.schema).parquet(path)

    again = saved(fetches.groupBy(*keys).count().filter("count > 1").select(*keys), "fetched-again")
    order = F.struct("whole", *(c for c in ("fetched_at", "payload") if c in fetches.columns))
    repeated = fetches.join(again, [*keys], "left_semi").withColumn("whole", whole)
    latest = repeated.groupBy(*keys).agg(F.max_by(F.struct(*kept), order).alias("latest")).select(*keys, "latest.*")
    once = fetches.join(again, [*keys], "left_anti").select(*keys, *kept)
    return once.unionByName(saved(latest, "latest-fetches"))


def decode_crawl(crawl: DataFrame) -> DataFrame:
    """Page table (doc_id, html, error), one row per doc_id.

    error is ``bad_payload`` when the payload is empty, not base64, or not a complete
    zlib stream; html is NULL then. Pages are inflated where they are read.
    """
    pages = one_fetch_per_page(crawl).select("doc_id", inflate_udf(payload_bytes(F.col("payload"))).alias("html"))
    return pages.withColumn("error", F.when(F.col("html").isNull(), F.lit("bad_payload")))


def payload_errors(crawl: DataFrame) -> DataFrame:
    """(doc_id, error) of every crawled page, one row per doc_id, without reading its HTML."""
    whole = inflates_udf(payload_bytes(F.col("payload")))
    return one_fetch_per_page(crawl).select("doc_id", F.when(~whole, F.lit("bad_payload")).alias("error"))


def crawl_anchors(crawl: DataFrame) -> DataFrame:
    """(doc_id, base_href, hrefs, error) of every crawled page, one row per doc_id.

    The pages are inflated and scanned where they are read, so only the hrefs travel
    through later shuffles, never the HTML.
    """
    scanned = one_fetch_per_page(crawl).select(
        "doc_id", page_hrefs_udf(payload_bytes(F.col("payload"))).alias("a")
    ).select(
        "doc_id",
        F.col("a.base_href").alias("base_href"),
        F.col("a.hrefs").alias("hrefs"),
    )
    return scanned.withColumn("error", F.when(F.col("hrefs").isNull(), F.lit("bad_payload")))
