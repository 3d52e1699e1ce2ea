"""Search-log statistics over parsed, deduplicated log rows.

Inputs are accepted search rows, one per log_id, as
:func:`crawlscope.sources.search_log.accepted_searches` gives them. Every count is a hash aggregate with a map-side partial step, so a hot
host or query never sends its raw rows through one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.functions.urls import canonical_url, decoded_path


def host_query_counts(log: DataFrame) -> DataFrame:
    """(host, query, n): occurrences of each query per host; host '' collects malformed URLs."""
    return log.groupBy("host", "query").agg(F.count(F.lit(1)).alias("n"))


def best_by_count(counts: DataFrame, key: str, item: str = "query") -> DataFrame:
    """Per ``key`` the ``item`` with the largest ``n``; ties go to the greatest item by bytes.

    A ``max`` over ``struct(n, item)`` is an ordinary aggregate with partial results,
    so a key with millions of items is reduced map-side instead of sorted in one task.
    """
    best = counts.groupBy(key).agg(F.max(F.struct("n", item)).alias("best"))
    return best.select(key, F.col(f"best.{item}").alias(item), F.col("best.n").alias("n"))


def top_query_per_host(log: DataFrame) -> DataFrame:
    """(host, query, n): the most frequent query per host, greatest query on ties."""
    return best_by_count(host_query_counts(log), "host")


def query_totals(log: DataFrame) -> DataFrame:
    """(query, n, hosts): rows per query and the number of distinct hosts it reaches."""
    return log.groupBy("query").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("host").alias("hosts")
    )


def log_paths(log: DataFrame) -> DataFrame:
    """(log_id, host, path) for rows with a non-empty host; path percent-decoded, '+' kept."""
    hosted = log.filter(F.col("host") != "")
    return hosted.select("log_id", "host", F.coalesce(decoded_path("url"), F.lit("")).alias("path"))


def canonical_landings(log: DataFrame) -> DataFrame:
    """Rows with a non-empty host, their url replaced by its canonical form."""
    return log.filter(F.col("host") != "").withColumn("url", canonical_url("url"))


def log_url_hits(log: DataFrame) -> DataFrame:
    """(url, n, queries): search landings and distinct queries per canonical URL."""
    return canonical_landings(log).groupBy("url").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("query").alias("queries")
    )


def best_query_per_page(log: DataFrame) -> DataFrame:
    """(url, query, n): the most frequent query per canonical URL, greatest query on ties."""
    counts = canonical_landings(log).groupBy("url", "query").agg(F.count(F.lit(1)).alias("n"))
    return best_by_count(counts, "url")


def hourly_host_traffic(log: DataFrame) -> DataFrame:
    """(host, hour, n, queries): traffic per host and UTC hour of logged_at."""
    return (
        log.withColumn("hour", utc_hour(F.col("logged_at")))
        .groupBy("host", "hour")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("query").alias("queries"))
    )


def delay_seconds(logged, received):
    """Whole seconds from logged to received, rounded down."""
    micros = F.unix_micros(received) - F.unix_micros(logged)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_rows(raw: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Distinct log rows received more than ``max_delay_seconds`` after they were logged.

    ``raw`` has log_id, logged_at, received_at and any other columns to keep; the result
    adds delay_seconds. Copies of a log_id are identical, so the filter runs before the
    dedupe and only the late rows are shuffled.
    """
    limit = F.col("logged_at") + F.make_dt_interval(secs=F.lit(max_delay_seconds))
    rows = raw.filter(F.col("received_at") > limit).dropDuplicates(["log_id"])
    return rows.withColumn("delay_seconds", delay_seconds(F.col("logged_at"), F.col("received_at")))


def approx_distinct_queries(log: DataFrame) -> DataFrame:
    """(host, queries): distinct queries per host.

    Counted exactly in one pass: equal pairs of host and query are dropped before they are
    shuffled, so an estimate would save little.
    """
    return log.groupBy("host").agg(F.count_distinct("query").alias("queries"))


def utc_hour(time: Column) -> Column:
    """The start of a timestamp's hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(time) / F.lit(3_600_000_000)) * 3600)


def hourly_summaries(log: DataFrame, precision: int = 12) -> DataFrame:
    """(host, hour, summary): a mergeable sketch of the distinct queries of each host and UTC hour.

    Stored once, these rows of at most 4 KB answer any range of hours and set of hosts. Estimates
    from them are off by 1.6% on average, and small counts are exact.
    """
    return log.groupBy("host", utc_hour(F.col("logged_at")).alias("hour")).agg(F.hll_sketch_agg("query", precision).alias("summary"))


def distinct_queries(summaries: DataFrame, hours: Column | None = None, hosts: list[str] | None = None) -> DataFrame:
    """(queries): the estimated distinct queries of any range of ``hours`` (a condition) and set of ``hosts`` together."""
    asked = summaries if hours is None else summaries.filter(hours)
    asked = asked if hosts is None else asked.filter(F.col("host").isin(hosts))
    return asked.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("summary")), F.lit(0)).cast("double").alias("queries"))


def rolling_distinct_queries(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """(host, hour, queries): distinct queries in each hour with rows and the ``hours`` - 1 before it.

    The host ``*`` stands for all hosts together.
    """
    together = summaries.groupBy("hour").agg(F.hll_union_agg("summary").alias("summary"))
    rows = summaries.unionByName(together.select(F.lit("*").alias("host"), "hour", "summary"))
    # A host has one small row per hour, however many searches it gets.
    last = Window.partitionBy("host").orderBy(F.unix_seconds("hour")).rangeBetween(-3600 * (hours - 1), 0)
    return rows.select("host", "hour", F.hll_sketch_estimate(F.hll_union_agg("summary").over(last)).cast("double").alias("queries"))


def heavy_items(items: DataFrame, col: str, share: float = 0.001) -> DataFrame:
    """(col, n) for items that make up at least ``share`` of all rows.

    Counts come from a partial-and-final aggregate, so they are exact; the total is a
    scalar subquery, computed once and applied as a constant filter. The threshold is
    compared in decimal arithmetic, so a count exactly on it is kept.
    """
    counts = items.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").cast("decimal(20,0)").alias("total")).scalar()
    threshold = total * F.lit(Decimal(str(share)))
    return counts.filter(F.col("n").cast("decimal(20,0)") >= threshold).select(col, "n")
