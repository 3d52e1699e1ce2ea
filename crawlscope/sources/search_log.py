"""The raw search log: ``query TAB url`` lines, delivered at least once.

Parsing keeps every distinct ``log_id`` once, splits the line at its first two tabs
and marks lines that cannot be used:

* ``no_tab``  - the line has no tab (empty lines included);
* ``no_url``  - the url field is empty;
* ``no_host`` - the url parses as a URI but has no server host.

A url that does not parse at all (a space, say) is still a search and is counted
under the empty host ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.functions.urls import uri_host, uri_parses


def split_line(line: Column) -> tuple[Column, Column]:
    """(query, url) of a log line; url is NULL when the line has no tab."""
    has_tab = F.instr(line, "\t") > 0
    query = F.when(has_tab, F.substring_index(line, "\t", 1)).otherwise(line)
    url = F.when(has_tab, F.substring_index(F.substring_index(line, "\t", 2), "\t", -1))
    return query, url


def parse_lines(rows: DataFrame) -> DataFrame:
    """Add query, url, host and error to rows that carry a ``line`` column."""
    query, url = split_line(F.col("line"))
    parsed = rows.withColumn("query", query).withColumn("url", url)
    host = uri_host("url")
    error = (
        F.when(F.col("url").isNull(), F.lit("no_tab"))
        .when(F.col("url") == "", F.lit("no_url"))
        .when(uri_parses("url") & host.isNull(), F.lit("no_host"))
    )
    parsed = parsed.withColumn("error", error)
    return parsed.withColumn(
        "host",
        F.when(F.col("error").isNotNull(), F.lit(None).cast("string"))
        .when(~uri_parses("url"), F.lit(""))
        .otherwise(host),
    )


def dedupe_log(raw: DataFrame) -> DataFrame:
    """One row per log_id; repeated deliveries are identical, so any copy will do.

    Keyed on the 8-byte log_id alone, reduced map-side before its shuffle; the columns
    a job never reads are pruned before it, so the shuffle carries only the line and
    the ids. Parsing then runs spread over the shuffle's partitions.
    """
    return raw.dropDuplicates(["log_id"])


def parse_search_log(raw: DataFrame) -> DataFrame:
    """Deduplicated, parsed log: log_id, logged_at, received_at, query, url, host, error."""
    return parse_lines(dedupe_log(raw)).select(
        "log_id", "logged_at", "received_at", "query", "url", "host", "error"
    )


def accepted_searches(raw: DataFrame, columns: tuple[str, ...] = ("query", "url", "host")) -> DataFrame:
    """Accepted rows, one per log_id, with ``log_id`` and only the given ``columns``."""
    accepted = parse_lines(dedupe_log(raw)).filter(F.col("error").isNull())
    return accepted.select("log_id", *columns)


def rejected_lines(raw: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """(log_id, error, *columns) of every distinct log_id whose line cannot be used.

    Copies are identical, so the rejected rows are picked before the dedupe and only
    they are shuffled.
    """
    rejected = parse_lines(raw).filter(F.col("error").isNotNull())
    return rejected.select("log_id", "error", *columns).dropDuplicates(["log_id"])
