"""Whether each fetch kept to the robots text that was in force when it was made.

Every version of a site's robots text holds from its own time to the next one's. A fetch is joined
to the bare times of its host first, which tells the version; the rules follow by host and version.
Both tables of times and rules are small next to the fetches, so a host with a third of all fetches
is joined where its fetches are, or split by adaptive execution, and no window gathers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.functions.urls import decoded_path, uri_host
from crawlscope.operators.robots import rule_matches, rule_of_line, usable_sites
from crawlscope.sources.wide_table import sites_view


def _plain_host(host):
    return F.replace(host, F.lit("www."), F.lit(""))


def robots_history(site_cells: DataFrame) -> DataFrame:
    """(host, row_key, since, until, rules): every robots text of the usable sites and when it held, in milliseconds.

    Hosts that differ in ``www.`` alone are one, so several sites may hold at a time. An empty text
    holds like any other and has no rules; the newest text has no end.
    """
    sites = usable_sites(sites_view(site_cells)).select("row_key", _plain_host(F.col("host")).alias("host"))
    texts = site_cells.filter("family = 'info' and qualifier = 'robots'").groupBy("row_key", F.col("ts").alias("since")).agg(
        F.make_valid_utf8(F.max("value").cast("string")).alias("robots")
    )
    rules = F.filter(F.transform(F.split("robots", "\n"), lambda line: rule_of_line(line)), lambda rule: rule.isNotNull())
    until = F.lead("since").over(Window.partitionBy("row_key").orderBy("since"))  # the versions of one text
    return texts.join(sites, "row_key").select(
        "host", "row_key", "since", until.alias("until"), F.array_distinct(rules).alias("rules")
    )


def rules_in_force(history: DataFrame) -> DataFrame:
    """(host, robots_ts, rules): all rules of a host from each change of any of its texts on."""
    changes = history.select("host", F.col("since").alias("robots_ts")).distinct()
    held = (F.col("since") <= F.col("robots_ts")) & (F.col("until").isNull() | (F.col("robots_ts") < F.col("until")))
    return changes.join(history, "host").filter(held).groupBy("host", "robots_ts").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules")
    )


def fetch_compliance(crawl: DataFrame, dictionary: DataFrame, site_cells: DataFrame) -> DataFrame:
    """(doc_id, fetched_at, url, robots_ts, disallowed): each distinct fetch of a known page with a host.

    ``robots_ts`` is the time of the newest robots text at the moment of the fetch, NULL if there
    was none yet, and ``disallowed`` tells whether any rule in force forbade the path.
    """
    fetches = crawl.select("doc_id", "fetched_at").distinct().join(dictionary, "doc_id")
    fetches = fetches.select("doc_id", "fetched_at", "url", _plain_host(uri_host("url")).alias("host")).filter("host is not null")

    in_force = rules_in_force(robots_history(site_cells))
    times = in_force.groupBy("host").agg(F.collect_list("robots_ts").alias("times"))
    fetched = F.unix_millis("fetched_at")
    newest = F.array_max(F.filter("times", lambda t: t <= fetched))
    timed = fetches.join(times, "host", "left").withColumn("robots_ts", newest).drop("times")

    path = F.coalesce(decoded_path("url"), F.lit(""))
    forbidden = F.exists("rules", lambda rule: rule_matches(F.col("path"), rule))
    return timed.join(in_force, ["host", "robots_ts"], "left").withColumn("path", path).select(
        "doc_id", "fetched_at", "url", "robots_ts", F.coalesce(forbidden, F.lit(False)).alias("disallowed")
    )
