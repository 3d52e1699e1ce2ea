"""What changed between two fetches of a page.

A page is cut into pieces by its own markup, so a paragraph put in front moves the others but does
not alter them. Each fetch adds its pieces to its own account and takes them from the account of the
fetch that follows: what is left there has changed. No two texts are ever compared directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.functions.html_links import text_stretches_udf
from crawlscope.functions.inflate import inflate_udf
from crawlscope.functions.tokens import is_wordish
from crawlscope.operators.crawl_queue import places
from crawlscope.operators.text import counted
from crawlscope.session import checkpointed
from crawlscope.sources.crawl import distinct_fetches, payload_bytes


def page_changes(crawl: DataFrame) -> DataFrame:
    """(doc_id, fetched_at, piece, change): pieces that a fetch has more or less often than the one before.

    A piece is the text between two tags or comments, if it holds a word. The first fetch of a page
    is compared with an empty page; fetches that do not decode are left out.
    """
    html = inflate_udf(payload_bytes(F.col("payload")))
    pieces = counted(F.filter(text_stretches_udf(html), is_wordish))
    fetches = distinct_fetches(crawl).select("doc_id", "fetched_at", pieces.alias("pieces")).filter("pieces is not null")
    fetches = checkpointed(fetches)

    order = places(fetches.select("doc_id", "fetched_at"), "doc_id", F.asc("fetched_at"))
    order = checkpointed(order)
    following = order.select("doc_id", (F.col("pos") - 1).alias("pos"), F.col("fetched_at").alias("next_at"))
    accounts = order.join(following, ["doc_id", "pos"], "left").select("doc_id", "fetched_at", "next_at")

    held = fetches.join(accounts, ["doc_id", "fetched_at"]).select("doc_id", "fetched_at", "next_at", F.explode("pieces").alias("p"))
    entry = lambda at, n: F.struct(F.col(at).alias("fetched_at"), n.alias("n"))
    entries = F.array(entry("fetched_at", F.col("p.n")), entry("next_at", -F.col("p.n")))
    booked = held.select("doc_id", F.col("p.word").alias("piece"), F.explode(entries).alias("e")).filter("e.fetched_at is not null")
    return (
        booked.groupBy("doc_id", F.col("e.fetched_at").alias("fetched_at"), "piece")
        .agg(F.sum("e.n").alias("change"))
        .filter("change <> 0")
    )
