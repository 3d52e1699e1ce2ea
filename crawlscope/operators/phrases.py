"""Pages that hold a phrase word for word, by an index of neighbouring words.

The index has one row per place of a page where two words follow each other, and only pairs that
some phrase has. A phrase is looked up by its rarest pair; each place found must then have all the
phrase's other pairs at the right distance. Every lookup is an equality on pair, page and place, so
frequent words cost one row per occurrence and never one per combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.session import checkpointed

_PAIR = ["first", "second"]


def _pairs(words: Column) -> Column:
    """Each word but the last with the one that follows it."""
    before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(before, lambda word, k: F.struct(word.alias("first"), F.get(words, k + 1).alias("second")))


def phrase_pages(phrases: DataFrame, pages: DataFrame) -> DataFrame:
    """(query, doc_id, n): at how many places a page holds all words of a query in a row.

    ``phrases`` has distinct (query, words) and ``pages`` (doc_id, words), one row per page.
    Phrases of a single word are left out; overlapping places count one by one.
    """
    several = phrases.filter(F.size("words") > 1)
    pairs = checkpointed(several.select("query", (F.size("words") - 1).alias("size"), F.posexplode(_pairs(F.col("words"))).alias("offset", "pair")))
    pairs = pairs.select("query", "size", "offset", "pair.*")
    places = pages.select("doc_id", F.posexplode(_pairs(F.col("words"))).alias("place", "pair")).select("doc_id", "place", "pair.*")
    index = checkpointed(places.join(pairs.select(*_PAIR).distinct(), _PAIR, "left_semi"))

    found = index.groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        pairs.join(found, _PAIR)
        .groupBy("query", "size")
        .agg(F.count(F.lit(1)).alias("present"), F.min(F.struct("n", "offset", *_PAIR)).alias("pair"))
        .filter("present = size")  # a phrase with a pair that no page has is nowhere
        .select("query", "size", "pair.offset", "pair.first", "pair.second")
    )
    starts = rarest.join(index, _PAIR).select(
        "query", "size", "doc_id", (F.col("place") - F.col("offset")).alias("start"), F.col("offset").alias("known")
    ).filter("start >= 0")
    others = (
        starts.filter("size > 1")
        .join(pairs.select("query", "offset", *_PAIR), "query")
        .filter("offset <> known")
        .withColumn("place", F.col("start") + F.col("offset"))
        .join(index, ["doc_id", "place", *_PAIR], "left_semi")
    )
    whole = others.groupBy("query", "size", "doc_id", "start").agg(F.count(F.lit(1)).alias("n")).filter("n = size - 1")
    places = starts.filter("size = 1").select("query", "doc_id").unionByName(whole.select("query", "doc_id"))
    return places.groupBy("query", "doc_id").agg(F.count(F.lit(1)).alias("n"))
