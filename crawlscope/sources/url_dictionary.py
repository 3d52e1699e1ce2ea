"""The URL dictionary: document id to URL, canonicalized once, one URL per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.functions.urls import canonical_url


def clean_url_dictionary(raw: DataFrame) -> DataFrame:
    """(doc_id, url): every line canonicalized, the greatest canonical url per id.

    Repeated lines change nothing and several ids may share a url.
    """
    return (
        raw.select("doc_id", canonical_url("url").alias("url"))
        .groupBy("doc_id")
        .agg(F.max("url").alias("url"))
    )
