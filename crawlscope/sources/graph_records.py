"""Node-record text for link graphs: bulk export and import, one line per node.

Fields are joined by `` <<sep>> `` and written as ``name:=value``; every list item is
followed by `` <<urlSep>> ``. Scores are written as the shortest decimal text that
reads back to the same double. On import a field is split at its first ``:=`` only.
Canonical URLs carry no spaces, so the separators cannot occur inside them. Line breaks
and backslashes are written as ``\\n``, ``\\r`` and ``\\\\``, so every record stays on its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEP = " <<sep>> "
URL_SEP = " <<urlSep>> "


def _on_one_line(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _as_it_was(line: Column) -> Column:
    """Undo ``_on_one_line``: pairs of backslashes are cut out first, so that they start nothing."""
    parts = F.transform(
        F.split(line, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    )
    return F.array_join(parts, "\\")


def _items(c: Column) -> Column:
    return F.concat(F.array_join(c, URL_SEP), F.when(F.size(c) > 0, F.lit(URL_SEP)).otherwise(F.lit("")))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}:="), value)


def _value(parts: Column, i: int) -> Column:
    f = F.get(parts, i)
    return F.substring(f, F.instr(f, ":=") + 2, 1 << 30)


def _list(text: Column) -> Column:
    arr = F.split(text, URL_SEP)
    return F.slice(arr, 1, F.size(arr) - 1)


def rank_records(graph: DataFrame) -> DataFrame:
    """Rank graph (url, rank, doc_id, is_leaf, links) as node-record text lines."""
    line = F.concat_ws(
        SEP,
        _field("url", F.col("url")),
        _field("pageRank", F.col("rank").cast("string")),
        _field("docId", F.col("doc_id").cast("string")),
        _field("isLeaf", F.when(F.col("is_leaf"), "true").otherwise("false")),
        _field("linksCount", F.size("links").cast("string")),
        _field("links", _items(F.col("links"))),
    )
    return graph.select(_on_one_line(line).alias("value"))


def parse_rank_records(lines: DataFrame) -> DataFrame:
    """Node-record lines (``value``) back into a rank graph."""
    p = F.split(_as_it_was(F.col("value")), SEP)
    return lines.select(
        _value(p, 0).alias("url"),
        _value(p, 1).cast("double").alias("rank"),
        _value(p, 2).cast("bigint").alias("doc_id"),
        (_value(p, 3) == "true").alias("is_leaf"),
        _list(_value(p, 5)).alias("links"),
    )


def hits_records(graph: DataFrame) -> DataFrame:
    """HITS graph (url, authority, hub, doc_id, in_links, out_links) as node-record lines."""
    line = F.concat_ws(
        SEP,
        _field("url", F.col("url")),
        _field("authority", F.col("authority").cast("string")),
        _field("hub", F.col("hub").cast("string")),
        _field("docId", F.col("doc_id").cast("string")),
        _field("inLinksCount", F.size("in_links").cast("string")),
        _field("inLinks", _items(F.col("in_links"))),
        _field("outLinksCount", F.size("out_links").cast("string")),
        _field("outLinks", _items(F.col("out_links"))),
    )
    return graph.select(_on_one_line(line).alias("value"))


def parse_hits_records(lines: DataFrame) -> DataFrame:
    """Node-record lines back into a HITS graph."""
    p = F.split(_as_it_was(F.col("value")), SEP)
    return lines.select(
        _value(p, 0).alias("url"),
        _value(p, 1).cast("double").alias("authority"),
        _value(p, 2).cast("double").alias("hub"),
        _value(p, 3).cast("bigint").alias("doc_id"),
        _list(_value(p, 5)).alias("in_links"),
        _list(_value(p, 7)).alias("out_links"),
    )


def write_rank_graph(graph: DataFrame, path: str) -> None:
    rank_records(graph).write.mode("errorifexists").text(path)


def read_rank_graph(spark: SparkSession, path: str) -> DataFrame:
    return parse_rank_records(spark.read.text(path))


def write_hits_graph(graph: DataFrame, path: str) -> None:
    hits_records(graph).write.mode("errorifexists").text(path)


def read_hits_graph(spark: SparkSession, path: str) -> DataFrame:
    return parse_hits_records(spark.read.text(path))
