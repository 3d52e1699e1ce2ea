"""Link graphs keyed by canonical URL.

The working form is ``nodes(url, doc_id, out_degree)`` plus weighted ``edges(src, dst,
weight)``; the array-valued rank and HITS graphs are export views built from them.
Every node is a surviving crawled page or a distinct link target; a target that is no
such page has ``doc_id = -1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def graph_nodes(pages: DataFrame, links: DataFrame) -> DataFrame:
    """(url, doc_id, out_degree): one row per page and per outside link target.

    ``pages`` holds the deduplicated pages (url, doc_id); out_degree counts links with
    repeats and is 0 for targets and for pages without links.
    """
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    crawled = pages.select("url", "doc_id").join(
        out_deg.withColumnRenamed("src", "url"), "url", "left"
    ).select("url", "doc_id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))
    targets = links.select(F.col("dst").alias("url")).distinct().join(
        pages.select("url"), "url", "left_anti"
    )
    outside = targets.select("url", F.lit(-1).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("out_degree"))
    return crawled.unionByName(outside)


def host_graph(host_links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Site-level graph from host link counts: (nodes, weighted edges).

    Nodes are every host on either side of ``host_links`` (src_host, dst_host, links),
    as ``(url, doc_id, out_degree)`` with the host in ``url`` and ``doc_id = -1``; edges
    are the cross-host pairs ``(src, dst, weight)``. out_degree is a host's total
    outgoing cross-host weight, so a host that only links to itself is a leaf.
    """
    cross = host_links.filter(F.col("src_host") != F.col("dst_host")).select(
        F.col("src_host").alias("src"), F.col("dst_host").alias("dst"), F.col("links").cast("bigint").alias("weight")
    )
    out_deg = cross.groupBy("src").agg(F.sum("weight").cast("bigint").alias("out_degree"))
    hosts = (
        host_links.select(F.col("src_host").alias("url"))
        .unionByName(host_links.select(F.col("dst_host").alias("url")))
        .distinct()
    )
    nodes = hosts.join(out_deg.withColumnRenamed("src", "url"), "url", "left").select(
        "url",
        F.lit(-1).cast("bigint").alias("doc_id"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )
    return nodes, cross


def ordered_out_links(links: DataFrame) -> DataFrame:
    """(url, links): each source's targets in document order (a page has a bounded number)."""
    return links.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("pos", "dst"))).alias("l")
    ).select(F.col("src").alias("url"), F.col("l.dst").alias("links"))


def rank_graph(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Rank graph view (url, rank, doc_id, is_leaf, links), every rank 1.0."""
    out = ordered_out_links(links)
    empty = F.array().cast("array<string>")
    return nodes.join(out, "url", "left").select(
        "url",
        F.lit(1.0).alias("rank"),
        "doc_id",
        (F.col("out_degree") == 0).alias("is_leaf"),
        F.coalesce("links", empty).alias("links"),
    )


def hits_graph(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """HITS graph view (url, authority, hub, doc_id, in_links, out_links), scores 1.0."""
    out = ordered_out_links(links).withColumnRenamed("links", "out_links")
    inl = links.groupBy("dst").agg(F.sort_array(F.collect_list("src")).alias("in_links"))
    empty = F.array().cast("array<string>")
    return (
        nodes.join(out, "url", "left")
        .join(inl.withColumnRenamed("dst", "url"), "url", "left")
        .select(
            "url",
            F.lit(1.0).alias("authority"),
            F.lit(1.0).alias("hub"),
            "doc_id",
            F.coalesce("in_links", empty).alias("in_links"),
            F.coalesce("out_links", empty).alias("out_links"),
        )
    )


def rank_graph_stats(nodes: DataFrame) -> DataFrame:
    """(total_nodes, total_leaves) where a leaf has no out-links."""
    return nodes.agg(
        F.count(F.lit(1)).alias("total_nodes"),
        F.count_if(F.col("out_degree") == 0).alias("total_leaves"),
    )


def hits_graph_stats(nodes: DataFrame) -> DataFrame:
    """(total_nodes, total_leaves) where a leaf is a URL that was not crawled."""
    return nodes.agg(
        F.count(F.lit(1)).alias("total_nodes"),
        F.count_if(F.col("doc_id") < 0).alias("total_leaves"),
    )


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with their position ``pos`` (1-based).

    ``orderBy().limit()`` plans as a per-partition top-k plus a final merge, so there
    is no global sort; only the ``k`` survivors are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def top_in_degree(degrees: DataFrame, k: int = 30) -> DataFrame:
    """(pos, url, in_degree, distinct_sources): most linked-to URLs, greater url on ties."""
    return top_k(degrees, [F.desc("in_degree"), F.desc("url")], k).select(
        "pos", "url", "in_degree", "distinct_sources"
    )


def out_degree_histogram(nodes: DataFrame) -> DataFrame:
    """(out_degree, pages): number of crawled pages with each out-degree, 0 included."""
    return nodes.filter(F.col("doc_id") >= 0).groupBy("out_degree").agg(
        F.count(F.lit(1)).alias("pages")
    )


def unlinked_pages(nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """(url, doc_id, out_degree): crawled pages that no other URL links to."""
    linked = weights.filter(F.col("src") != F.col("dst")).select(F.col("dst").alias("url"))
    return nodes.filter(F.col("doc_id") >= 0).join(linked, "url", "left_anti").select(
        "url", "doc_id", "out_degree"
    )
