"""Shared stages from the crawl dump and URL dictionary to pages, links and graphs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.operators import graph as G
from crawlscope.operators import links as L
from crawlscope.operators.ranking import IndexedGraph, index_graph
from crawlscope.session import checkpointed
from crawlscope.sources.crawl import crawl_anchors, payload_errors
from crawlscope.sources.tables import read_table
from crawlscope.sources.url_dictionary import clean_url_dictionary


@dataclass
class CrawlStages:
    """Lazily built stages of one crawl; anchors, pages and links are checkpointed once when first used."""

    spark: SparkSession
    tables: str

    @cached_property
    def crawl(self) -> DataFrame:
        return read_table(self.spark, self.tables, "crawl_dump")

    @cached_property
    def dictionary(self) -> DataFrame:
        """Clean URL dictionary (doc_id, url)."""
        return clean_url_dictionary(read_table(self.spark, self.tables, "url_dictionary"))

    @cached_property
    def anchors(self) -> DataFrame:
        """(doc_id, base_href, hrefs, error) per distinct crawled doc_id, checkpointed.

        Both the page table (which pages decode) and the link table (their hrefs) read
        it, so the crawl is inflated and scanned by Python once; only hrefs are stored.
        """
        return checkpointed(crawl_anchors(self.crawl))

    @cached_property
    def payloads(self) -> DataFrame:
        """(doc_id, error) per crawled doc_id, checkpointed: which pages decode.

        Taken from the anchors where a job has them anyway; else the HTML is only inflated,
        not parsed.
        """
        if "anchors" in vars(self):
            return self.anchors.select("doc_id", "error")
        return checkpointed(payload_errors(self.crawl))

    @cached_property
    def attached(self) -> DataFrame:
        """(doc_id, url, host, error) for pages that decoded."""
        ok = self.payloads.filter(F.col("error").isNull()).select("doc_id")
        return L.attach_urls(ok, self.dictionary).select("doc_id", "url", "host", "error")

    @cached_property
    def pages(self) -> DataFrame:
        """Surviving pages (url, doc_id, dropped): the lowest doc_id per canonical url.

        Checkpointed: the link table and the graph nodes both read it, and recomputing
        it means canonicalizing the whole dictionary and shuffling it again.
        """
        return checkpointed(L.dedupe_pages(self.attached.filter(F.col("error").isNull())))

    @cached_property
    def links(self) -> DataFrame:
        """Link table (doc_id, src, pos, dst), checkpointed so the HTML scan runs once."""
        return checkpointed(L.extract_links(self.page_anchors))

    @cached_property
    def page_anchors(self) -> DataFrame:
        """Surviving pages (doc_id, url, base_href, hrefs)."""
        anchors = self.anchors.select("doc_id", "base_href", "hrefs")  # first, so that the pages use the same scan
        return self.pages.select("url", "doc_id").join(anchors, "doc_id")

    @cached_property
    def weights(self) -> DataFrame:
        """Weighted edges (src, dst, weight)."""
        return L.link_weights(self.links)

    @cached_property
    def nodes(self) -> DataFrame:
        """Graph nodes (url, doc_id, out_degree)."""
        links = self.links
        return G.graph_nodes(self.pages, links)

    @cached_property
    def indexed(self) -> IndexedGraph:
        """The numbered, partitioned graph used by iterative jobs."""
        return index_graph(self.nodes, self.weights)


def crawl_stages(spark: SparkSession, tables: str) -> CrawlStages:
    return CrawlStages(spark, tables)
