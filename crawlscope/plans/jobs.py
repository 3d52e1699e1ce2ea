"""End-to-end jobs over a folder of input tables.

Every function takes ``(spark, tables)`` where ``tables`` is a folder holding
``search_log``, ``url_dictionary``, ``crawl_dump``, ``page_cells``, ``site_cells`` and
``corpus_lines`` as Parquet, and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlscope.operators import changes as CH
from crawlscope.operators import compliance as CO
from crawlscope.operators import corrections as QC
from crawlscope.operators import crawl_queue as CQ
from crawlscope.operators import farms as FA
from crawlscope.operators import graph as G
from crawlscope.operators import links as L
from crawlscope.operators import phrases as PH
from crawlscope.operators import querylog as Q
from crawlscope.operators import ranking as R
from crawlscope.operators import robots as RB
from crawlscope.operators import structure as ST
from crawlscope.operators import text as T
from crawlscope.operators import traversal as TR
from crawlscope.operators.answers import answers, missing_words
from crawlscope.operators.quality import rejected_rows as union_rejected
from crawlscope.functions.tokens import is_wordish, text_tokens
from crawlscope.functions.urls import authority_host
from crawlscope.plans.crawl import CrawlStages, crawl_stages
from crawlscope.session import scratch_path, write_new
from crawlscope.sources import graph_records as GR
from crawlscope.sources.crawl import decode_crawl as decode_crawl_table
from crawlscope.sources.search_log import accepted_searches, rejected_lines
from crawlscope.sources.search_log import parse_search_log as parse_log
from crawlscope.sources.tables import read_table
from crawlscope.sources.wide_table import pages_view as pages_of, sites_view as sites_of

HOT_SHOP_HOME = "http://shop.brightmarket.example"


# ------------------------------------------------------------------ search log


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "search_log")


def _accepted(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Accepted searches, one per log_id, carrying only ``columns`` besides log_id."""
    return accepted_searches(_log(spark, tables), columns)


def parse_search_log(spark: SparkSession, tables: str) -> DataFrame:
    """Validated, split log lines: log_id, query, url, host, error."""
    return parse_log(_log(spark, tables)).select("log_id", "query", "url", "host", "error")


def best_query_per_host(spark: SparkSession, tables: str) -> DataFrame:
    """For each host, the query leading to it most often (greatest query on ties)."""
    return Q.top_query_per_host(_accepted(spark, tables, "host", "query"))


def host_query_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How often each query leads to each host."""
    return Q.host_query_counts(_accepted(spark, tables, "host", "query"))


def rolling_distinct_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct queries of the last 24 hours per host and overall, from stored hourly summaries."""
    path = scratch_path(spark, "hourly-summaries")
    Q.hourly_summaries(_accepted(spark, tables, "host", "logged_at", "query")).write.parquet(path)
    return Q.rolling_distinct_queries(spark.read.parquet(path))


def query_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """For rare queries, the frequent one that was probably meant."""
    return QC.query_corrections(query_totals(spark, tables).select("query", "n"))


def log_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted log rows keyed by host and decoded path."""
    return Q.log_paths(_accepted(spark, tables, "host", "url"))


def query_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Popularity of each query and the number of hosts it reaches."""
    return Q.query_totals(_accepted(spark, tables, "query", "host"))


def log_url_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Search landings per canonical page URL."""
    return Q.log_url_hits(_accepted(spark, tables, "host", "url", "query"))


def best_query_per_page(spark: SparkSession, tables: str) -> DataFrame:
    """The most frequent query for each canonical page URL."""
    return Q.best_query_per_page(_accepted(spark, tables, "host", "url", "query"))


def hourly_host_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Search traffic per host and UTC hour of event time."""
    return Q.hourly_host_traffic(_accepted(spark, tables, "host", "logged_at", "query"))


def late_log_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Log rows received more than an hour after they were logged."""
    return Q.late_rows(_log(spark, tables).select("log_id", "logged_at", "received_at"), 3600)


def approx_distinct_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct queries per host (exact for small hosts)."""
    return Q.approx_distinct_queries(_accepted(spark, tables, "host", "query"))


def approx_heavy_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Queries making up at least a thousandth of accepted searches."""
    return Q.heavy_items(_accepted(spark, tables, "query").select("query"), "query", 0.001)


# ----------------------------------------------------------------------- crawl


def decode_crawl(spark: SparkSession, tables: str) -> DataFrame:
    """The crawl dump as a page table (doc_id, html, error)."""
    return decode_crawl_table(read_table(spark, tables, "crawl_dump"))


def url_dictionary_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Id-to-URL pairs with canonical URLs, one per id."""
    return crawl_stages(spark, tables).dictionary


def attach_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded pages with canonical URL and host; unknown ids and hostless URLs marked."""
    return crawl_stages(spark, tables).attached


def dedupe_pages(spark: SparkSession, tables: str) -> DataFrame:
    """One crawled document per canonical URL."""
    return crawl_stages(spark, tables).pages


def _page_index(c: CrawlStages) -> DataFrame:
    words = T.page_words(decode_crawl_table(c.crawl).select("doc_id", "html"))
    return words.join(c.pages.select("doc_id", "url"), "doc_id").select("word", "url", "n")


def page_index(spark: SparkSession, tables: str) -> DataFrame:
    """Inverted index of the crawl: every word with the pages whose text holds it."""
    return _page_index(crawl_stages(spark, tables))


def _url_ranks(c: CrawlStages) -> DataFrame:
    """(url, rank, doc_id) after seven PageRank rounds."""
    return R.with_urls(c.indexed, R.pagerank(c.indexed, 7), "doc_id").select("url", "rank", "doc_id")


def answer_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Each logged query with the thirty most important crawled pages that hold all its words."""
    c = crawl_stages(spark, tables)
    ranks = _url_ranks(c)  # first, so that the index takes the pages from the same scan
    return answers(_accepted(spark, tables, "query").select("query"), _page_index(c), ranks, 30)


def crawl_queue(spark: SparkSession, tables: str) -> DataFrame:
    """What to fetch next: known, uncrawled URLs that robots rules allow, the best of each host first."""
    c = crawl_stages(spark, tables)
    return CQ.crawl_queue(c.dictionary, _url_ranks(c), site_rules(spark, tables))


def landing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing page of the search log: searches, best query, whether it is crawled or disallowed, and its rank."""
    landings = Q.landing_pages(_accepted(spark, tables, "host", "url", "query"), site_rules(spark, tables))
    crawled = F.coalesce(F.col("doc_id") >= 0, F.lit(False))
    return landings.join(_url_ranks(crawl_stages(spark, tables)), "url", "left").select(
        "url", "searches", "query", crawled.alias("crawled"), "rank", "disallowed"
    )


def extract_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link table with absolute, canonical targets."""
    return crawl_stages(spark, tables).links


def link_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Hrefs dropped while resolving the links of each page, with the reason."""
    return L.link_rejects(crawl_stages(spark, tables).page_anchors)


def frontier(spark: SparkSession, tables: str) -> DataFrame:
    """Link targets the URL dictionary does not know."""
    c = crawl_stages(spark, tables)
    return L.frontier(c.links, c.dictionary)


def invert_links(spark: SparkSession, tables: str) -> DataFrame:
    """Backlink index: every linked URL with its sources."""
    return L.invert_links(crawl_stages(spark, tables).links)


def backlink_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Backlink index whose rows stay small, however popular a URL is."""
    return L.backlink_chunks(crawl_stages(spark, tables).links)


def link_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated links collapsed into weighted edges."""
    return crawl_stages(spark, tables).weights


def host_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link counts between hosts."""
    return L.host_links(crawl_stages(spark, tables).links)


def crawl_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Per host, crawled pages and first and last fetch time."""
    c = crawl_stages(spark, tables)
    return L.crawl_freshness(c.crawl, c.dictionary)


def fetch_compliance(spark: SparkSession, tables: str) -> DataFrame:
    """Each fetch with the robots text in force at that moment and whether it forbade the page."""
    c = crawl_stages(spark, tables)
    return CO.fetch_compliance(c.crawl, c.dictionary, read_table(spark, tables, "site_cells"))


def page_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Text added to or removed from a page between one fetch and the next."""
    return CH.page_changes(read_table(spark, tables, "crawl_dump"))


def phrase_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Logged queries with the crawled pages that hold them as an exact phrase."""
    c = crawl_stages(spark, tables)
    pages = decode_crawl_table(c.crawl).select("doc_id", T.page_tokens(F.col("html")).alias("words"))
    queries = _accepted(spark, tables, "query").select("query").distinct()
    phrases = queries.select("query", F.filter(text_tokens(F.col("query")), is_wordish).alias("words"))
    return PH.phrase_pages(phrases, pages).join(c.pages, "doc_id").select("query", "url", "n")


def content_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Words of the searches that lead to a crawled page but stand nowhere in its text."""
    c = crawl_stages(spark, tables)
    return missing_words(Q.canonical_landings(_accepted(spark, tables, "host", "url", "query")), c.pages, _page_index(c))


# ---------------------------------------------------------------------- graphs


def build_rank_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Rank graph: one node per URL with its out-links in document order."""
    c = crawl_stages(spark, tables)
    return G.rank_graph(c.nodes, c.links)


def build_hits_graph(spark: SparkSession, tables: str) -> DataFrame:
    """HITS graph: one node per URL with in-links and out-links."""
    c = crawl_stages(spark, tables)
    return G.hits_graph(c.nodes, c.links)


def rank_report_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Node and leaf totals, a leaf having no out-links."""
    return G.rank_graph_stats(crawl_stages(spark, tables).nodes)


def hits_report_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Node and leaf totals, a leaf being an uncrawled URL."""
    return G.hits_graph_stats(crawl_stages(spark, tables).nodes)


def top_in_degree(spark: SparkSession, tables: str) -> DataFrame:
    """The thirty URLs with the most in-links."""
    return G.top_in_degree(L.in_degrees(crawl_stages(spark, tables).weights), 30)


def out_degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Number of crawled pages per out-degree."""
    return G.out_degree_histogram(crawl_stages(spark, tables).nodes)


def unlinked_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Crawled pages no other page links to."""
    c = crawl_stages(spark, tables)
    return G.unlinked_pages(c.nodes, c.weights)


def approx_in_degree_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Quantiles of the in-degree distribution of linked URLs."""
    ps = [0.5, 0.9, 0.99, 0.999]
    deg = L.in_degrees(crawl_stages(spark, tables).weights)
    q = deg.agg(F.percentile_approx("in_degree", ps, 10000).alias("v"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").cast("bigint").alias("value"))


def rank_graph_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """The rank graph exported as node-record text and read back."""
    path = scratch_path(spark, "rank-records")
    GR.write_rank_graph(build_rank_graph(spark, tables), path)
    return GR.read_rank_graph(spark, path)


def hits_graph_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """The HITS graph exported as node-record text and read back."""
    path = scratch_path(spark, "hits-records")
    GR.write_hits_graph(build_hits_graph(spark, tables), path)
    return GR.read_hits_graph(spark, path)


def _without_www(host):
    return F.regexp_replace(host, r"^www\.", "")


def search_crawl_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per searched host, its searches and the crawled pages on it."""
    log = _accepted(spark, tables, "host").filter(F.col("host") != "")
    searches = log.groupBy(_without_www(F.col("host")).alias("host")).agg(F.count(F.lit(1)).alias("searches"))
    pages = crawl_stages(spark, tables).pages.select(_without_www(authority_host("url")).alias("host"), "url")
    per_host = pages.filter(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    return searches.join(per_host, "host", "left").select(
        "host", "searches", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages")
    )


# --------------------------------------------------------------------- ranking


def _pagerank_state(spark: SparkSession, tables: str, iterations: int = 7):
    g = crawl_stages(spark, tables).indexed
    return g, R.pagerank(g, iterations)


def pagerank_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """Rank of every URL after seven damped PageRank rounds."""
    g, state = _pagerank_state(spark, tables)
    return R.with_urls(g, state.drop("is_leaf"), "doc_id", "is_leaf").select("url", "rank", "doc_id", "is_leaf")


def pagerank_step(spark: SparkSession, tables: str) -> DataFrame:
    """One PageRank round from the built graph's ranks of 1.0."""
    g, state = _pagerank_state(spark, tables, 1)
    return R.with_urls(g, state.drop("is_leaf"), "doc_id", "is_leaf").select("url", "rank", "doc_id", "is_leaf")


def rank_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Every PageRank round's ranks, numbered 0 to 7."""
    g, _ = _pagerank_state(spark, tables)
    snaps = R.read_snapshots(spark, g.store)
    return R.with_urls(g, snaps).select(F.col("iteration").cast("int").alias("iteration"), "url", "rank")


def dangling_mass(spark: SparkSession, tables: str) -> DataFrame:
    """Leaf rank and node count per PageRank round 0 to 7."""
    g, _ = _pagerank_state(spark, tables)
    snaps = R.read_snapshots(spark, g.store)
    return snaps.groupBy(F.col("iteration").cast("int").alias("iteration")).agg(
        F.coalesce(F.sum(F.when(F.col("is_leaf"), F.col("rank"))), F.lit(0.0)).alias("leaf_rank"),
        F.count(F.lit(1)).alias("total_nodes"),
    )


def rank_report_top30(spark: SparkSession, tables: str) -> DataFrame:
    """The thirty most important URLs after seven rounds."""
    ranks = pagerank_rounds(spark, tables).withColumn("r6", F.round("rank", 6))
    return G.top_k(ranks, [F.desc("r6"), F.desc("url")], 30).select("pos", "url", "rank", "doc_id", "is_leaf")


def pagerank_converged(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank iterated to its fixed point."""
    g = crawl_stages(spark, tables).indexed
    state, rounds = R.pagerank_converged(g)
    return R.with_urls(g, state).select("url", "rank", F.lit(rounds).cast("int").alias("rounds"))


def host_rank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of whole sites over cross-host link counts, seven rounds from 1.0.

    A host's outgoing rank is shared in proportion to its link counts to each other
    host; hosts without outgoing cross-host links are the leaves.
    """
    nodes, edges = G.host_graph(L.host_links(crawl_stages(spark, tables).links))
    g = R.index_graph(nodes, edges)
    state = R.pagerank(g, 7)
    return R.with_urls(g, state.drop("is_leaf"), "is_leaf").select(
        F.col("url").alias("host"), "rank", "is_leaf"
    )


def host_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Hub and authority scores of whole sites over cross-host link counts, five rounds from 1.0."""
    nodes, edges = G.host_graph(L.host_links(crawl_stages(spark, tables).links))
    g = R.index_graph(nodes, edges)
    return R.with_urls(g, R.hits(g, 5)).select(F.col("url").alias("host"), "authority", "hub")


def pagerank_compat(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank on the earlier graph layout (late-added targets, lost ids), to compare with outputs made under it."""
    c = crawl_stages(spark, tables)
    known = c.dictionary.select("url").distinct()
    nodes = c.nodes.withColumn("is_leaf", F.col("out_degree") == 0)
    g = R.index_graph(nodes, c.weights)
    pages = c.pages.select("url", F.lit(True).alias("present"))
    outside = c.nodes.filter(F.col("doc_id") < 0).select("url").join(known, "url", "left_anti").select(
        "url", F.lit(True).alias("present")
    )
    start = g.vertices.join(pages.unionByName(outside), "url").select("vid", "is_leaf", F.lit(1.0).alias("rank"))
    state = R.pagerank(g, 7, step=R.pagerank_compat_step, initial=start)
    out = state.join(g.vertices.select("vid", "url", "doc_id", "out_degree"), "vid")
    return out.select(
        "url",
        "rank",
        F.when(F.col("out_degree") > 0, F.col("doc_id")).otherwise(F.lit(-1)).cast("bigint").alias("doc_id"),
        "is_leaf",
    )


def _hits_state(spark: SparkSession, tables: str, iterations: int = 5):
    g = crawl_stages(spark, tables).indexed
    return g, R.hits(g, iterations)


def hits_rounds(spark: SparkSession, tables: str) -> DataFrame:
    """Hub and authority scores after five scaled HITS rounds."""
    g, state = _hits_state(spark, tables)
    return R.with_urls(g, state, "doc_id").select("url", "authority", "hub", "doc_id")


def hits_step(spark: SparkSession, tables: str) -> DataFrame:
    """One simultaneous HITS update from scores of 1.0."""
    g, state = _hits_state(spark, tables, 1)
    return R.with_urls(g, state, "doc_id").select("url", "authority", "hub", "doc_id")


def hits_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Every HITS round's scores, numbered 0 to 5."""
    g, _ = _hits_state(spark, tables)
    snaps = R.read_snapshots(spark, g.store, "hits")
    return R.with_urls(g, snaps).select(
        F.col("iteration").cast("int").alias("iteration"), "url", "authority", "hub"
    )


def hits_report_top30(spark: SparkSession, tables: str) -> DataFrame:
    """The thirty best authorities after five HITS rounds."""
    scores = hits_rounds(spark, tables).withColumn("a6", F.round("authority", 6))
    return G.top_k(scores, [F.desc("a6"), F.desc("url")], 30).select("pos", "url", "authority", "hub", "doc_id")


def hits_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Textbook unit-length hub and authority scores at convergence."""
    g = crawl_stages(spark, tables).indexed
    state, _ = R.hits_normalized(g)
    return R.with_urls(g, state).select("url", "authority", "hub")


def link_hops(spark: SparkSession, tables: str) -> DataFrame:
    """Links between the hot shop's home page and every URL it reaches."""
    g = crawl_stages(spark, tables).indexed
    return R.with_urls(g, TR.link_hops(g, HOT_SHOP_HOME)).select("url", F.col("hops").cast("int").alias("hops"))


def link_components(spark: SparkSession, tables: str) -> DataFrame:
    """Weakly connected components, named by their smallest URL."""
    g = crawl_stages(spark, tables).indexed
    labels = TR.link_components(g)
    names = g.vertices.select(F.col("vid").alias("component"), F.col("url").alias("component_url"))
    return R.with_urls(g, labels).join(names, "component").select(
        "url", F.col("component_url").alias("component")
    )


def link_farms(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of crawled pages that link to nearly the same URLs, named by their smallest URL."""
    g = crawl_stages(spark, tables).indexed
    names = g.vertices.select(F.col("vid").alias("farm"), F.col("url").alias("farm_url"))
    return R.with_urls(g, FA.link_farms(g)).join(names, "farm").select("url", F.col("farm_url").alias("farm"), "targets")


def link_bow_tie(spark: SparkSession, tables: str) -> DataFrame:
    """Which URLs form the strongly connected core of the web, lead into it, follow from it, or neither."""
    g = crawl_stages(spark, tables).indexed
    return R.with_urls(g, TR.bow_tie(g)).select("url", "part")


def link_triangles(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbours of every URL and the triangles it forms with them."""
    g = crawl_stages(spark, tables).indexed
    return R.with_urls(g, ST.triangles(g)).select("url", "neighbours", "triangles")


def link_cores(spark: SparkSession, tables: str) -> DataFrame:
    """Core number of every URL in the link graph."""
    g = crawl_stages(spark, tables).indexed
    return R.with_urls(g, ST.cores(g)).select("url", "core")


def harmonic_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """How close every URL is to those that reach it by links."""
    g = crawl_stages(spark, tables).indexed
    return R.with_urls(g, ST.harmonic_centrality(g)).select("url", "harmonic")


# ---------------------------------------------------------------------- robots


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return pages_of(read_table(spark, tables, "page_cells"))


def _sites(spark: SparkSession, tables: str) -> DataFrame:
    return sites_of(read_table(spark, tables, "site_cells"))


def pages_view(spark: SparkSession, tables: str) -> DataFrame:
    """One row per page: row_key, url, disabled, title."""
    return _pages(spark, tables)


def sites_view(spark: SparkSession, tables: str) -> DataFrame:
    """One row per site: row_key, site, robots."""
    return _sites(spark, tables)


def site_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Each host's robots rules."""
    return RB.site_rules(_sites(spark, tables))


def flag_disallowed(spark: SparkSession, tables: str) -> DataFrame:
    """Pages marked when their path matches a rule of their host."""
    return RB.flag_disallowed(_pages(spark, tables), _sites(spark, tables)).select(
        "row_key", "url", "host", "path", "disallowed"
    )


def robots_flag_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Pages whose disabled flag must change."""
    return RB.flag_changes(_pages(spark, tables), _sites(spark, tables))


def robots_flag_changes_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Flag changes under the earlier suffix-rule and disabled-state rules, to compare with outputs made under them."""
    return RB.flag_changes(_pages(spark, tables), _sites(spark, tables), compat=True)


def robots_apply_changes(spark: SparkSession, tables: str) -> DataFrame:
    """A new pages snapshot with the flag changes upserted, written beside the input."""
    pages = _pages(spark, tables)
    changes = RB.flag_changes(pages, _sites(spark, tables))
    path = scratch_path(spark, "pages-snapshot")
    RB.apply_flag_changes(pages, changes).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def disallowed_per_host(spark: SparkSession, tables: str) -> DataFrame:
    """Per host: pages, disallowed pages, disabled pages and whether a site row exists."""
    return RB.disallowed_per_host(_pages(spark, tables), _sites(spark, tables))


def rule_hits(spark: SparkSession, tables: str) -> DataFrame:
    """How many pages each robots rule blocks."""
    return RB.rule_hits(_pages(spark, tables), _sites(spark, tables))


def pages_without_site(spark: SparkSession, tables: str) -> DataFrame:
    """Pages whose host has no usable site row."""
    return RB.pages_without_site(_pages(spark, tables), _sites(spark, tables))


def title_index(spark: SparkSession, tables: str) -> DataFrame:
    """Words of page titles with the number of pages carrying each."""
    return T.title_index(_pages(spark, tables))


# ------------------------------------------------------------------------ text


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "corpus_lines")


def tokenize_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token of every corpus line, in order."""
    return T.tokenize(_corpus(spark, tables), "line", ("line_id",))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Token frequencies over the whole corpus."""
    return T.word_count(_corpus(spark, tables))


def word_count_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Token frequencies within each corpus file."""
    return T.word_count_per_file(_corpus(spark, tables))


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    """The thirty most frequent word tokens."""
    return T.top_words(T.word_count(_corpus(spark, tables)), 30)


def approx_heavy_words(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens making up at least a thousandth of the corpus."""
    return Q.heavy_items(T.words(_corpus(spark, tables)), "word", 0.001)


# ----------------------------------------------------------------- data quality


def rejected_rows(spark: SparkSession, tables: str) -> DataFrame:
    """All bad input the jobs skip, with stage and reason, written as a table of its own."""
    path = scratch_path(spark, "rejected")
    write_rejected_rows(spark, tables, path)
    return spark.read.parquet(path)


def write_rejected_rows(spark: SparkSession, tables: str, out: str) -> None:
    """Write (stage, key, error) of all bad input to the new folder ``out``."""
    c = crawl_stages(spark, tables)
    log = rejected_lines(_log(spark, tables)).select(F.col("log_id").alias("key"), "error")
    crawl = c.payloads.select(F.col("doc_id").alias("key"), "error")
    attach = c.attached.select(F.col("doc_id").alias("key"), "error")
    rejects = union_rejected(
        {
            "search_log": log,
            "crawl": crawl,
            "attach": attach,
            "pages": RB.rejected_pages(_pages(spark, tables)),
            "sites": RB.rejected_sites(_sites(spark, tables)),
        }
    )
    write_new(rejects, out)
