"""crawlscope: web-crawl and search-log analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (URL canonicalization, hosts, tokens) and the
  two small per-row helpers that Spark has no built-in for (zlib inflate, HTML links).
* ``sources`` - readers and writers: tables, text lines, the search log, the URL
  dictionary, the crawl dump, wide-column exports, node-record text and score snapshots.
* ``operators`` - table-level jobs: query-log statistics, link extraction, graph
  building, PageRank and HITS, graph reports and traversals, robots rules, text counts.
* ``plans`` - end-to-end jobs over a folder of input tables, one function per report.
* ``streaming`` - Structured Streaming versions of the log, crawl and word-count jobs.
"""

__version__ = "0.1.0"
