"""Command line: ``python -m crawlscope <job> ...`` (or through ``spark-submit``).

Jobs and their arguments:

* ``word-count SOURCE OUT`` - SOURCE is a table folder with corpus_lines, or line
  files, folders or globs separated by commas.
* ``best-query SOURCE OUT [--rejected PATH]`` - SOURCE is a table folder with search_log,
  or text files of ``query TAB url`` lines.
* ``import-dump CRAWL DICTIONARY OUT`` - text files of ``id TAB payload`` and ``id TAB url``
  lines to a table folder.
* ``dump-reports CRAWL DICTIONARY OUT`` - from the same text files to the top 30 of every
  PageRank and HITS round.
* ``rank-graph TABLES OUT [--rejected PATH]`` and ``hits-graph TABLES OUT [--rejected PATH]``
* ``pagerank GRAPH OUT [--rounds 7] [--damping 0.85]``
* ``hits GRAPH OUT [--rounds 5] [--scale 0.1]``
* ``rank-report GRAPH OUT`` and ``hits-report GRAPH OUT``; with ``--round N``, GRAPH is the
  output folder of a ``pagerank`` or ``hits`` run, and its round N is reported.
* ``robots-flags TABLES OUT [--compat]``

TABLES is a folder of Parquet input tables (``<name>.parquet``). Output folders must
not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from crawlscope.plans import batch
from crawlscope.plans.jobs import write_rejected_rows


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="crawlscope", description="Web-crawl and search-log jobs on Spark.")
    jobs = p.add_subparsers(dest="job", required=True)

    def job(name: str, first: str, help_text: str) -> argparse.ArgumentParser:
        sp = jobs.add_parser(name, help=help_text)
        sp.add_argument(first)
        sp.add_argument("out")
        return sp

    job("rejects", "tables", "all bad input that the jobs skip, with stage and reason")
    job("word-count", "source", "token frequencies as word TAB n")
    for name, help_text in (
        ("best-query", "most frequent query per host as host TAB query TAB n"),
        ("rank-graph", "link graph of a crawl as rank node records"),
        ("hits-graph", "link graph of a crawl as HITS node records"),
    ):
        job(name, "tables", help_text).add_argument("--rejected", help="folder for the rejected input rows")
    pr = job("pagerank", "graph", "damped PageRank rounds over rank node records")
    pr.add_argument("--rounds", type=int, default=7)
    pr.add_argument("--damping", type=float, default=0.85)
    ht = job("hits", "graph", "scaled hub and authority rounds over HITS node records")
    ht.add_argument("--rounds", type=int, default=5)
    ht.add_argument("--scale", type=float, default=0.1)
    for name, help_text in (
        ("rank-report", "top 30 URLs by rank and the graph totals"),
        ("hits-report", "top 30 URLs by authority and the graph totals"),
    ):
        job(name, "graph", help_text).add_argument("--round", type=int, help="report on this stored round of a run")
    for name, help_text in (
        ("import-dump", "text dumps of crawl and dictionary to a table folder"),
        ("dump-reports", "text dumps of crawl and dictionary to the top 30 of every round"),
    ):
        dump = jobs.add_parser(name, help=help_text)
        for argument in ("crawl", "dictionary", "out"):
            dump.add_argument(argument)
    job("robots-flags", "tables", "robots flag changes and the new pages snapshot").add_argument(
        "--compat", action="store_true", help="use the earlier suffix-rule and disabled-state rules"
    )
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "rejects":
        write_rejected_rows(spark, args.tables, args.out)
    elif args.job == "word-count":
        batch.write_word_count(spark, args.source, args.out)
    elif args.job == "best-query":
        batch.write_best_query(spark, args.tables, args.out, args.rejected)
    elif args.job == "rank-graph":
        batch.write_rank_graph(spark, args.tables, args.out, args.rejected)
    elif args.job == "hits-graph":
        batch.write_hits_graph(spark, args.tables, args.out, args.rejected)
    elif args.job == "pagerank":
        batch.write_pagerank(spark, args.graph, args.out, args.rounds, args.damping)
    elif args.job == "hits":
        batch.write_hits(spark, args.graph, args.out, args.rounds, args.scale)
    elif args.job == "import-dump":
        batch.import_dump(spark, args.crawl, args.dictionary, args.out)
    elif args.job == "dump-reports":
        batch.write_dump_reports(spark, args.crawl, args.dictionary, args.out)
    elif args.job in ("rank-report", "hits-report") and args.round is not None:
        kind = "pagerank" if args.job == "rank-report" else "hits"
        batch.write_round_report(spark, args.graph, args.out, kind, args.round)
    elif args.job == "rank-report":
        batch.write_rank_report(spark, args.graph, args.out)
    elif args.job == "hits-report":
        batch.write_hits_report(spark, args.graph, args.out)
    elif args.job == "robots-flags":
        batch.write_robots_changes(spark, args.tables, args.out, args.compat)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"crawlscope {args.job}").getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main()
