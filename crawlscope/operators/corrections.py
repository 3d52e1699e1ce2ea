"""Did you mean: for a rare query, the frequent one that was probably meant.

Queries within two edits of each other share a key. Short ones become equal by deleting up to two
characters from each. Long ones would have too many such forms; they are cut in three, and two
edits leave one part as it is, moved by at most two places. Only queries that share a key are
compared, so the work grows with the number of queries and not with that of their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries of up to so many characters have keys by deletion, those of at least so many by parts.
#: The two overlap by more than two edits can change a length.
SHORT, LONG = 26, 23


def _without_one(text: Column) -> Column:
    """The text without its first, its second, ... character."""
    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0)
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def _deletions(text: Column) -> Column:
    once = _without_one(text)
    return F.concat(F.array(text), once, F.flatten(F.transform(once, lambda short: _without_one(short))))


def _part_keys(text: Column, size: Column, slack: int) -> Column:
    """Keys of the three parts of a text of ``size`` characters, as they stand in ``text`` moved by up to ``slack``."""
    def part(k: int, moved: int) -> Column:
        begin, end = F.floor(size * k / 3), F.floor(size * (k + 1) / 3)
        piece = F.substr(text, (begin + 1 + moved).cast("int"), (end - begin).cast("int"))
        key = F.concat_ws("\u0001", F.lit(str(k)), size.cast("string"), piece)
        return F.when((begin + moved >= 0) & (end + moved <= F.length(text)), key)

    return F.array(*(part(k, moved) for k in range(3) for moved in range(-slack, slack + 1)))


def _keyed(queries: DataFrame, slack: int) -> DataFrame:
    """``queries`` once for each of their keys; ``slack`` is 2 on one side of a comparison and 0 on the other."""
    text, size = F.col("query"), F.length("query")
    lengths = F.array(*(size + d for d in range(-slack, slack + 1)))
    parts = F.when(size >= LONG, F.flatten(F.transform(lengths, lambda other: _part_keys(text, other, slack))))
    deletions = F.when(size <= SHORT, _deletions(text))
    none = F.array().cast("array<string>")
    keys = F.array_distinct(F.concat(F.coalesce(deletions, none), F.coalesce(parts, none)))
    return queries.select("query", "n", F.explode(F.transform(F.array_compact(keys), lambda key: F.xxhash64(key))).alias("key"))


def query_corrections(totals: DataFrame, times: int = 10) -> DataFrame:
    """(query, n, suggestion, distance, suggestion_n) of every query with a likely correction.

    ``totals`` has distinct (query, n). A correction is at most two edits away, fewer than half the
    query's characters, and at least ``times`` as frequent. The nearest counts, then the most
    frequent, then the greatest.
    """
    # A query can correct others only if it is frequent itself, so few have to be looked up.
    frequent = _keyed(totals.filter(F.col("n") >= times), 0).select(F.col("query").alias("suggestion"), F.col("n").alias("suggestion_n"), "key")
    near = _keyed(totals, 2).join(frequent, "key").filter(
        (F.col("suggestion_n") >= times * F.col("n")) & (F.col("query") != F.col("suggestion"))
    )
    distance = F.levenshtein("query", "suggestion", 2)
    measured = near.withColumn("distance", distance).filter((F.col("distance") > 0) & (2 * F.col("distance") < F.length("query")))
    best = F.max(F.struct((-F.col("distance")).alias("closeness"), "suggestion_n", "suggestion")).alias("best")
    return measured.groupBy("query", "n").agg(best).select(
        "query", "n", "best.suggestion", (-F.col("best.closeness")).alias("distance"), "best.suggestion_n"
    )
