"""Exact top-k search by inner product of integer vectors.

Queries and candidates are dealt into groups of bounded size, and every pair of groups is one
task: a few tiled matrix products, each followed by a partial selection of the best
candidates per query. The short lists of the tasks are then merged as a tree, sixteen at a
time, so that no task ever sees more than a few lists of a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.vectors import matrices

_TILE = 2048
_FAN = 16
_EXACT = 2.0**53
_LONG = np.iinfo(np.int64)


def _integers(table: pa.Table, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids in ascending order, floor(scale * vector)) per length; of equal ids the greatest vector stays."""
    ids = np.asarray(table["vec_id"])
    for rows, matrix in matrices(table["embedding"]):
        own, whole = ids[rows], np.floor(scale * matrix)
        order = np.argsort(own, kind="stable")
        if len(np.unique(own)) < len(own):
            order = np.lexsort((*whole.T[::-1], own))
            order = order[np.append(own[order][1:] != own[order][:-1], True)]
        yield own[order], whole[order]


def _scores(asked: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Exact inner products as integers, held within the range of a long."""
    if np.abs(asked).max() * np.abs(held).max() * asked.shape[1] < _EXACT:
        return (asked @ held.T).astype(np.int64)  # every partial sum is exact in a double
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(asked) @ whole(held).T, _LONG.min, _LONG.max).astype(np.int64)


def _best(query_ids: np.ndarray, asked: np.ndarray, ids: np.ndarray, held: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, candidate, score) of the best ``k`` candidates per query; ties go to smaller ids."""
    found_ids = np.zeros((len(asked), 0), np.int64)
    found = np.zeros((len(asked), 0), np.int64)
    for at in range(0, len(ids), _TILE):
        part = ids[at : at + _TILE]
        scores = _scores(asked, held[at : at + _TILE])
        own = query_ids[:, None] == part
        most = min(k + 1, len(part))  # one more, as the query itself may be among them
        worst = -np.partition(-scores, most - 1, axis=1)[:, most - 1 : most]
        query, column = np.nonzero((scores >= worst) & ~own)  # all ties of the last place stay for now
        order = np.lexsort((part[column], -scores[query, column], query))
        query, column = query[order], column[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < k
        tile_ids, tile = np.full((len(asked), k), _LONG.max), np.full((len(asked), k), _LONG.min)
        tile_ids[query[best], place[best]] = part[column[best]]
        tile[query[best], place[best]] = scores[query[best], column[best]]
        found_ids, found = np.hstack([found_ids, tile_ids]), np.hstack([found, tile])
        order = _ranked(found_ids, found)
        found_ids, found = (np.take_along_axis(x, order[:, :k], axis=1) for x in (found_ids, found))
    query, place = np.nonzero(found_ids < _LONG.max)
    return query_ids[query], found_ids[query, place], found[query, place]


def _ranked(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Per row, the order by falling score and rising id; empty places come last."""
    by_id = np.argsort(ids, axis=1, kind="stable")
    down = ~np.take_along_axis(scores, by_id, axis=1)  # the complement turns the order round without overflow
    down[np.take_along_axis(ids, by_id, axis=1) == _LONG.max] = _LONG.max
    return np.take_along_axis(by_id, np.argsort(down, axis=1, kind="stable"), axis=1)


def _merged(lists: Column, k: int) -> Column:
    """The best ``k`` of several lists of (order, vec_id)."""
    return F.slice(F.array_sort(F.flatten(F.collect_list(lists))), 1, k)


def top_products(
    vectors: DataFrame, asks: Column, k: int = 5, scale: int = 256, query_rows: int = 2048, shard_rows: int = 8192
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the ``k`` other vectors of highest score.

    ``vectors`` has (vec_id, embedding); rows for which ``asks`` holds are queries, and all
    rows are candidates. Components become ``floor(scale * x)``, and the score is their
    exact inner product, held within the range of a long. Ties go to the smaller vec_id; a
    query with fewer than ``k`` other vectors gets them all.

    Rows with a null vec_id take no part, nor do vectors that are null, empty or hold null
    or non-finite components. Only vectors of equal length are compared. Of several vectors
    with one vec_id, the greatest counts. Other columns are ignored.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(asks, F.lit(False)).alias("asks")
    )
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, parts = total // shard_rows + 1, asked // query_rows + 1
    held = rows.withColumns(
        {"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)), "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))}
    ).select("shard", F.col("part").cast("long"), "vec_id", "embedding")
    queries = rows.filter("asks").withColumns(
        {"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))}
    ).select(F.col("shard").cast("long"), "part", "vec_id", "embedding")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [
            _best(query_ids[at : at + _TILE], asked[at : at + _TILE], ids, held, k)
            for query_ids, asked in _integers(left, scale)
            for ids, held in _integers(right, scale)
            if asked.shape[1] == held.shape[1]
            for at in range(0, len(query_ids), _TILE)
        ]
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        shard = np.full(len(columns[0]), right["shard"][0].as_py() if right.num_rows else 0)
        return pa.table([*columns, shard], ["query_id", "vec_id", "score", "shard"])

    near = queries.groupBy("shard", "part").cogroup(held.groupBy("shard", "part")).applyInArrow(
        compare, "query_id long, vec_id long, score long, shard long"
    )
    entry = F.struct(F.bitwise_not("score").alias("order"), "vec_id")  # the complement sorts high scores first
    lists = near.groupBy("query_id", "shard").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("best"))
    while shards > 1:
        shards = -(-shards // _FAN)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / _FAN).alias("shard")).agg(_merged(F.col("best"), k).alias("best"))
    return lists.select("query_id", F.posexplode("best").alias("place", "entry")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "entry.vec_id", F.bitwise_not("entry.order").alias("score")
    )
