"""Nearest neighbours by hierarchical navigable small-world graphs, one for each shard of the vectors.

A graph links every vector to a few near ones that lie in different directions, so that a search
that always steps to the nearest linked vector gets close to any goal. Vectors join the graph one
batch after another in random order. The states of the graph at a 16th, a 256th, ... of its size are
its upper layers: a search starts in the smallest and takes what it finds as starting points one
layer below. All links are flat arrays of vector numbers, and all vectors of a batch search in step,
so that the work is done by a few large array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlscope.session import checkpointed

_TOP, _STEP, _BATCH = 64, 16, 512
_FLAGS = 1 << 26


def _squares(points: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", points, points)


def _spread(points: np.ndarray, ids: np.ndarray, away: np.ndarray, width: int) -> np.ndarray:
    """Per row, up to ``width`` of the ``ids`` (-1: none) in different directions, then the nearest others.

    ``away`` holds their distances. One that is nearer to an id already taken than to the row's own vector waits.
    """
    order = np.argsort(away, axis=1, kind="stable")
    ids, away = np.take_along_axis(ids, order, 1), np.take_along_axis(away, order, 1)
    near = points[ids]
    squares = _squares(near)
    apart = squares[:, :, None] + squares[:, None] - 2 * near @ near.transpose(0, 2, 1)
    taken = np.zeros(ids.shape, dtype=bool)
    room = np.full(len(ids), width)
    for k in range(ids.shape[1]):
        taken[:, k] = np.isfinite(away[:, k]) & (room > 0) & ~(taken & (apart[:, k] < away[:, k, None])).any(axis=1)
        room -= taken[:, k]
    order = np.argsort(~taken, axis=1, kind="stable")[:, :width]
    chosen = np.where(np.isfinite(np.take_along_axis(away, order, 1)), np.take_along_axis(ids, order, 1), -1)
    return np.pad(chosen, ((0, 0), (0, width - chosen.shape[1])), constant_values=-1)


def _walk(points: np.ndarray, squares: np.ndarray, links: np.ndarray, asked: np.ndarray, start: np.ndarray, beam: int):
    """(ids, distances) of the ``beam`` nearest vectors that each of ``asked`` meets from its ``start`` on, nearest first.

    Distances are squared and lack the square of the asking vector.
    """
    n = len(links)
    ids = np.full((len(asked), beam), -1, dtype=np.int32)
    away = np.full((len(asked), beam), np.inf, dtype=np.float32)
    ids[:, : start.shape[1]] = start
    away[:, : start.shape[1]] = squares[start] - 2 * np.einsum("bkd,bd->bk", points[start], asked)
    order = np.argsort(away, axis=1)
    ids, away = np.take_along_axis(ids, order, 1), np.take_along_axis(away, order, 1)
    left = np.isfinite(away)
    seen = np.zeros((len(asked), n + 1), dtype=bool)
    np.put_along_axis(seen, start.astype(np.int64), True, 1)
    active = np.arange(len(asked))
    while len(active):
        best = left[active].argmax(axis=1)  # rows are sorted, so the first one left is the nearest
        active = active[left[active, best]]
        best = left[active].argmax(axis=1)
        left[active, best] = False
        following = links[ids[active, best]]
        new = (following >= 0) & ~seen[active[:, None], following]
        seen[active[:, None], following] = True
        cost = squares[following] - 2 * np.einsum("bkd,bd->bk", points[following], asked[active])
        cost[~new] = np.inf
        merged = np.concatenate([away[active], cost], axis=1)
        order = np.argsort(merged, axis=1, kind="stable")[:, :beam]
        away[active] = np.take_along_axis(merged, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], following], axis=1), order, 1)
        left[active] = np.take_along_axis(np.concatenate([left[active], new], axis=1), order, 1) & np.isfinite(away[active])
    return ids, away


@dataclass
class SmallWorld:
    """Vectors in the order they joined, and the links of each layer, from the smallest to the whole graph."""

    points: np.ndarray
    layers: list[np.ndarray]

    def __post_init__(self):
        self.squares = _squares(self.points)

    def search(self, asked: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of the nearest vectors found for each of ``asked``; -1 where there are fewer than ``beam``."""
        top = min(_TOP, len(self.layers[-1]))
        first = self.squares[:top] - 2 * asked @ self.points[:top].T
        ids = np.argsort(first, axis=1, kind="stable")[:, :4]
        for layer in self.layers[:-1]:
            ids = _walk(self.points, self.squares, layer, asked, ids, 16)[0][:, :4]
        return _walk(self.points, self.squares, self.layers[-1], asked, ids, max(beam, 4))


def build(points: np.ndarray, width: int, beam: int) -> SmallWorld:
    """A graph over ``points`` with up to ``width`` links per vector, each chosen among ``beam`` near ones."""
    n = len(points)
    sizes = [n]
    while sizes[0] > _TOP * _STEP:
        sizes.insert(0, sizes[0] // _STEP)
    links = np.full((n, width), -1, dtype=np.int32)
    world = SmallWorld(points, [])
    squares = world.squares
    done = 0
    while done < n:
        stop = min(done + max(_TOP, min(_BATCH, done)), next(s for s in sizes if s > done))
        new = np.arange(done, stop)
        asked = points[new]
        among = squares[new] - 2 * asked @ asked.T
        np.fill_diagonal(among, np.inf)
        near = np.argsort(among, axis=1)[:, : beam // 2 if done else beam]
        ids, away = done + near.astype(np.int32), np.take_along_axis(among, near, 1)
        if done:
            found = SmallWorld.search(_view(world, links[:done]), asked, beam)
            ids, away = np.concatenate([ids, found[0]], axis=1), np.concatenate([away, found[1]], axis=1)
        links[new] = _spread(points, ids, away + squares[new, None], width)
        _link_back(points, squares, links, new)
        done = stop
        if done in sizes[:-1]:
            world.layers.append(links[:done].copy())
    world.layers.append(links)
    return world


def _view(world: SmallWorld, links: np.ndarray) -> SmallWorld:
    """The graph as far as it is linked."""
    view = object.__new__(SmallWorld)
    view.points, view.squares, view.layers = world.points, world.squares, [*world.layers, links]
    return view


def _link_back(points: np.ndarray, squares: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Offer each new vector to those it links to; they keep the best spread of old and new links."""
    width = links.shape[1]
    target, source = links[new].ravel(), np.repeat(new, width)
    source, target = source[target >= 0], target[target >= 0]
    fresh = ~(links[target] == source[:, None]).any(axis=1)
    source, target = source[fresh], target[fresh]
    away = squares[source] + squares[target] - 2 * _dots(points, source, target)
    order = np.lexsort((away, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    source, target, place = (x[place < width] for x in (source, target, place))
    if not len(target):
        return
    owners, row = np.unique(target, return_inverse=True)
    offered = np.full((len(owners), int(place.max()) + 1), -1, dtype=np.int32)
    offered[row, place] = source
    for at in range(0, len(owners), 2048):  # bounds the memory for distances among the offers
        own = owners[at : at + 2048]
        ids = np.concatenate([links[own], offered[at : at + 2048]], axis=1)
        away = squares[own, None] + squares[ids] - 2 * np.einsum("bkd,bd->bk", points[ids], points[own])
        links[own] = _spread(points, ids, np.where(ids >= 0, away, np.inf), width)


def _dots(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("bd,bd->b", points[a], points[b])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), dtype=np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def index_vectors(vectors: DataFrame, copies: int, shard_rows: int = 1 << 16, width: int = 32, beam: int = 96) -> DataFrame:
    """The graphs of all shards as one stored table, a row per distinct vector.

    ``shard`` and ``dims`` name the graph, ``place`` is the vector's number in it, and ``ids`` holds
    the ``copies`` smallest vec_ids that have this vector. ``links`` are its neighbours' numbers,
    ``width`` for each layer that it is in, the whole graph first. Shards grow with the square root
    of the table, as a search costs little more in a larger graph but has to visit every shard. They
    stop at ``shard_rows``, up to which the search still finds nearly all neighbours of vectors
    without any structure.
    """
    distinct = checkpointed(
        # At most a few rows of any vector leave a task, however many copies of it there are.
        vectors.withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
        .filter(F.col("copy") <= copies)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    total = distinct.count()
    shards = max(round((total / 800) ** 0.5), -(-total // shard_rows), 1)

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("least")  # a repeated task builds the same graph
        table = table.take(pa.array(np.random.default_rng(11).permutation(len(table))))
        points = _matrix(table["embedding"])
        scale = np.abs(points).max()
        points = points / scale
        world = build((points - points.mean(axis=0)).astype(np.float32), width, beam)
        rows = [b"".join(layer[k].tobytes() for layer in reversed(world.layers) if k < len(layer)) for k in range(len(points))]
        return pa.table(
            {
                "shard": table["shard"], "dims": table["dims"], "place": pa.array(np.arange(len(table)), pa.int32()),
                "ids": table["ids"].cast(pa.list_(pa.int64())), "embedding": table["embedding"].cast(pa.list_(pa.float64())), "links": pa.array(rows, pa.binary()),
            }
        )

    dealt = distinct.select(
        F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"), F.size("embedding").alias("dims"),
        F.col("ids")[0].alias("least"), "ids", "embedding",
    )
    return checkpointed(dealt.groupBy("shard", "dims").applyInArrow(
        join, "shard long, dims int, place int, ids array<long>, embedding array<double>, links binary"
    ))


def _restored(table: pa.Table, width: int) -> tuple[SmallWorld, np.ndarray]:
    """A shard's graph and its original vectors from the rows of the index."""
    whole = _matrix(table["embedding"])
    points = whole / np.abs(whole).max()
    rows = [np.frombuffer(r.as_buffer(), np.int32).reshape(-1, width) for r in table["links"].combine_chunks()]
    depth = np.array([len(r) for r in rows])
    layers = [np.stack([r[k] for r in rows[: int((depth > k).sum())]]) for k in range(depth.max() - 1, -1, -1)]
    return SmallWorld((points - points.mean(axis=0)).astype(np.float32), layers), whole


def nearest_neighbours(
    vectors: DataFrame, asks: Column, k: int = 10, beam: int = 256, width: int = 32, query_rows: int = 1 << 14
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the ``k`` nearest other vectors found, nearest first.

    ``vectors`` has (vec_id, embedding); rows for which ``asks`` holds are queries, and all rows are
    candidates. The score is the Euclidean distance in double precision, ties go to the smaller
    vec_id, and a query with fewer than ``k`` other vectors gets them all if it can reach them. The
    search is approximate: a wider ``beam`` finds more of the true neighbours and takes longer.

    Rows with a null vec_id take no part, nor do vectors that are null, empty or zero or hold null or
    non-finite components. Only vectors of equal length are compared. Of several vectors with one
    vec_id, the greatest counts. Other columns are ignored.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(asks, F.lit(False)).alias("asks"),
    ).filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    single = rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"), F.max("asks").alias("asks"))
    index = index_vectors(single.select("vec_id", "embedding"), k + 1, width=width)

    queries = checkpointed(single.filter("asks").select("vec_id", "embedding"))
    parts = queries.count() // query_rows + 1
    # One narrow row per shard; the aliases keep it apart from the index itself.
    graphs = index.select(F.col("shard").alias("shard"), F.col("dims").alias("dims")).distinct()
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    keys = ["shard", "dims", "part"]
    asked = queries.select(
        F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), "vec_id", "embedding"
    ).join(graphs, "dims")

    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if left.num_rows and right.num_rows:
            right = right.sort_by("place")
            world, whole = _restored(right, width)
            found = _answers(world, whole, right["ids"].combine_chunks(), np.asarray(left["vec_id"]), _matrix(left["embedding"]), k, beam)
            columns = [np.concatenate([c, *f]) for c, f in zip(columns, zip(*found))]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    near = asked.groupBy(*keys).cogroup(index.select("*", part).groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(world: SmallWorld, whole: np.ndarray, ids: pa.ListArray, own: np.ndarray, asked: np.ndarray, k: int, beam: int):
    """Per block of queries, (query, vec_id, distance) of the best ``k`` others in this shard."""
    first, flat = np.asarray(ids.offsets), np.asarray(ids.values)
    scale = np.abs(whole).max()
    centre = (whole / scale).mean(axis=0)
    block = int(np.clip(_FLAGS // len(whole), 16, _BATCH))
    for at in range(0, len(own), block):
        some = asked[at : at + block]
        places = world.search((some / scale - centre).astype(np.float32), max(beam, k + 1))[0]
        query, column = np.nonzero(places >= 0)
        place = places[query, column]
        exact = np.sqrt(((whole[place] - some[query]) ** 2).sum(axis=1))
        copies = first[place + 1] - first[place]
        entry = np.repeat(np.arange(len(place)), copies)
        vec_id = flat[first[place][entry] + np.arange(len(entry)) - np.repeat(np.cumsum(copies) - copies, copies)]
        query, exact = query[entry], exact[entry]
        other = vec_id != own[at : at + block][query]
        query, vec_id, exact = query[other], vec_id[other], exact[other]
        order = np.lexsort((vec_id, exact, query))
        query, vec_id, exact = query[order], vec_id[order], exact[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield own[at : at + block][query[best]], vec_id[best], exact[best]
