"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has its own codebook, and the pairs of codewords form a grid of
cells. A vector lives in the cell of its two nearest codewords. To find its near duplicates
it visits the cells nearest to it in the order of the summed distances (multi-sequence
traversal) and compares itself exactly with those who live there. How many cells to visit is
measured: neighbours are placed around sampled vectors at exactly the given similarity, the
farthest that must be found, and enough cells are visited to reach the target share of them.

Pairs are never written out. A task compares two bounded parts of a cell's visitors and
residents as matrix products, adds up links, and passes on one edge per vector and local
group, which is all that connected components need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.groups import linked_groups
from crawlscope.llm.vectors import matrices
from crawlscope.session import checkpointed

_NONE = np.iinfo(np.int64).max


def _units(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow or loss for very large or small components."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """``size`` centres of the points by k-means."""
    centres = points[rng.choice(len(points), size, replace=len(points) < size)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        for k in range(size):
            if (own := nearest == k).any():
                centres[k] = points[own].mean(axis=0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


@dataclass
class MultiIndex:
    """Codebooks of the two vector halves, and how many cells to visit."""

    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def nearest_cells(self, points: np.ndarray) -> np.ndarray:
        """The ``visits`` nearest cells of each point, nearest first.

        With each half's codewords sorted by distance, the cell at places (i, j) has at
        least (i + 1) * (j + 1) - 1 cells before it, so only few places can be among them.
        """
        cut, size = self.left.shape[1], len(self.left)
        a, b = _distances(points[:, :cut], self.left), _distances(points[:, cut:], self.right)
        by_a, by_b = np.argsort(a, axis=1, kind="stable"), np.argsort(b, axis=1, kind="stable")
        i, j = np.nonzero(np.outer(np.arange(1, size + 1), np.arange(1, size + 1)) <= self.visits)
        total = np.take_along_axis(a, by_a, 1)[:, i] + np.take_along_axis(b, by_b, 1)[:, j]
        order = np.argsort(total, axis=1, kind="stable")[:, : self.visits]
        return np.take_along_axis(by_a[:, i] * size + by_b[:, j], order, 1)


def _place(near: np.ndarray, far: np.ndarray, distance: float) -> int:
    """How many cells are nearer than ``distance``, if a cell's distance is the sum of one of ``near`` and one of ``far``."""
    return int(np.searchsorted(np.sort(far), distance - near - 1e-12).sum())


def fit_index(sample: np.ndarray, codewords: int, similarity: float, recall: float, seed: int = 5) -> MultiIndex:
    """Codebooks from sampled unit vectors, and the visits that find ``recall`` of the farthest neighbours."""
    rng = np.random.default_rng(seed)
    cut = (sample.shape[1] + 1) // 2
    index = MultiIndex(_codebook(sample[:, :cut], codewords, rng), _codebook(sample[:, cut:], codewords, rng))
    asked = sample[:2000]
    away = rng.normal(size=asked.shape)
    away -= (away * asked).sum(axis=1, keepdims=True) * asked
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    homes = index.nearest_cells(similarity * asked + np.sqrt(1 - similarity**2) * away)[:, 0]
    left, right = _distances(asked[:, :cut], index.left), _distances(asked[:, cut:], index.right)
    # Counting the cells before a home needs no list of all cells, whose number grows with the table.
    places = [_place(a, b, a[h // codewords] + b[h % codewords]) for a, b, h in zip(left, right, homes)]
    index.visits = int(np.quantile(places, recall, method="higher")) + 1
    return index


def _cells(rows: DataFrame, indexes: dict[int, MultiIndex]) -> DataFrame:
    """(node, copies, vector, cells) of all usable vectors; the first cell is home.

    Cell numbers start with the vectors' length. A length without an index has one cell.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in matrices(batch["embedding"]):
                some = np.abs(matrix).max(axis=1) > 0
                if some.any():
                    at, units = at[some], _units(matrix[some])
                    length = units.shape[1]
                    cells = indexes[length].nearest_cells(units) if length in indexes else np.zeros((len(units), 1), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(batch[c].take(pa.array(at)) for c in ("node", "copies")),
                            pa.array([u.tobytes() for u in units], pa.binary()),
                            pa.array(list(cells + (length << 32)), pa.list_(pa.int64())),
                        ],
                        ["node", "copies", "vector", "cells"],
                    )

    return rows.mapInArrow(place, "node long, copies long, vector binary, cells array<long>")


def _compare(similarity: float):
    """Links between one part of a cell's visitors and one part of its residents."""

    def unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(table.num_rows, -1)
        return np.asarray(table["node"]), np.asarray(table["copies"]), vectors

    def compare(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        if not visitors.num_rows or not residents.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "label")})
        (a, a_copies, x), (b, b_copies, y) = unpacked(visitors), unpacked(residents)
        near = (x @ y.T >= similarity) & (a[:, None] != b)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near, a, b = near[np.ix_(rows, columns)], a[rows], b[columns]
        # A resident that visits the visitor's home finds this link there, and counts it there.
        homes = np.asarray(visitors["home"])[rows]
        visited = [set(c) for c in residents["cells"].take(pa.array(columns)).to_pylist()]
        names, home = np.unique(homes, return_inverse=True)
        returns = np.array([[n in v for v in visited] for n in names.tolist()], dtype=bool).reshape(len(names), len(b))
        a_links = near @ b_copies[columns]
        b_links = a_copies[rows] @ (near & ~returns[home])
        a_label, b_label = a.copy(), b.copy()
        while True:
            lower = np.minimum(a_label, np.where(near, b_label, _NONE).min(axis=1, initial=_NONE))
            b_next = np.minimum(b_label, np.where(near, lower[:, None], _NONE).min(axis=0, initial=_NONE))
            if (lower == a_label).all() and (b_next == b_label).all():
                break
            a_label, b_label = lower, b_next
        columns = [np.concatenate(c) for c in ((a, b), (a_links, b_links), (a_label, b_label))]
        return pa.table([c.astype(np.int64) for c in columns], ["node", "links", "label"])

    return compare


def vector_groups(
    vectors: DataFrame,
    similarity: float = 0.95,
    recall: float = 0.99,
    cell_rows: int = 256,
    sample_rows: int = 20_000,
    part_rows: int = 2048,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine in double precision is at least ``similarity``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    vec_id reachable over links, its own included, and ``kept`` marks the vector of that id.
    Every link reported is exact; the index finds at least ``recall`` of the links that are
    just similar enough and more of the closer ones. Vectors are compared with those of their
    own length. Each length has codebooks of its own, fitted on about ``sample_rows`` vectors,
    unless one cell holds them all; cells hold about ``cell_rows``.

    Vectors that are null, zero or hold null or non-finite components link with nothing. Equal vectors are gathered first and
    counted, so copies never form pairs. Rows with a null vec_id are returned without a
    component; repeated rows count as copies of each other.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = rows.filter("vec_id is not null and embedding is not null")
    distinct = checkpointed(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    indexes = {}
    for length, total in distinct.groupBy(F.size("embedding")).count().filter(F.col("count") > cell_rows).collect():
        width = (1 << 31) * sample_rows // max(sample_rows, total)  # a range of hashes for about that many rows
        drawn = (F.size("embedding") == length) & (F.pmod(F.xxhash64("node"), F.lit(1 << 31)) < width)
        for _, sample in matrices(distinct.filter(drawn).toArrow().sort_by("node")["embedding"]):
            if len(sample := sample[np.abs(sample).max(axis=1) > 0]):
                codewords = max(2, round((total / cell_rows) ** 0.5))
                indexes[length] = fit_index(_units(sample), codewords, similarity, recall)
    placed = checkpointed(_cells(distinct, indexes))

    visits = placed.select("node", "copies", "vector", F.col("cells")[0].alias("home"), F.explode("cells").alias("cell"))
    # Aliases keep the two sides apart, as both come from one table.
    lives = placed.select(*(F.col(c).alias(c) for c in placed.columns), F.col("cells")[0].alias("cell"))
    crowds = visits.groupBy("cell").agg(F.count(F.lit(1)).alias("v"), F.count_if(F.col("cell") == F.col("home")).alias("r"))
    # At most one narrow row per cell, cut into parts of bounded size.
    parts = checkpointed(crowds.filter("r > 0").select("cell", *(F.ceil(F.col(c) / part_rows).alias(f"{c}_parts") for c in "vr")))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part of the cell, once for every part of the other side."""
        return (
            table.join(parts, "cell")
            .withColumn(own, F.pmod(F.xxhash64("node"), F.col(f"{own}_parts")))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)))
            .drop("v_parts", "r_parts")
        )

    keys = ["cell", "v", "r"]
    links = checkpointed(
        dealt(visits, "v", "r").groupBy(*keys).cogroup(dealt(lives, "r", "v").groupBy(*keys))
        .applyInArrow(_compare(similarity), "node long, links long, label long")
    )
    groups = linked_groups(links.select(F.col("node").alias("a"), F.col("label").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    whole = placed.select("node", "copies").join(counted, "node", "left").join(groups, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "node").alias("component")
    )
    known = distinct.join(whole, "node").select("embedding", "n_links", "component")
    return rows.join(known, "embedding", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"),
    )
