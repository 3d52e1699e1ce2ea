import math
import random

import numpy as np
from pyspark.sql import functions as F

from crawlscope.llm.nearest import top_products
from crawlscope.llm.vector_groups import MultiIndex, _distances, _place, vector_groups

SCHEMA = "vec_id long, embedding array<float>, score long"
#: Vectors that cannot be compared, made up for these tests.
ODD = [(90001, None, 1), (90002, [], 1), (90003, [math.nan] + [0.1] * 11, 1), (90004, [math.inf] + [0.1] * 11, 1),
       (90005, [None] + [0.1] * 11, 1), (None, [0.1] * 12, 1)]


def made_up_vectors(n, seed=4, width=12):
    """Clusters of near copies around random centres, with some exact copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 8, width))
    out = centres[rng.integers(len(centres), size=n)] + rng.normal(size=(n, width)) * rng.choice([0, 0.05, 0.2, 1.5], size=(n, 1))
    return [(i * 7, [float(x) for x in v.astype(np.float32)], 1) for i, v in enumerate(out / np.linalg.norm(out, axis=1)[:, None])]


def slow_top(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    out = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


def test_top_products_equal_scoring_all_pairs(spark):
    rows = made_up_vectors(900) + [(20_000, [1.0, 2.0], 1), (20_001, [1.0, 1.0], 1)]
    table = spark.createDataFrame(rows + ODD, SCHEMA)
    got = top_products(table, F.col("vec_id") % 50 == 0, k=5, query_rows=9, shard_rows=20).collect()
    assert {tuple(r) for r in got} == slow_top(rows, 5) and len(got) == len(slow_top(rows, 5))


def test_top_products_of_large_and_tied_vectors(spark):
    rows = [(0, [1e15, -1e15], 1), (50, [1e15, 3.0], 1)] + [(i, [1.0, 1.0], 1) for i in (7, 3, 9, 5, 8, 6, 4)]
    rows = [(i, [float(np.float32(x)) for x in v], s) for i, v, s in rows]
    got = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    clip = lambda s: max(-(2**63), min(2**63 - 1, s))
    assert {tuple(r) for r in got} == {(q, r, i, clip(s)) for q, r, i, s in slow_top(rows, 5)}
    assert top_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def slow_groups(rows, similarity):
    ids = np.array([i for i, _, _ in rows])
    x = np.array([v for _, v, _ in rows], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= similarity
    label = ids.copy()
    while (lower := np.where(near, label, label.max()).min(axis=1)).tolist() != label.tolist():
        label = lower
    return {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1) - 1, label)}


def test_vector_groups_against_comparing_all_pairs(spark):
    rows = made_up_vectors(1500)
    table = spark.createDataFrame(rows + ODD, SCHEMA)
    got = {r.vec_id: r for r in vector_groups(table, cell_rows=40, part_rows=16).collect()}
    expected = slow_groups(rows, 0.95)
    assert len(got) == len(rows) + len(ODD)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _, _ in ODD[:-1]) and got[None].component_id is None
    assert all(got[i].n_links <= n for i, (n, _) in expected.items())
    assert sum(got[i].n_links for i in expected) >= 0.97 * sum(n for n, _ in expected.values())
    assert sum(got[i].component_id == c for i, (_, c) in expected.items()) >= 0.97 * len(rows)
    assert all(r.kept == (i == r.component_id) for i, r in got.items() if i is not None)


def test_all_cells_visited_gives_exact_groups(spark):
    rows = random.Random(1).sample(made_up_vectors(700), 500)
    got = vector_groups(spark.createDataFrame(rows, SCHEMA), recall=1.0, cell_rows=400, part_rows=50).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == slow_groups(rows, 0.95)


def test_vectors_of_every_length_are_compared(spark):
    short = [(i + 1, v, s) for i, v, s in made_up_vectors(300, seed=5, width=6)]
    few = [(50_001, [1.0, 2.0], 1), (50_002, [1.0, 2.0], 1), (50_003, [2.0, 4.1], 1), (50_004, [-1.0, 2.0], 1)]
    parts = [made_up_vectors(500), short, few]
    got = vector_groups(spark.createDataFrame(sum(parts, []), SCHEMA), recall=1.0, cell_rows=100, part_rows=50).collect()
    expected = {k: v for part in parts for k, v in slow_groups(part, 0.95).items()}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected


def test_vector_groups_without_usable_vectors(spark):
    assert vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {r.n_links for r in vector_groups(spark.createDataFrame(ODD[:-1], SCHEMA)).collect()} == {0}


def test_counting_nearer_cells_equals_ranking_them_all():
    rng = np.random.default_rng(4)
    index = MultiIndex(rng.normal(size=(9, 3)), rng.normal(size=(9, 3)), 81)
    points = rng.normal(size=(50, 6))
    left, right = _distances(points[:, :3], index.left), _distances(points[:, 3:], index.right)
    for cells, a, b in zip(index.nearest_cells(points), left, right):
        assert [_place(a, b, a[c // 9] + b[c % 9]) for c in cells] == list(range(81))
