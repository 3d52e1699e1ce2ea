import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlscope.llm.small_world import build, nearest_neighbours


def exact(rows, k):
    """The true neighbours of every tenth vector: {query: [(distance, vec_id)]}."""
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    return {
        int(q): sorted((d, i) for d, i in zip(np.sqrt(((matrix - v) ** 2).sum(axis=1)).tolist(), ids.tolist()) if i != q)[:k]
        for q, v in rows
        if q % 10 == 0
    }


def found(spark, rows, k=10, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    out = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, k, **options).orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.score, r.vec_id))
    return out


def test_most_neighbours_are_found_in_graphs_of_three_layers():
    points = np.random.default_rng(1).normal(size=(20_000, 16)).astype(np.float32)
    world = build(points, 24, 64)
    assert [len(layer) for layer in world.layers] == [78, 1250, 20_000]
    asked = points[::200]
    true = np.argsort(((asked[:, None] - points) ** 2).sum(axis=2), axis=1)[:, :10]
    got = world.search(asked, 64)[0]
    assert np.mean([np.isin(t, g).mean() for t, g in zip(true, got)]) > 0.95


def test_clusters_copies_and_several_shards(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + rng.normal(scale=0.01, size=8)).tolist(), 1) for k in range(3000)]
    rows += [(k, rows[7][1], 1) for k in range(3000, 4500)]  # a third of all rows are copies of one vector
    got, true = found(spark, rows), exact([r[:2] for r in rows], 10)
    assert set(got) == set(true)
    hits = [len({i for _, i in got[q]} & {i for _, i in true[q]}) / 10 for q in true]
    assert np.mean(hits) > 0.97
    assert got[3000] == [(0.0, 7)] + [(0.0, k) for k in range(3001, 3010)]
    for q in got:
        for distance, vec_id in got[q]:
            assert distance == pytest.approx(np.linalg.norm(np.subtract(rows[q][1], rows[vec_id][1])), abs=1e-12)


def test_odd_rows_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [4.0, 0.0], 1), (2, [4.0, 0.0], 1), (3, None, 1), (4, [], 1), (5, [0.0, 0.0], 1),
            (6, [nan, 1.0], 1), (7, [1.0, None], 1), (None, [1.0, 0.0], 1), (8, [1.0, 1.0, 1.0], 1), (10, [inf, 1.0], 1), (20, [-2.0, 0.0], None)]
    assert found(spark, rows) == {0: [(0.5, 1), (3.0, 2), (3.0, 20)], 20: [(3.0, 0), (np.sqrt(9.25), 1), (6.0, 2)]}
    assert found(spark, rows, k=1, query_rows=1) == {0: [(0.5, 1)], 20: [(3.0, 0)]}
    assert found(spark, rows[:0]) == {} and found(spark, rows[:1]) == {}
