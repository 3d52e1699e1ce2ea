import hashlib

import numpy as np
import pytest

from crawlscope.llm.jobs import periodic_runs
from crawlscope.llm.runs import COVER, PERIOD, Extensions, collapse_runs, find_runs


def brute_force(words, least=12):
    """All runs by their definition."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, length, period) for (s, length), period in found.items())


def collapsed(words, runs):
    gone = {k for s, length, period in runs for k in range(s + period, s + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def texts():
    """Made-up texts of few different words, many of them periodic, some within each other."""
    rng = np.random.default_rng(3)
    yield from ([], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 400, ["a", "b"] * 6, ["a"] * 6 + ["b"] * 6)
    for k in range(150):
        words = rng.choice(list("abcdefgh")[: 2 + k % 7], rng.integers(1, 150)).tolist()
        for _ in range(k % 4):
            at, period = rng.integers(0, len(words)), rng.integers(1, 40)
            words[at:at] = (words[at : at + period] * 9)[: rng.integers(1, 200)]
        yield words


def test_cover_has_every_distance():
    assert {(b - a) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_extensions():
    rng = np.random.default_rng(5)
    words = np.append(np.tile(rng.integers(1, 4, 300), 5), 9).astype(np.uint64)
    i, j = rng.integers(0, len(words), (2, 2000))
    i, j = i[i != j], j[i != j]
    got = Extensions(words)(i, j)
    for a, b, n in zip(i.tolist(), j.tolist(), got.tolist()):
        size = len(words) - max(a, b)
        equal = words[a : a + size] == words[b : b + size]
        assert n == (size if equal.all() else equal.argmin())


@pytest.mark.parametrize("grid", [1 << 20, 50])
def test_all_runs_are_found(monkeypatch, grid):
    monkeypatch.setattr("crawlscope.llm.runs._GRID", grid)
    many = list(texts())
    first = np.cumsum([0, *map(len, many)])
    hashes = np.array([ord(w) for t in many for w in t], dtype=np.uint64) << np.uint64(32)
    got = find_runs(hashes, first).tolist()
    assert got == [[k, *run] for k, t in enumerate(many) for run in brute_force(t)]


def test_digests_and_odd_rows(spark):
    many = list(texts())[:40]
    rows = [(k, "\t ".join(t) + "\n") for k, t in enumerate(many)] + [(None, None), (None, "ü " * 30), (1, "ü " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = brute_force(words)
        top = min(((-n, s, q) for s, n, q in runs), default=None)
        longest = (None,) * 4 if top is None else (top[1], -top[0], top[2], 1000 * -top[0] // top[2])
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        expected.append((doc_id, len(runs), *longest, sha(lines), sha(collapsed(words, runs))))
    assert sorted(map(tuple, periodic_runs(docs).collect()), key=repr) == sorted(expected, key=repr)


def test_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "x y " * 8, "row", 2), (6, None, "r", 1)], "runs int, text string, found string, n_words int")
    got = collapse_runs(docs)
    assert got.columns == ["text", "found", "n_words", "runs"]
    assert [tuple(r) for r in got.orderBy("n_words").collect()] == [(None, "r", 0, []), ("x y ", "row", 16, [(0, 16, 2)])]
    assert collapse_runs(docs.limit(0)).count() == 0
