"""Query corrections, compared with the distances of all pairs of made-up queries."""

import random

from crawlscope.operators.corrections import query_corrections


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, text, edits):
    for _ in range(edits):
        at = rng.randint(0, len(text))
        text = text[:at] + rng.choice(["", "x", " ", "é"]) + text[at + rng.randint(0, 1) :]
    return text


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(6)
    frequent = {"".join(rng.choice("abé ") for _ in range(size)): rng.choice([30, 40, 400]) for size in [*range(1, 12), *range(20, 31), 90]}
    totals = {changed(rng, q, rng.randint(0, 3)): rng.randint(1, 40) for q in frequent for _ in range(12)} | frequent
    expected = []
    for query, n in totals.items():
        near = [(distance(query, other), -m, other) for other, m in totals.items() if other != query and m >= 10 * n and abs(len(other) - len(query)) < 3]
        near = [c for c in near if c[0] <= 2 and 2 * c[0] < len(query)]
        if near:
            least = min(c[:2] for c in near)
            best = max((c[2] for c in near if c[:2] == least), key=lambda q: q.encode())
            expected.append((query, n, best, least[0], -least[1]))
    found = query_corrections(spark.createDataFrame(list(totals.items()), "query string, n long")).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len({len(r[0]) for r in expected}) > 15
