import itertools
import random

from crawlscope.llm.mincut import minimum_cut


def price(labels, costs, edges):
    return sum(max(-c, 0) if x else max(c, 0) for x, c in zip(labels, costs)) + sum(w for i, j, w in edges if labels[i] != labels[j])


def test_no_labelling_is_cheaper():
    rng = random.Random(8)
    for _ in range(400):
        n = rng.randrange(1, 9)
        costs = [round(rng.gauss(0, 2), 1) for _ in range(n)]
        edges = [(rng.randrange(n), rng.randrange(n), round(rng.random() * 3, 1)) for _ in range(rng.randrange(3 * n))]
        edges = [e for e in edges if e[0] != e[1]]
        least = min(price(x, costs, edges) for x in itertools.product([False, True], repeat=n))
        assert abs(price(minimum_cut(costs, edges), costs, edges) - least) < 1e-6


def test_long_chains_finish():
    rng = random.Random(9)
    n = 20_000
    labels = minimum_cut([rng.gauss(0, 1) for _ in range(n)], [(i, i + 1, 1.0) for i in range(n - 1)])
    assert len(labels) == n and 1 < sum(a != b for a, b in zip(labels, labels[1:])) < n / 4
