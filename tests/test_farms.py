"""Link farms of made-up graphs against comparing all pairs of pages."""

import random
from itertools import combinations

from crawlscope.operators.farms import link_farms
from crawlscope.operators.ranking import with_urls
from tests.test_traversal import make_graph


def farms_by_all_pairs(targets):
    group = {u: u for u in targets}
    for a, b in combinations(targets, 2):
        if 5 * len(targets[a] & targets[b]) >= 4 * len(targets[a] | targets[b]) and group[a] != group[b]:
            keep, drop = sorted((group[a], group[b]))
            group = {u: keep if g == drop else g for u, g in group.items()}
    sizes = list(group.values())
    return {(u, g, len(targets[u])) for u, g in group.items() if sizes.count(g) > 1}


def found(spark, targets):
    urls = sorted(set(targets).union(*targets.values()))
    graph = make_graph(spark, urls, [(u, t) for u, ts in targets.items() for t in sorted(ts)])
    rows = with_urls(graph, link_farms(graph)).collect()
    names = {r.vid: r.url for r in graph.vertices.collect()}
    return {(r.url, names[r.farm], r.targets) for r in rows}


def test_farms_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    pool = [f"t{k:03}" for k in range(300)]
    targets = {}
    for farm in range(25):
        core = rng.sample(pool, rng.choice([1, 2, 4, 5, 8, 9, 17, 40, 75]))
        for page in range(rng.randint(1, 7)):
            kept = set(rng.sample(core, len(core) - rng.randint(0, len(core) // 6)))
            targets[f"p{farm:02}-{page}"] = kept | set(rng.sample(pool, rng.randint(0, len(core) // 5)))
    expected = farms_by_all_pairs(targets)
    assert 20 < len(expected) < len(targets)
    assert found(spark, targets) == expected


def test_template_links_alone_make_no_farm(spark):
    menu = {f"menu{k}" for k in range(8)}
    own = lambda name, n: {f"{name}-own{k}" for k in range(n)}
    # 8 of 12 targets shared is too little, 8 of 10 is just enough; links to the page itself count.
    apart = {f"far{k}": menu | own(f"far{k}", 2) for k in range(30)}
    near = {f"near{k}": {m + "b" for m in menu} | {f"near{k}"} for k in range(30)}
    lone = {"same1": {"only"}, "same2": {"only"}, "other": {"else"}}
    assert found(spark, apart | near | lone) == {(u, "near0", 9) for u in near} | {("same1", "same1", 1), ("same2", "same1", 1)}


def test_random_links_make_no_farm(spark):
    rng = random.Random(5)
    pool = [f"t{k:02}" for k in range(90)]
    assert found(spark, {f"p{k:02}": set(rng.sample(pool, 12)) for k in range(60)}) == set()
