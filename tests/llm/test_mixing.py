import random

from crawlscope.llm.mixing import mix_sources

LEVELS = {"domain": "domain", "language": "lang", "source": "source"}
WEIGHTS = {"domain": {"web": 3.0}, "language": {"en": 2.0, "xx": 0.0}, "source": {"s1": 5.0}}


def fill(budget, children):
    """Parts of (weight, capacity) children by raising one common level step by step."""
    part, open_ = [0.0] * len(children), set(range(len(children)))
    while open_ and budget > 1e-9:
        weight = sum(children[k][0] for k in open_)
        if not weight:
            break
        step = min([budget / weight] + [(children[k][1] - part[k]) / children[k][0] for k in open_ if children[k][0]])
        for k in open_:
            part[k] += step * children[k][0]
        budget -= step * weight
        open_ = {k for k in open_ if children[k][1] - part[k] > 1e-9}
    return part


def expected_parts(leaves, budget, epochs):
    """Budget of every leaf path, passed down level by level; leaves maps paths to tokens."""
    parts = {(): budget}
    for depth, level in enumerate(LEVELS):
        for parent in [p for p in parts if len(p) == depth]:
            nodes = sorted({p[: depth + 1] for p in leaves if p[:depth] == parent}, key=str)
            sized = [(WEIGHTS[level].get(n[-1], 1.0), epochs * sum(t for p, t in leaves.items() if p[: depth + 1] == n)) for n in nodes]
            parts |= dict(zip(nodes, fill(parts[parent], sized)))
    return parts


def made_up_docs(n=1500):
    rng = random.Random(2)
    pick = lambda: (rng.choice(["web", "web", "books", None]), rng.choice(["en", "en", "de", "xx"]), rng.choice(["s1", "s1", "s1", "s2", None]))
    return [(d, " ".join(["w"] * rng.randrange(40)), *pick(), "mine") for d in range(n)]


def check(spark, rows, share, epochs):
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, epoch string")
    leaves, got = {}, {}
    for _, text, *path, _ in rows:
        leaves[tuple(path)] = leaves.get(tuple(path), 0) + len((text or "").split())
    out = mix_sources(docs, LEVELS, WEIGHTS, share, epochs).collect()
    for r in out:
        got[r.domain, r.lang, r.source] = got.get((r.domain, r.lang, r.source), 0) + r.n_tokens
    parts = expected_parts(leaves, share * sum(leaves.values()), epochs)
    for path, tokens in leaves.items():
        assert parts[path] - 40 < got.get(path, 0) <= parts[path] + 1e-6, path
    assert len({(r.doc_id, r.epoch) for r in out}) == len(out)
    by_epoch = {(r.doc_id, r.epoch) for r in out}
    assert all(e == 1 or (d, e - 1) in by_epoch for d, e in by_epoch) and max(r.epoch for r in out) <= epochs
    return out


def test_leaves_get_their_parts(spark):
    rows = made_up_docs()
    check(spark, rows, 0.4, 1)
    again = check(spark, rows, 1.5, 4)
    assert sorted(again) == sorted(check(spark, rows, 1.5, 4))


def test_null_and_empty_texts_and_empty_table(spark):
    rows = [(1, None, "web", "en", "s1", ""), (2, "", "web", "en", "s1", ""), (3, "a b", "web", "en", "s1", "")]
    schema = "doc_id long, text string, domain string, lang string, source string, epoch string"
    assert {r.doc_id for r in mix_sources(spark.createDataFrame(rows, schema), LEVELS, WEIGHTS, 1.0, 2).collect()} == {1, 2, 3}
    assert mix_sources(spark.createDataFrame([], schema), LEVELS, WEIGHTS, 1.0).count() == 0
