import random
import re

import xxhash

from crawlscope.llm.simhash import near_pairs, simhash_groups


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, most=2):
    """Component of each (doc_id, fingerprint) by comparing all pairs until nothing changes."""
    label = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, fa in prints:
            for b, fb in prints:
                if (fa ^ fb).bit_count() <= most and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice(["Alpha", "beta", "Été", "d", "e;"]) + str(rng.randrange(40)) for _ in range(150)) for _ in range(12)]
    rows = [(900, None), (901, ""), (902, " \t"), (903, "one"), (904, "ONE"), (905, "two words"), (906, "İ É")]
    for doc in range(110):
        words = rng.choice(base).split(" ")
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = "edited"
        rows.append((doc, "  ".join(words)))
    got = {r.doc_id: r for r in simhash_groups(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")).collect()}
    prints = [(d, slow_fingerprint(t)) for d, t in rows]
    assert {d: r.fingerprint % 2**64 for d, r in got.items()} == dict(prints)
    assert {d: r.component_id for d, r in got.items()} == smallest_reachable(prints)
    assert len({r.component_id for r in got.values()}) < len(rows)


def test_no_pair_within_reach_is_lost(spark):
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(8)]
    values = sorted({s ^ sum(1 << b for b in rng.sample(range(64), k)) for s in seeds for k in (0, 1, 2, 3) for _ in range(8)})
    prints = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)], "node long, fingerprint long")
    for reach, parts in ((1, 2), (2, 2), (3, 2), (3, 4)):
        expected = {(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= reach}
        assert {(max(r), min(r)) for r in near_pairs(prints, reach, parts).collect()} == expected


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(4, "same text here"), (4, "same text here"), (None, "same text here"), (None, "alone in the world")]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.component_id) for r in got) == ["4", "4", "4", "None"]
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
