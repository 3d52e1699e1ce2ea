import random
import re

from crawlscope.llm.passages import bucket_bits, remove_repeated_passages


def brute_force(rows, window=13):
    """Removed words by comparing all windows; rows are (doc_id, text)."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (doc, _), w in zip(rows, words):
        for i in range(len(w) - window + 1 if doc is not None else 0):
            key = tuple(w[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1 if doc is not None else 0):
            if first[tuple(w[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, [x for i, x in enumerate(w) if i not in gone], len(w)))
    return out


def made_up_rows():
    """Texts that share passages of 12 to 40 words at shifted places, made up for this test."""
    rng = random.Random(3)
    word = lambda: rng.choice("ab cd é f, g. hh Ij k".split()) + rng.choice(["", "x", "yz", "…"])
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 19, 25, 40)]
    rows = []
    for doc in range(120):
        parts = []
        for _ in range(rng.randrange(4)):
            parts += [word() for _ in range(rng.randrange(30))] + rng.choice(passages)
        rows.append((doc * 3 % 121, rng.choice([" ", "\n", " \t "]).join(parts)))
    passage = " ".join(passages[5])
    return rows + [(200, None), (201, ""), (202, " \n "), (203, passage), (203, passage), (None, passage),
                   (204, f"  lead {passage} tail\r\nend "), (205, " ".join(passages[3] * 900))]


def test_equals_comparing_all_windows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "kept", 7) for d, t in rows], "doc_id long, text string, source string, n_words int")
    got = remove_repeated_passages(docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    found = sorted(((r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), r.n_words) for r in got), key=key)
    assert found == sorted(brute_force(rows), key=key)
    assert all(r.source == "kept" and r.n_removed == r.n_words - len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in got)
    assert [r.text for r in got if r.doc_id == 200] == [None]
    assert sum(r.n_removed for r in got) > 1000


def test_untouched_texts_keep_their_white_space(spark):
    text = "  one\ttwo \n three  "
    assert remove_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text == text


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_buckets_stay_as_small_when_the_corpus_grows():
    for blocks in (10_000, 100_000, 1_000_000):
        assert blocks / 2 ** bucket_bits(200, blocks) <= 8
    assert 2 ** bucket_bits(200, 10) >= 800
