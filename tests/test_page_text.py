"""Phrases, missing words and changes of page texts, compared with plain searches over made-up pages."""

import random
import zlib
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa

from crawlscope.functions.html_links import text_stretches_udf
from crawlscope.functions.inflate import inflate_udf
from crawlscope.operators.changes import page_changes
from crawlscope.operators.phrases import phrase_pages
from tests.conftest import compress


def test_phrases_equal_a_search_in_the_word_lists(spark):
    rng = random.Random(2)
    words = lambda n: [rng.choice("ka ko ku Ka é".split()) for _ in range(n)]
    pages = [(d, words(rng.randint(0, 60))) for d in range(80)] + [(99, ["ka"] * 200)]
    phrases = [words(rng.randint(0, 5)) for _ in range(120)] + [["ka"] * 150, ["ka", "absent"], ["absent", "too"]]
    asked = {" ".join(p): p for p in phrases}
    expected = Counter()
    for query, phrase in asked.items():
        for doc, text in pages:
            n = sum(text[k : k + len(phrase)] == phrase for k in range(len(text) - len(phrase) + 1)) if len(phrase) > 1 else 0
            if n:
                expected[query, doc] = n
    found = phrase_pages(
        spark.createDataFrame(list(asked.items()), "query string, words array<string>"),
        spark.createDataFrame(pages, "doc_id long, words array<string>"),
    ).collect()
    assert {(r.query, r.doc_id): r.n for r in found} == expected and len(found) == len(expected)


def test_changes_between_fetches(spark):
    rng = random.Random(3)
    start = datetime(2026, 5, 1)
    rows, texts = [], {}
    for doc in range(12):
        text = [f"piece {rng.randint(0, 9)}" for _ in range(6)]
        for k in range(rng.randint(1, 5)):
            if rng.random() < 0.7:
                text = [f"new &amp; {rng.randint(0, 3)}", *text[rng.randint(0, 2) :]]
            at = start + timedelta(hours=k, microseconds=doc)
            texts[doc, at] = Counter(t.replace("&amp;", "&") for t in text)
            rows.append((doc, at, compress("<p>" + "</p>\n<p>".join(text) + "<p>__ !?<!-- x -->")))
        rows.append((doc, start + timedelta(minutes=30), "damaged"))  # made up not to decode
    rows += rows[:5]
    expected = []
    for doc in range(12):
        before = Counter()
        for (_, at), now in sorted((k, v) for k, v in texts.items() if k[0] == doc):
            expected += [(doc, at, p, now[p] - before[p]) for p in now | before if now[p] != before[p]]
            before = now
    crawl = spark.createDataFrame(rows, "doc_id long, fetched_at timestamp_ntz, payload string")
    assert sorted(map(tuple, page_changes(crawl).collect())) == sorted(expected)


def test_texts_of_a_batch_are_made_a_few_at_a_time():
    payloads = pa.array([zlib.compress(b"<p>one<p>two")] * 149 + [None])
    pages = list(inflate_udf.func(iter([payloads])))
    stretches = list(text_stretches_udf.func(iter(pages)))
    assert [len(part) for part in pages] == [len(part) for part in stretches] == [64, 64, 22]
    assert stretches[0][0].as_py() == ["one", "two"] and stretches[2][21].as_py() is None
