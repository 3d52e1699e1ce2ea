"""The columns that each job returns, digests included, worked out once more text by text from made-up tables."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from crawlscope.llm import jobs
from tests.conftest import write_tables

SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()
GAPS = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["É", "Ab", "don't", "世界"]
    passages = [" ".join(rng.choices(words, k=30)) for _ in range(6)]
    own = lambda n: " ".join(rng.choices(words, k=n))
    found = [None, "", " \n ", "one", "one two", "One two", "a b c"]
    found += [f"{own(rng.randint(0, 40))}\t{rng.choice(passages)}\n{own(rng.randint(0, 40))}" for _ in range(50)]
    found += [found[9], found[9], found[10].upper(), own(20_000), f"{own(5)} {passages[0]} {passages[0]}"]
    return dict(zip(rng.sample(range(1000), len(found)), found))


@pytest.fixture(scope="module")
def tables(texts, tmp_path_factory):
    html = {k: t and f"<nav>Menu</nav><article><p>{t}</p><p>The end.</p></article>" for k, t in texts.items()}
    pages = pd.DataFrame({"page_id": html.keys(), "url": [f"http://a.example/{k}" for k in html], "html": html.values()})
    documents = pd.DataFrame({"doc_id": texts.keys(), "text": texts.values()})
    return write_tables(tmp_path_factory.mktemp("tables"), documents=documents, pages=pages)


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def words_of(text):
    return [w for w in GAPS.split(text or "") if w]


def test_repeated_passages(spark, texts, tables):
    first = {}
    for doc in sorted(texts):
        words = words_of(texts[doc])
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), doc)
    expected = []
    for doc, text in texts.items():
        words = words_of(text)
        gone = {k + i for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < doc for i in range(13)}
        expected.append((doc, len(words), len(gone), SHA(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert rows(jobs.repeated_passages(spark, tables)) == sorted(expected)


def test_near_duplicate_texts(spark, texts, tables):
    prints = {}
    for doc, text in texts.items():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}
    for _ in prints:  # smallest ids spread along the links
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    expected = sorted((doc, f"{bits:016x}", group[doc]) for doc, bits in prints.items())
    assert rows(jobs.near_duplicate_texts(spark, tables)) == expected


def test_token_ids(spark, texts, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = []
    for doc, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, len(ids), SHA(",".join(map(str, ids))), SHA(tokenizer.decode(ids, skip_special_tokens=False))))
    assert rows(jobs.token_ids(spark, tables)) == sorted(expected)


def test_archived_pages(spark, tables):
    pages = pd.read_parquet(f"{tables}/pages.parquet")
    payloads = {k: (h or "").encode() for k, h in zip(pages["page_id"], pages["html"])}
    latest = {body: max(k for k in payloads if payloads[k] == body) for body in payloads.values()}
    assert max(Counter(payloads.values()).values()) > 1
    expected = []
    for page, body in payloads.items():
        again = latest[body] if latest[body] != page else None
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.append((page, len(body), digest, "revisit" if again is not None else "response", again))
    assert sorted(map(tuple, jobs.archived_pages(spark, tables).collect()), key=repr) == sorted(expected, key=repr)


def test_page_articles(spark, texts, tables):
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in jobs.page_articles(spark, tables).collect()}
    for page, text in texts.items():
        article = "\n".join([*filter(None, [" ".join((text or "").split())]), "The end."]) if text else ""
        assert got[page] == (f"http://a.example/{page}", article, len(article))
