import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from crawlscope.llm.fill_middle import boundaries, fill_in_middle, fit_boundaries, original_text
from crawlscope.llm.jobs import middle_examples
from tests.conftest import write_tables

#: Made-up texts: blank, non-ASCII, marked, with long runs that no straight line fits, and long.
TEXTS = [
    None, "", "a", " ", "one word", "Grüße, 世界! 🙂🙂 ok", "é" * 300, "x<P>y", "<<S", "P>< S><P", "a\n\nb\tc\r\n",
    "w" * 5000 + "," * 5000 + "word " * 3000, "tail\x00null", "<", "M>", "ab1cd2",
] + [f"text number {k}, with some words & signs" for k in range(60)]


def expected(doc_id, text):
    """The same example, cut unit by unit."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    key = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_exact_round_trip(spark):
    rows = [(k, t, 7) for k, t in enumerate(TEXTS)] + [(None, "no id here", 7), (3, "same id", 7), (3, "same id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int")
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "example"]
    got = made.withColumn("back", original_text(F.col("example"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.example) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_digests(spark, tmp_path):
    pdf = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").toPandas()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in middle_examples(spark, write_tables(tmp_path, documents=pdf)).collect():
        *parts, example = expected(r.doc_id, TEXTS[r.doc_id])
        assert list(r) == [r.doc_id, *parts, sha(example), sha(TEXTS[r.doc_id] or "")]


def test_index_finds_every_boundary():
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("ab ,é"), size)).encode() for size in (0, 1, 5000)] + [b"a" * 9000 + b"," * 9000]
    places, starts = boundaries(texts)
    index = fit_boundaries(places, starts)
    assert (index.places(np.arange(len(places))) == places).all()
    assert index.residual.dtype == np.int8 and len(index.first) < 200
    whole = "\n".join(t.decode() for t in texts) + "\n"
    assert places.tolist() == [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", whole)]
