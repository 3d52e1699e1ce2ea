import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlscope.llm.bpe import BytePairCodec, decoded, encoded, encoded_and_decoded, read_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Invented texts with odd white space, signs, scripts and special tokens.
ODD = ["", " ", "  ", "   x", "a  b   c \n d\n\n  e \t\tf  ", "it's we'LL they're 'tis", "x" * 3000, "ab" * 999 + " end ",
       "Größe naïve 東京都 Привет 🙂🙃 é", "1234567 3.14 ½ ²", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext",
       "\x1c\x1f\x85\xa0    x​", "\r\n \r\n", "loooooooong----------- ======!!!???", "\x00\x01", " \x1c a", "a \x85 b"]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_vocabulary(PATH))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def check(codec, library, text):
    ids = codec.encode(text).tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(codec, library, text):
    check(codec, library, text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"aehtinosr  \n\tTHE'é.,1ß", "ing", " the", "\u3000", "<|endoftext|>"]), max_size=60))
def test_random_texts(codec, library, parts):
    check(codec, library, "".join(parts))


def test_whole_documents(codec, library, spark, data_dir):
    for row in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect():
        check(codec, library, row.text or "")


def test_columns(spark):
    vocabulary = read_vocabulary(PATH)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "two words"), (3, "two words")], "doc_id long, text string")
    ids = encoded(F.col("text"), vocabulary)
    got = sorted(rows.withColumn("ids", ids).withColumn("back", decoded(F.col("ids"), vocabulary)).collect())
    assert [(r.doc_id, len(r.ids), r.back) for r in got] == [(1, 0, ""), (2, 0, ""), (3, 2, "two words"), (3, 2, "two words")]
    assert rows.limit(0).withColumn("ids", ids).count() == 0
    both = rows.select("doc_id", encoded_and_decoded(F.col("text"), vocabulary).alias("b")).select("doc_id", "b.*")
    assert sorted((r.doc_id, len(r.ids), r.text) for r in both.collect()) == [(r.doc_id, len(r.ids), r.back) for r in got]
