"""Held-out accuracy of the text classifiers, and their behaviour on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlscope.llm.jobs import quality_scores, toxicity_scores
from crawlscope.llm.quality import score_quality, train_quality
from crawlscope.llm.toxicity import fit_toxicity, score_toxicity, toxicity
from crawlscope.llm.words import in_blocks


def area_under_curve(rows):
    """Share of (1, 0) label pairs that the scores put in order; ties count half."""
    ones, zeros = (np.array([s for y, s in rows if y == label]) for label in (1, 0))
    return ((ones[:, None] > zeros).mean() + (ones[:, None] >= zeros).mean()) / 2


@pytest.mark.parametrize("job, label, least", [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)])
def test_held_out_labels(spark, data_dir, job, label, least):
    tables = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    scored = job(spark, tables).cache()
    assert scored.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    rows = [(r.label, r.score) for r in scored.filter("held_out").join(labels, "doc_id").collect()]
    assert len(rows) > 500 and area_under_curve(rows) > least
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0


def test_offending_sentences_are_found_from_document_labels(spark):
    """Made-up texts in which the word "awful" makes a sentence offend."""
    rng = np.random.default_rng(1)
    plain = lambda: " ".join(rng.choice(["ab", "cd", "ef", "gh", "ij", "kl"], 6))
    texts, labels = [], []
    for k in range(300):
        sentences = [plain() for _ in range(rng.integers(1, 9))]
        if k % 4 == 0:
            sentences[rng.integers(len(sentences))] += " awful ab"
        texts.append(". ".join(sentences).encode())
        labels.append(float(k % 4 == 0))
    model = fit_toxicity(texts, np.array(labels))

    rows = [(1, "Ab cd. You are AWFUL, ef! Gh ij."), (2, "ab cd ef."), (3, None), (4, ""), (None, " . . "), (2, "ab cd ef.")]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert len(got) == 6
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].toxic_sentences == ["You are AWFUL, ef!"] and by_id[1].score > 0.5
    assert all(by_id[k].score < 0.5 and not by_id[k].toxic_sentences for k in (2, 3, 4, None))


def test_length_alone_does_not_make_a_text_toxic(spark):
    """Made-up texts: "awful" offends, while "bleak" is only more common in toxic texts."""
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for k in range(2000):
        toxic = k % 4 == 0
        sentences = [" ".join(rng.choice(["ab", "cd", "ef", "gh"], 5)) for _ in range(4)]
        sentences[0] += " awful" * toxic
        sentences[1] += " bleak" * (rng.random() < (0.3 if toxic else 0.1))
        texts.append(". ".join(sentences).encode())
        labels.append(float(toxic))
    model = fit_toxicity(texts, np.array(labels))
    plain, bleak, one = "Ab cd ef. " * 50_000, "Ab bleak cd. " * 50_000, "Ab cd ef. " * 25_000
    rows = [(1, plain), (2, bleak), (3, one + "Awful ab. " + one)]
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got[1].score == 0 and got[2].score < 0.5 and got[3].score > 0.5
    assert [got[k].toxic_sentences for k in (1, 2, 3)] == [[], [], ["Awful ab."]]


def test_labels_of_one_kind_hold_for_every_text_with_words(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for kind in (0, 1):
        labels = spark.createDataFrame([(1, kind)], "doc_id long, toxic int")
        assert {r.doc_id: round(r.score, 6) for r in toxicity(docs, labels).collect()} == {1: kind, 2: 0}


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", 0.5), (2, None, 0.5)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score < 0.01 for r in toxicity(docs, none).collect()] == [True, True]
    model = train_quality(docs, none)
    assert [r.score > 0.99 for r in score_quality(docs, model).collect()] == [True, True]
    assert score_quality(docs.limit(0), model).count() == 0 == toxicity(docs.limit(0), none).count()


def test_toxicity_fitted_in_blocks_of_text(monkeypatch):
    # Made-up texts with a made-up bad word.
    texts = [f"Word {k} is fine. {'You zorgle!' if k % 3 == 0 else 'You there!'} Bye.".encode() for k in range(90)]
    labels = np.array([float(k % 3 == 0) for k in range(90)])
    whole = fit_toxicity(texts, labels)
    monkeypatch.setattr("crawlscope.llm.toxicity.in_blocks", lambda texts: in_blocks(texts, 100))
    parts = fit_toxicity(texts, labels)
    assert np.allclose(whole.weights, parts.weights, atol=1e-5) and whole.weights.any()
