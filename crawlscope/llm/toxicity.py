"""Toxic texts and the sentences that make them toxic, learned from document labels only.

This is multiple-instance learning: a document is a bag of sentences and is toxic if any of
them is. Every sentence gets a probability from its words, and the document's score joins
them by noisy-or, ``1 - prod(1 - p)``. A sentence without any telling word has
probability 0, so that no text turns toxic by its length. Fitting that score to the document labels teaches the
model which sentences offend, although no sentence has a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.labelled import descend, labelled_texts
from crawlscope.llm.words import Words, find_words, in_blocks, text_bytes

#: Words are runs of letters: A-Z, a-z and all non-ASCII characters.
_LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(128)] + [True] * 128)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
#: A word is known by itself and by its first bytes, which carry over to other forms of it.
_PREFIXES = (4, 5, 6)


@dataclass
class _Sentences:
    """Sentences of a few texts with their words' feature numbers."""

    features: np.ndarray
    """One row per word, one column per kind of feature."""
    sentence: np.ndarray
    """Each word's sentence."""
    doc: np.ndarray
    """Each sentence's text."""
    start: np.ndarray
    end: np.ndarray


def _sentences(texts: list[bytes], size: int) -> _Sentences:
    words = find_words(texts, ~_LETTERS)
    whole = words.hashes(_LOWER)
    features = np.empty((len(whole), 1 + len(_PREFIXES)), dtype=np.int32)
    features[:, 0] = whole % np.uint64(size)
    for k, length in enumerate(_PREFIXES, 1):
        short = Words(words.data, words.start, np.minimum(words.end, words.start + length), words.first)
        features[:, k] = (short.hashes(_LOWER) + np.uint64(k)) % np.uint64(size)
    stops = np.flatnonzero(_STOPS[words.data])  # a line feed also ends each text
    number = np.searchsorted(stops, words.start)
    used, sentence = np.unique(number, return_inverse=True)
    end = stops[used] if len(used) else used
    first = np.flatnonzero(np.diff(number, prepend=-1))
    # A word said many times in a row counts once, so that repetition alone convinces nobody.
    new = np.diff(whole, prepend=np.uint64(0)) != 0
    new[first] = True
    return _Sentences(features[new], sentence[new], words.doc[first], words.start[first], end)


@dataclass
class ToxicityModel:
    """Weights of hashed word features and the bias of a sentence with any weighted feature."""

    weights: np.ndarray
    bias: float
    otherwise: float = 0.0
    """Score of a sentence without weighted features."""

    def sentence_scores(self, found: _Sentences) -> np.ndarray:
        weights = self.weights[found.features]
        logits = np.bincount(found.sentence, weights.sum(axis=1), minlength=len(found.doc))
        scores = np.full(len(found.doc), self.otherwise)
        told = np.unique(found.sentence[weights.any(axis=1)])
        scores[told] = 1 / (1 + np.exp(-np.clip(logits[told] + self.bias, -30, 30)))
        return scores


def fit_toxicity(texts: list[bytes], labels: np.ndarray, size: int = 1 << 18, steps: int = 150) -> ToxicityModel:
    """Fit the noisy-or of the sentence scores to document labels.

    Only features that are clearly more common in toxic texts get a weight: their share
    there must exceed the share in clean texts by five standard errors, which no chance
    word among a million reaches.
    """
    if not len(labels) or labels.min() == labels.max():
        share = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel(np.zeros(size, np.float32), 0.0, otherwise=share)
    toxic, all_texts = labels.sum(), len(labels)
    seen, seen_toxic = np.zeros(size), np.zeros(size)
    blocks = list(in_blocks(texts))  # scanned one by one, twice, as the words of all would not fit
    for part in blocks:
        found, own = _sentences(texts[part], size), labels[part]
        for kind in found.features.T:
            pairs = np.unique(found.doc[found.sentence] * size + kind)
            seen += np.bincount(pairs % size, minlength=size)
            seen_toxic += np.bincount(pairs % size, own[pairs // size], minlength=size)
    share = np.minimum(seen / all_texts, 1)  # features that fall together may be counted twice in a text
    error = np.sqrt(share * (1 - share) * (1 / toxic + 1 / (all_texts - toxic))) + 1e-12
    excess = seen_toxic / toxic - (seen - seen_toxic) / (all_texts - toxic)
    known = np.flatnonzero((seen_toxic >= 3) & (excess > 5 * error))
    column = np.full(size, -1, dtype=np.int32)
    column[known] = np.arange(len(known))
    slots, sentences, docs, sentence_count = [], [], [], 0
    for part in blocks:
        found = _sentences(texts[part], size)
        own = column[found.features]
        word, kind = np.nonzero(own >= 0)
        told, sentence = np.unique(found.sentence[word], return_inverse=True)  # the others have probability 0
        slots.append(own[word, kind])
        sentences.append(sentence + sentence_count)
        docs.append(found.doc[told] + part.start)
        sentence_count += len(told)
    slot, sentence, doc = (np.concatenate(c) for c in (slots, sentences, docs))
    weights, bias = np.zeros(len(known)), np.array([-5.0])

    def gradients(_):
        logits = np.bincount(sentence, weights[slot], minlength=len(doc)) + bias[0]
        p = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(labels)))
        pull = np.where(labels > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        g = pull[doc] * p / len(labels)
        return [np.bincount(slot, g[sentence], minlength=len(weights)), np.array([g.sum()])]

    descend([weights, bias], gradients, steps, 0.1)
    full = np.zeros(size, np.float32)
    full[known] = weights
    return ToxicityModel(full, float(bias[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """(doc_id, score, toxic_sentences) of every whole text of ``docs`` (doc_id, text).

    ``toxic_sentences`` lists the sentences whose own score reaches ``offending``, in text
    order. The score joins these by noisy-or; a text without any scores as its worst sentence,
    as many faint doubts in a long text prove nothing. A null or empty text has no sentence and scores 0. Rows are neither dropped nor
    merged, whatever their doc_id; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for part in in_blocks(texts):
                found = _sentences(texts[part], len(model.weights))
                p = model.sentence_scores(found)
                n = part.stop - part.start
                score = np.zeros(n)
                np.maximum.at(score, found.doc, p)
                sure = np.where(p >= offending, np.minimum(p, 1 - 1e-12), 0)
                score = np.maximum(score, -np.expm1(np.bincount(found.doc, np.log1p(-sure), minlength=n)))
                joined = b"\n".join(texts[part]) + b"\n"
                named: list[list[str]] = [[] for _ in range(n)]
                for k in np.flatnonzero(p >= offending):
                    named[found.doc[k]].append(joined[found.start[k] : found.end[k] + 1].decode("utf-8", "replace").strip())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.start, n), pa.array(score), pa.array(named, pa.list_(pa.string()))],
                    ["doc_id", "score", "toxic_sentences"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, score double, toxic_sentences array<string>"
    )


def toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6000, most_bytes: int = 1 << 16) -> DataFrame:
    """Toxicity of all ``docs``, learned from ``labels`` (doc_id, toxic).

    The model is fitted on a sample of at most ``rows`` labelled texts of up to
    ``most_bytes`` each; see :func:`score_toxicity` for the result. Without any label, or
    with labels of one kind only, every text with words gets that kind (none: not toxic).
    """
    return score_toxicity(docs, fit_toxicity(*labelled_texts(docs, labels, "toxic", rows, most_bytes)))
