"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every term a fixed sparse random vector and describes a term by the
sum of the vectors of its neighbours, so that terms used alike get alike vectors without
any matrix factorisation. A term is either a word or its form (case, signs, length, and
whether it repeats the word before), which also describes words never seen in training. A
document is the mean of its terms' vectors. A two-layer network turns it into a score, and
a temperature fitted on texts kept apart makes the score a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.labelled import descend, labelled_texts
from crawlscope.llm.words import Words, find_words, in_blocks, text_bytes

_FORMS = 1 << 11
_WIDTH = 32
_CLASS = np.zeros(256, dtype=np.int64)
for _bit, _bytes in enumerate((range(65, 91), [*range(97, 123), *range(128, 256)], range(48, 58), b".,;:'\"()-")):
    _CLASS[list(_bytes)] = 1 << _bit
_CLASS[(_CLASS == 0)] = 1 << 4


def _terms(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """Two term numbers per word: of the word itself and of its form."""
    if not len(hashes):
        return np.zeros((0, 2), dtype=np.int64)
    inside = np.zeros(len(words.data) + 1, dtype=np.int64)
    kinds = np.zeros(len(hashes), dtype=np.int64)
    for bit in range(5):
        np.cumsum(_CLASS[words.data] == 1 << bit, out=inside[1:])
        kinds |= (inside[words.end] > inside[words.start]).astype(np.int64) << bit
    length = np.minimum(np.log2(words.end - words.start).astype(np.int64), 7)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    again[words.first[:-1][words.counts > 0]] = False
    opens = (words.data[words.start] < 97).astype(np.int64)
    form = kinds | length << 5 | again.astype(np.int64) << 8 | opens << 9
    return np.stack([_FORMS + (hashes % np.uint64(size - _FORMS)).astype(np.int64), form], axis=1)


def _pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words and of their forms, side by side; zeros without words."""
    out = np.zeros((len(texts), 2 * vectors.shape[1]))
    for part in in_blocks(texts, 1 << 19):
        words = find_words(texts[part])
        terms = _terms(words, words.hashes(), len(vectors))
        full = np.flatnonzero(words.counts)
        if len(full):
            cuts = words.first[full]
            sums = [np.add.reduceat(vectors[terms[:, k]], cuts, axis=0) for k in range(2)]
            out[part.start + full] = np.hstack(sums) / words.counts[full, None]
    return out


def index_vectors(texts: list[bytes], size: int = 1 << 16, reach: int = 2, seed: int = 11) -> np.ndarray:
    """Random-indexing vectors of all terms: what stands up to ``reach`` words around them."""
    rng = np.random.default_rng(seed)
    labels = rng.choice(np.array([-1, 0, 1], dtype=np.float32), (size, _WIDTH), p=[0.1, 0.8, 0.1])
    vectors = np.zeros((size, _WIDTH), dtype=np.float32)
    for part in in_blocks(texts, 1 << 19):
        words = find_words(texts[part])
        terms, doc = _terms(words, words.hashes(), size), words.doc
        signs = labels[terms[:, 0]] + labels[terms[:, 1]]
        context = np.zeros_like(signs)
        for step in range(1, reach + 1):
            near = (doc[step:] == doc[:-step])[:, None]
            context[step:] += signs[:-step] * near
            context[:-step] += signs[step:] * near
        for k in range(2):
            order = np.argsort(terms[:, k], kind="stable")
            own = terms[order, k]
            cuts = np.flatnonzero(np.diff(own, prepend=-1))
            if len(cuts):
                vectors[own[cuts]] += np.add.reduceat(context[order], cuts, axis=0)
    vectors[:_FORMS] += labels[:_FORMS] * np.linalg.norm(vectors[:_FORMS], axis=1, keepdims=True) / 2
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(length, 1e-9)


@dataclass
class QualityModel:
    """Term vectors and the network's layers; ``scale`` standardises the pooled vectors."""

    vectors: np.ndarray
    scale: tuple[np.ndarray, np.ndarray]
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, shift, outer, bias = self.layers
        return np.tanh((pooled - self.scale[0]) / self.scale[1] @ inner + shift) @ outer + bias[0]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(_pooled(texts, self.vectors)) / self.temperature, -30, 30)))


def fit_quality(texts: list[bytes], labels: np.ndarray, hidden: int = 24, steps: int = 400, seed: int = 3) -> QualityModel:
    """Fit term vectors, network and temperature; every fifth text serves only the temperature."""
    vectors = index_vectors(texts)
    pooled = _pooled(texts, vectors)
    apart = np.arange(len(texts)) % 5 == 4
    x, y = pooled[~apart], labels[~apart]
    rng = np.random.default_rng(seed)
    width = pooled.shape[1]
    layers = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    model = QualityModel(vectors, (np.zeros(width), np.ones(width)), layers)
    if not len(y) or y.min() == y.max():
        layers[3][0] = 30.0 if not len(y) or y[0] else -30.0
        return model
    model.scale = (x.mean(axis=0), x.std(axis=0) + 1e-3)
    x = (x - model.scale[0]) / model.scale[1]

    def gradients(_):
        inside = np.tanh(x @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(inside @ layers[2] + layers[3][0], -30, 30))) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - inside**2)
        return [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), inside.T @ error + 1e-4 * layers[2], np.array([error.sum()])]

    descend(layers, gradients, steps, 0.02)
    if apart.any():
        z, t = model.logits(pooled[apart]), labels[apart]
        choices = np.geomspace(0.25, 8, 60)
        model.temperature = float(min(choices, key=lambda c: np.mean(np.logaddexp(0, z / c) - t * z / c)))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every whole text of ``docs`` (doc_id, text), 1 being good.

    A null or empty text is scored like any other, as a text without terms. Rows are
    neither dropped nor merged; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, score double")


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each whole text, as in :func:`score_quality`."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_bytes(texts)), pa.float64())

    return score.asNondeterministic()(text.cast("string"))  # so that no plan scores a text twice


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 6000, most_bytes: int = 1 << 16) -> QualityModel:
    """A model fitted on at most ``rows`` labelled texts of up to ``most_bytes`` each.

    ``labels`` has (doc_id, quality). Without labels, every text counts as good.
    """
    return fit_quality(*labelled_texts(docs, labels, "quality", rows, most_bytes))
