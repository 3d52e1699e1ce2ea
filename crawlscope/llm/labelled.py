"""Bounded samples of labelled texts, to fit small models on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, most_bytes: int, seed: int = 7
) -> tuple[list[bytes], np.ndarray]:
    """Whole texts and 0/1 labels of up to ``rows`` labelled documents, drawn by a seeded hash of doc_id.

    Only texts of up to ``most_bytes`` take part, so that the sample fits the driver
    whatever the size of the corpus: at most ``rows * most_bytes``. Rows without a label,
    a doc_id or a text are no examples.
    """
    drawn = (
        labels.select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("label"))
        .filter("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id", F.lit(seed)), "id", "label")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    # The sample has at most ``rows`` narrow rows, so every task can hold it.
    found = texts.filter(F.octet_length("text") <= most_bytes).join(F.broadcast(drawn), "id")
    table = found.select("id", "label", "text").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    texts = [text.as_buffer() for text in table["text"]]  # bytes-like, without a copy of the sample
    return texts, np.asarray(table["label"], dtype=np.float64)


def descend(parameters: list[np.ndarray], gradients, steps: int, rate: float) -> None:
    """Adam: changes the parameters in place; ``gradients(step)`` gives one array per parameter."""
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        for p, g, m, v in zip(parameters, gradients(step), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
