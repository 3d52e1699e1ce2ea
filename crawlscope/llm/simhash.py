"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Texts whose 64-bit fingerprints differ in few bits are near copies. To find those pairs
without comparing all fingerprints, each fingerprint is cut into segments. Two
fingerprints within a small distance must be very close in at least one segment, so
enumerating a small Hamming ball around each segment value and looking it up in a table of
segment values fetches every candidate; complete distances then decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.groups import linked_groups
from crawlscope.llm.words import text_bytes
from crawlscope.session import checkpointed

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased, words are runs without ASCII white space, and repeated shingles
    count each time. A text shorter than one shingle is hashed whole; one without words
    gives 0. A bit is set if it is set in over half of the shingle hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), dtype=">u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; a null text has no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle, seed) for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, fingerprint long"
    )


def _segments(max_bits: int, parts: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment.

    With ``max_bits = parts * q + a``, two fingerprints in reach of each other are within
    ``q`` bits in one of the first ``a + 1`` segments or within ``q - 1`` in another one.
    """
    q, a = divmod(max_bits, parts)
    edges = [64 * k // parts for k in range(parts + 1)]
    balls = [(lo, hi - lo, q if k <= a else q - 1) for k, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    return [b for b in balls if b[2] >= 0]


def _signed(number: int) -> int:
    """The signed 64-bit integer with the same bits."""
    return number - (1 << 64) if number >> 63 else number


def _value(shift: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))


def near_pairs(prints: DataFrame, max_bits: int = 2, parts: int = 2) -> DataFrame:
    """Pairs (a, b) of ``node`` values whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has one row (node, fingerprint) per distinct fingerprint. No pair is lost:
    the enumerated balls cover every way to spread ``max_bits`` differences over the parts.
    """
    probes, table = [], []
    for number, (shift, width, radius) in enumerate(_segments(max_bits, parts)):
        flips = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        part, value = F.lit(number).alias("part"), _value(shift, width)
        table.append(F.struct(part, value.alias("value")))
        probes += [F.struct(part, value.bitwiseXOR(F.lit(_signed(flip))).alias("value")) for flip in flips]
    asked = prints.select(
        F.col("node").alias("a"), F.col("fingerprint").alias("fa"), F.explode(F.array(*probes)).alias("k")
    ).select("a", "fa", "k.part", "k.value")
    held = prints.select(
        F.col("node").alias("b"), F.col("fingerprint").alias("fb"), F.explode(F.array(*table)).alias("k")
    ).select("b", "fb", "k.part", "k.value")
    near = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    return asked.join(
        held,
        (asked["part"] == held["part"]) & (asked["value"] == held["value"]) & (F.col("a") < F.col("b")) & near,
    ).select("a", "b")


def simhash_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, parts: int = 2, seed: int = 42
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links between fingerprints that
    differ in at most ``max_bits`` bits, the document's own included. Texts with equal
    fingerprints are gathered first, so copies never form pairs. Null and empty texts share
    fingerprint 0 and link like any other. Rows without a doc_id link nothing; they get
    their fingerprint's component, or null if no other row has that fingerprint. Repeated
    rows are returned as often as they come; other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle, seed))
    distinct = checkpointed(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter(F.col("node").isNotNull())
    )
    groups = linked_groups(near_pairs(distinct, max_bits, parts))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("group", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
