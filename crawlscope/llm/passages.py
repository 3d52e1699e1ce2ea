"""Removal of word passages that an earlier document already has.

Hashing every window of every text and shuffling all hashes would move several times the
corpus. A difference cover avoids that: within each text, short anchors are hashed only at
positions whose remainder modulo a period lies in the cover {1, 2, 4} modulo 7. For any two
positions some offset below 7 takes both into the cover, so two equal windows of 13 words
always share an anchor of 7 words at the same place inside the window. Anchors found in
more than one document are then extended to all complete windows around them, and only
those few windows are compared exactly.

Texts are packed into compressed blocks that are checkpointed once. Each of the two
exchanges sends sorted hashes of a block, each hash once however often the block repeats
it, and gets back one bit per hash. A passage shared by a third of all documents therefore
costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlscope.llm.words import Words, find_words, in_blocks, kept_text, text_bytes, windows
from crawlscope.session import checkpointed

PERIOD, COVER = 7, (1, 2, 4)
_IPC = pa.ipc.IpcWriteOptions(compression="zstd")
_NO_ID = np.iinfo(np.int64).max


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record batches as compressed blocks of about 4 MB of text, numbered by task."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in in_blocks(text_bytes(batch["text"])):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=_IPC) as writer:
                writer.write_batch(batch.slice(part.start, part.stop - part.start))
            packed = pa.array([sink.getvalue().to_pybytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), packed], ["block", "packed"])
            number += 1


def _unpack(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


class _Block:
    """Words, document ids and hashes of one packed block."""

    def __init__(self, packed: pa.Scalar, window: int):
        self.docs = _unpack(packed)
        self.texts = text_bytes(self.docs["text"].combine_chunks())
        self.words: Words = find_words(self.texts)
        self.hashes = self.words.hashes()
        self.window = window
        ids = self.docs["doc_id"].combine_chunks()
        self.has_id = np.asarray(ids.is_valid())
        self.ids = np.asarray(ids.fill_null(_NO_ID), dtype=np.int64)
        self.doc = self.words.doc
        self.left = np.repeat(self.words.first[1:], self.words.counts) - np.arange(len(self.doc))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the anchors and their hashes, in documents that hold a whole window."""
        width = self.window - PERIOD + 1
        hashes = windows(self.hashes, width, seed=1)
        n = len(hashes)
        long_enough = (self.words.counts >= self.window) & self.has_id
        fits = (self.left[:n] >= width) & long_enough[self.doc[:n]]
        at = np.flatnonzero(fits & np.isin(self.words.position()[:n] % PERIOD, COVER))
        return at, hashes[at]

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all complete windows around the anchors at ``shared``."""
        hashes = windows(self.hashes, self.window, seed=2)
        n = len(hashes)
        hit = np.zeros(len(self.hashes) + PERIOD, dtype=bool)
        for back in range(PERIOD):
            hit[shared - back] = True  # a start before the text's first word is another text's, and dropped
        at = np.flatnonzero(hit[:n] & (self.left[:n] >= self.window))
        return at, hashes[at]


def _grouped(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, each key's smallest id, and each entry's place among the keys."""
    distinct, place = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), _NO_ID)
    np.minimum.at(least, place, ids)
    return distinct, least, place


def _send(block: int, keys: np.ndarray, columns: dict[str, np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket (the leading ``bits`` of the keys) with its part of the sorted columns.

    Numbers are stored byte plane by byte plane: equal leading bytes then compress well.
    """
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    rows = [(int(bucket[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:])]
    if rows:
        planes = {
            name: pa.array([np.ascontiguousarray(v[s].view(np.uint8).reshape(-1, 8).T).tobytes() for _, s in rows], pa.binary())
            for name, v in columns.items()
        }
        yield pa.RecordBatch.from_arrays(
            [pa.array([b for b, _ in rows], pa.int32()), pa.array([block] * len(rows), pa.int64()), *planes.values()],
            ["bucket", "block", *planes],
        )


def _received(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows of a column written by ``_send``, and how many each row has."""
    parts = [np.frombuffer(p.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(dtype).ravel() for p in column]
    return np.concatenate(parts), np.array([len(p) for p in parts])


def _answer(table: pa.Table, stage: int, flags: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """Per block of a bucket, one bit for each key that the block sent."""
    parts = np.split(flags, np.cumsum(sizes)[:-1])
    return pa.table(
        {
            "block": table["block"],
            "stage": pa.array([stage] * len(parts), pa.int32()),
            "bucket": table["bucket"],
            "size": pa.array(sizes, pa.int32()),
            "flags": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()),
        }
    )


_ANSWER = "block long, stage int, bucket int, size int, flags binary"


def _flags(answers: pa.Table, stage: int) -> np.ndarray:
    """A block's answered bits, in the order of its sorted keys."""
    rows = sorted((r for r in answers.to_pylist() if r["stage"] == stage), key=lambda r: r["bucket"])
    parts = [np.unpackbits(np.frombuffer(r["flags"], np.uint8), count=r["size"]) for r in rows]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).astype(bool)


def _shared_windows(block: _Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Candidate windows: those around anchors that another block or document also has."""
    at, keys = block.anchors()
    ids = block.ids[block.doc[at]]
    _, least, place = _grouped(keys, ids)
    _, most, _ = _grouped(keys, -ids)
    return block.candidates(at[(_flags(answers, 1) | (least != -most))[place]])


def bucket_bits(partitions: int, blocks: int) -> int:
    """How many leading bits of a hash name its bucket: enough for all tasks, and for the hashes of at most eight whole blocks in each."""
    return max(1, (max(4 * partitions, blocks // 8) - 1).bit_length())


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with every passage removed that a document with a smaller doc_id also has.

    A word goes if it lies in any run of ``window`` words that also occurs in a document
    with a smaller ``doc_id``. Words are runs without ASCII white space and compare as they
    are. Windows are judged on the input, not on what other removals leave. All columns are
    returned, with the shortened ``text`` (white space between kept words stays), plus
    ``n_words`` and ``n_removed``, which replace input columns of these names.

    A null text stays null and has no words. A row without a doc_id is returned whole and
    removes nothing elsewhere. Rows with equal doc_id are one document: they remove nothing
    from each other. Windows compare by 64-bit hashes.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}
    )
    count = Observation()  # comes with the blocks, so that they are not read once more for it
    blocks = checkpointed(docs.mapInArrow(_pack, "block long, packed binary").observe(count, F.count(F.lit(1)).alias("n")))
    bits = bucket_bits(int(spark.conf.get("spark.sql.shuffle.partitions")), count.get["n"])

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch["block"].to_pylist(), batch["packed"]):
                keys = np.unique(_Block(packed, window).anchors()[1])
                yield from _send(number, keys, {"keys": keys}, bits)

    def shared_anchors(table: pa.Table) -> pa.Table:
        keys, sizes = _received(table["keys"], np.uint64)
        _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        return _answer(table, 1, count[place] > 1, sizes)

    def send_windows(key, left: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for number, packed in zip(left["block"].to_pylist(), left["packed"]):
            block = _Block(packed, window)
            at, keys = _shared_windows(block, answers)
            keys, least, _ = _grouped(keys, block.ids[block.doc[at]])
            out += _send(number, keys, {"keys": keys, "ids": least}, bits)
        return pa.Table.from_batches(out, schema=sent_windows)

    def earlier_windows(table: pa.Table) -> pa.Table:
        keys, sizes = _received(table["keys"], np.uint64)
        ids, _ = _received(table["ids"], np.int64)
        _, least, place = _grouped(keys, ids)
        return _answer(table, 2, least[place] < ids, sizes)

    def shorten(key, left: pa.Table, answers: pa.Table) -> pa.Table:
        out = [_shortened(_Block(packed, window), answers) for packed in left["packed"]]
        return pa.concat_tables(out)

    sent_windows = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary())])
    anchors = blocks.mapInArrow(send_anchors, "bucket int, block long, keys binary")
    first = checkpointed(anchors.groupBy("bucket").applyInArrow(shared_anchors, _ANSWER))
    sent = blocks.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(
        send_windows, "bucket int, block long, keys binary, ids binary"
    )
    second = checkpointed(sent.groupBy("bucket").applyInArrow(earlier_windows, _ANSWER))
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return blocks.groupBy("block").cogroup(first.unionByName(second).groupBy("block")).applyInArrow(shorten, schema)


def _shortened(block: _Block, answers: pa.Table) -> pa.Table:
    """The block's documents without the windows that an earlier document has."""
    at, keys = _shared_windows(block, answers)
    ids = block.ids[block.doc[at]]
    _, least, place = _grouped(keys, ids)
    starts = at[_flags(answers, 2)[place] | (least[place] < ids)]
    depth = np.zeros(len(block.hashes) + block.window + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + block.window, -1)
    removed = np.cumsum(depth)[: len(block.hashes)] > 0
    counts = np.diff(np.concatenate([[0], np.cumsum(removed)])[block.words.first])
    offset = np.cumsum([0, *(len(t) + 1 for t in block.texts)])
    texts = block.docs["text"].to_pylist()
    for k in np.flatnonzero(counts):
        own = slice(block.words.first[k], block.words.first[k + 1])
        texts[k] = kept_text(block.texts[k], block.words.start[own] - offset[k], removed[own]).decode("utf-8", "replace")
    docs = block.docs.set_column(block.docs.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
    return docs.append_column("n_words", pa.array(block.words.counts, pa.int64())).append_column(
        "n_removed", pa.array(counts, pa.int64())
    )
