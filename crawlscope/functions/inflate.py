"""zlib inflate, the one decoding step Spark has no built-in for.

Runs inside Arrow-batched UDFs. A stream that is truncated or is not zlib
gives NULL at once; nothing loops on bad input.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's code with the UDFs so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def inflate_text(data: bytes | None) -> str | None:
    """Inflate a complete zlib stream and read it as UTF-8 (bad bytes become U+FFFD)."""
    if data is None or len(data) == 0:
        return None
    d = zlib.decompressobj()
    try:
        out = d.decompress(data)
    except zlib.error:
        return None
    if not d.eof:
        return None
    return out.decode("utf-8", errors="replace")


@F.pandas_udf(T.BooleanType())
def inflates_udf(payload: pd.Series) -> pd.Series:
    """Arrow UDF: whether the bytes are a complete zlib stream; the text stays in the task."""
    return payload.map(lambda data: inflate_text(data) is not None).astype(bool)


def in_slices(batches: Iterator[pa.Array], make: Callable, kind: pa.DataType, rows: int = 64) -> Iterator[pa.Array]:
    """``make`` of every value, a few rows at a time, so that a task never holds the texts of a whole batch of pages."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield pa.array([make(value) for value in batch.slice(at, rows).to_pylist()], kind)


@F.arrow_udf(T.StringType())
def inflate_udf(payloads: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Arrow UDF: zlib bytes to UTF-8 text, NULL for corrupt streams."""
    return in_slices(payloads, inflate_text, pa.string())


# Not to be repeated or moved by the optimizer: inflating costs more than any plan can save.
inflate_udf = inflate_udf.asNondeterministic()
inflates_udf = inflates_udf.asNondeterministic()
