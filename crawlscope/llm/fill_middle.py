"""Fill-in-the-middle examples: texts cut in three, with the middle part moved to the end.

Cuts fall between units (words and single other characters), so a cut is drawn as a number of
units and has to be found as a place in the text. The places of all unit boundaries of a few
texts are kept as a learned index: straight segments predict a boundary's place from its number
to within 127 characters, and one stored byte per boundary corrects the prediction exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.words import in_blocks, text_bytes

_LETTER = np.array([chr(b).isalpha() for b in range(128)] + [False] * 128)
_PIECE = 1 << 20
_WORST = np.iinfo(np.int8).max

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


@dataclass
class BoundaryIndex:
    """Places of sorted boundaries: segments with their first boundary, its place and their slope, and residuals."""

    first: np.ndarray
    place: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    def places(self, number: np.ndarray) -> np.ndarray:
        """The exact place of each numbered boundary."""
        k = np.searchsorted(self.first, number, side="right") - 1
        predicted = self.place[k] + np.rint(self.slope[k] * (number - self.first[k])).astype(np.int64)
        return predicted + self.residual[number]


def fit_boundaries(places: np.ndarray, cuts: np.ndarray) -> BoundaryIndex:
    """An index of ``places``, which rise from each of the ``cuts`` (the last is the end) to the next.

    A segment joins its first and last boundary; one that misses a boundary by more than a
    residual can hold is halved.
    """
    residual = np.zeros(len(places), dtype=np.int8)
    low, high = np.asarray(cuts[:-1]), np.asarray(cuts[1:])
    segments = []
    while len(low):
        size = high - low
        begin = np.cumsum(size) - size
        slope = (places[high - 1] - places[low]) / np.maximum(size - 1, 1)
        own = np.repeat(np.arange(len(low)), size)
        step = np.arange(len(own)) - begin[own]
        number = low[own] + step
        missed = places[number] - places[low][own] - np.rint(slope[own] * step).astype(np.int64)
        fits = np.maximum.reduceat(np.abs(missed), begin) <= _WORST
        residual[number[fits[own]]] = missed[fits[own]]
        segments.append((low[fits], places[low[fits]], slope[fits]))
        low, middle, high = low[~fits], (low + high)[~fits] // 2, high[~fits]
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
    first, place, slope = (np.concatenate(c) for c in zip(*segments))
    order = np.argsort(first)
    return BoundaryIndex(first[order], place[order], slope[order], residual)


def boundaries(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all unit boundaries, counted in characters over the texts joined by line feeds, and each text's first.

    A text of n units has n + 1 boundaries, its start and its end among them.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts)))
    places, starts, chars, inside = [], [], 0, False
    for at in range(0, len(data), _PIECE):  # pieces keep the arrays in the processor's cache
        piece = data[at : at + _PIECE]
        character, letter = (piece & 0xC0) != 0x80, _LETTER[piece]
        starts_unit = character & ~(letter & np.concatenate([[inside], letter[:-1]]))
        # The line feed behind a text starts at the text's end; what follows it always starts a unit.
        number = np.cumsum(character)
        found = np.flatnonzero(starts_unit)
        places.append(number[found] + (chars - 1))
        starts.append(found + at)
        chars, inside = chars + int(number[-1]), bool(letter[-1])
    return np.concatenate(places), np.searchsorted(np.concatenate(starts), np.concatenate([[0], ends]))


def cut_places(text: Column, first: Column, second: Column) -> Column:
    """``struct<units, begin, end>``: a text's number n of units, and where its middle begins and ends, in characters.

    ``first`` and ``second`` are two draws, each taken modulo n + 1 as a number of units; the
    middle lies between them. Units are runs of the letters A-Z and a-z, and all other
    characters by themselves. A null text is empty.
    """

    @F.arrow_udf("struct<units: long, begin: long, end: long>")
    def cut(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        raw = text_bytes(texts)
        draws = np.stack([np.asarray(one), np.asarray(two)]).astype(np.int64)
        out = []
        for part in in_blocks(raw):
            places, starts = boundaries(raw[part])
            index = fit_boundaries(places, starts)
            units = np.diff(starts) - 1
            drawn = np.sort(draws[:, part] % (units + 1), axis=0)
            found = index.places(starts[:-1] + drawn) - index.places(starts[:-1])
            out.append(np.stack([units, *found]))
        columns = np.concatenate([np.zeros((3, 0), np.int64), *out], axis=1)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["units", "begin", "end"])

    return cut.asNondeterministic()(text, first, second)  # so that no plan cuts a text twice


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) with each text as a fill-in-the-middle example.

    Adds ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``example``, which replace
    input columns of these names. The form is ``psm`` (prefix, suffix, middle), for
    ``suffix_first`` percent of the cut texts ``spm`` (suffix, prefix, middle), and for ``plain``
    percent of all texts ``plain``: the text as it is. So are empty texts and those that hold a
    mark themselves, as they could not be told apart again; a plain text has no part lengths.

    All draws come from a hash of ``seed`` and the doc_id, so each run gives the same examples,
    and rows with equal or no doc_id draw alike. A null text is empty.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substr(key, F.lit(8 * k + 1), F.lit(8)), 16, 10).cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    added = ["n_units", "form", "prefix_chars", "middle_chars", "example"]
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in added))  # so that no name can clash
    cut = docs.select(row.alias("row"), text.alias("text"), cut_places(text, draw(0), draw(1)).alias("cut"), draw(2).alias("plain"), draw(3).alias("order"))

    text, begin, end = F.col("text"), F.col("cut.begin"), F.col("cut.end")
    marked = [text.contains(mark) for mark in MARKS]
    form = (
        F.when((text == "") | marked[0] | marked[1] | marked[2] | (F.col("plain") % 100 >= 100 - plain), "plain")
        .when(F.col("order") % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    part = lambda a, b: F.substr(text, (a + 1).cast("int"), (b - a).cast("int"))
    prefix, middle, suffix = part(F.lit(0), begin), part(begin, end), part(end, F.length(text))
    before, after, between = (F.lit(mark) for mark in MARKS)
    example = (
        F.when(F.col("form") == "psm", F.concat(before, prefix, after, suffix, between, middle))
        .when(F.col("form") == "spm", F.concat(after, suffix, before, prefix, between, middle))
        .otherwise(text)
    )
    is_cut = F.col("form") != "plain"
    return cut.withColumn("form", form).withColumns(
        {
            "n_units": F.col("cut.units"),
            "prefix_chars": F.when(is_cut, begin),
            "middle_chars": F.when(is_cut, end - begin),
            "example": example,
        }
    ).select("row.*", *added)


def original_text(example: Column, form: Column) -> Column:
    """The exact text that an example was made from."""
    before, after, between = MARKS
    middle = F.substring_index(example, between, -1)
    head = F.substring_index(example, between, 1)
    behind = lambda mark: F.substring_index(head, mark, -1)
    prefix_first = F.substr(F.substring_index(head, after, 1), F.lit(1 + len(before)))
    suffix_first = F.substr(F.substring_index(head, before, 1), F.lit(1 + len(after)))
    return (
        F.when(form == "psm", F.concat(prefix_first, middle, behind(after)))
        .when(form == "spm", F.concat(behind(before), middle, suffix_first))
        .otherwise(example)
    )
