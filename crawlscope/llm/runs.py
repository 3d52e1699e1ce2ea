"""Runs: stretches of a text that repeat one word sequence over and over.

A run with period q repeats its first q words at least once more. Around any multiple of q inside
it, the words q apart are equal, so a grid of step q over the text meets every run with that
period. From each such place the run reaches as far as the text agrees with itself q words on,
in both directions.

How far two places agree is answered in constant time. Only suffixes that start in a difference
cover modulo 31 are sorted: six of 31. From any two places, less than 31 single comparisons lead
to places that are both in the cover, and from there the least of the stored agreements between
sorted neighbours tells the rest, up to a few more words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.words import find_words, in_blocks, kept_text, mix, text_bytes

PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
_NUMBER = np.zeros(PERIOD, dtype=np.int64)
_NUMBER[list(COVER)] = np.arange(len(COVER))
#: For each distance modulo the period, the cover element from which another one is that far on.
_SYNC = np.zeros(PERIOD, dtype=np.int64)
for _a in COVER:
    _SYNC[[(b - _a) % PERIOD for b in COVER]] = _a
_GRID = 1 << 20
_FEW = 16


def _agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``i`` and ``j`` on are equal one by one, counted up to ``most``."""
    count = np.zeros(len(i), dtype=np.int64)
    alive, step = np.flatnonzero(most > 0), 0
    while len(alive):
        alive = alive[words[i[alive] + step] == words[j[alive] + step]]
        step += 1
        count[alive] = step
        alive = alive[most[alive] > step]
    return count


class Extensions:
    """How far any two places of a word sequence agree; its last word must be unlike all others."""

    def __init__(self, words: np.ndarray):
        self.words = words
        whole = np.arange(-(-len(words) // PERIOD))
        places = (whole[:, None] * PERIOD + np.array(COVER)).ravel()
        places = places[places < len(words)]
        padded = np.concatenate([words, np.zeros(PERIOD, dtype=np.uint64)])
        blocks = padded[places].copy()
        for k in range(1, PERIOD):
            blocks *= np.uint64(0x9E3779B97F4A7C15)
            blocks += padded[places + k]
        # Ranks of the sampled suffixes by their first 1, 2, 4, ... blocks of 31 words.
        ranks = [np.unique(mix(blocks), return_inverse=True)[1].astype(np.int32)]
        step, n = len(COVER), len(places)
        while n and ranks[-1].max() < n - 1:
            after = np.zeros(n, dtype=np.int64)
            after[: max(0, n - step)] = ranks[-1][step:] + 1
            ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + after, return_inverse=True)[1].astype(np.int32))
            step *= 2
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), dtype=np.int32)
        for k in range(len(ranks) - 1, -1, -1):
            equal = ranks[k][a] == ranks[k][b]
            shared += equal.astype(np.int32) << k
            a += equal * (len(COVER) << k)
            b += equal * (len(COVER) << k)
        self.least = [shared]
        width = 1
        while 2 * width <= len(shared):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _shared_blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal blocks from two different sampled places on: the least value between their ranks."""
        a, b = (self.rank[(x // PERIOD) * len(COVER) + _NUMBER[x % PERIOD]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(i), dtype=np.int64)
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            out[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << int(k))])
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from the places ``i`` and ``j`` on, which differ pairwise."""
        ahead = (_SYNC[(j - i) % PERIOD] - i) % PERIOD
        count = _agreeing(self.words, i, j, ahead)
        met = np.flatnonzero(count == ahead)
        i, j = i[met] + ahead[met], j[met] + ahead[met]
        blocks = PERIOD * self._shared_blocks(i, j)
        rest = _agreeing(self.words, i + blocks, j + blocks, np.full(len(i), PERIOD))
        count[met] += blocks + rest
        return count


def _reaching(words: np.ndarray, ends: np.ndarray, at: np.ndarray, period: np.ndarray, least: int) -> np.ndarray:
    """(start, length, period) of the runs around the grid places ``at``; ``ends`` are the places between texts."""
    needed = np.maximum(period, least - period)
    few = np.minimum(needed, _FEW)
    backwards = words[::-1]
    last = len(words) - 1
    near = _agreeing(words, at, at + period, few)
    near += _agreeing(backwards, last - at + 1, last - at - period + 1, few)
    at, period, needed = (x[near >= few] for x in (at, period, needed))
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    # Only the texts of the places left are sorted.
    text = np.searchsorted(ends, at) - 1
    used, number = np.unique(text, return_inverse=True)
    size = ends[used + 1] - ends[used]
    offset = np.cumsum(size) - size
    own = np.repeat(ends[used] - offset, size) + np.arange(size.sum())
    part = np.append(words[own], words[ends[used[-1] + 1]])
    moved = (ends[used] - offset)[number]
    i = at - moved
    last = len(part) - 1
    ahead = Extensions(part)(i, i + period)
    behind = Extensions(part[::-1].copy())(last - i + 1, last - i - period + 1)
    found = ahead + behind >= needed
    return np.stack([at - behind, ahead + behind + period, period], axis=1)[found]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, in the order of start and period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(hashes: np.ndarray, first: np.ndarray, least: int = 12) -> np.ndarray:
    """(text, start, length, period) of all runs of at least ``least`` words, by text, start and period.

    ``hashes`` stand for the words of several texts; text ``k`` has those from ``first[k]`` to
    ``first[k + 1]``. Starts count from the text's first word.
    """
    counts = np.diff(first)
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] >= max(2, least)]
    sizes = counts[order]
    if not len(order):
        return np.zeros((0, 4), dtype=np.int64)
    # Texts by length, each behind a word of its own: those long enough for a period are the last ones.
    ends = np.concatenate([[0], np.cumsum(sizes + 1)])
    words = np.empty(ends[-1] + 1, dtype=np.uint64)
    words[ends] = np.arange(len(ends), dtype=np.uint64)
    inner = np.ones(len(words), dtype=bool)
    inner[ends] = False
    words[inner] = hashes[np.repeat(first[order] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]

    found = [np.zeros((0, 3), dtype=np.int64)]
    places, periods = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    longest, waiting = int(sizes[-1]) // 2, 0
    begins = ends[np.searchsorted(sizes, 2 * np.arange(longest + 1))]
    for period in range(1, longest + 1):
        low = int(begins[period])
        same = np.flatnonzero(words[low : len(words) - period : period] == words[low + period :: period])
        places.append(low + same * period)
        periods.append(np.full(len(same), period))
        waiting += len(same)
        if waiting >= _GRID or period == longest:
            found.append(_smallest_periods(_reaching(words, ends, np.concatenate(places), np.concatenate(periods), least)))
            places, periods, waiting = [], [], 0
    runs = _smallest_periods(np.concatenate(found))
    text = np.searchsorted(ends, runs[:, 0], side="right") - 1
    runs = np.column_stack([order[text], runs[:, 0] - ends[text] - 1, runs[:, 1:]])
    return runs[np.argsort(runs[:, 0], kind="stable")]


def _runs_and_rest(text: Column, least: int) -> Column:
    """``struct<n_words, runs, rest>``; rest is the text without what its runs repeat, or null if it has none."""

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, rest: string>")
    def scan(texts: pa.Array) -> pa.Array:
        raw = text_bytes(texts)
        found, rest, counts = [np.zeros((0, 4), dtype=np.int64)], [None] * len(raw), [np.zeros(0, dtype=np.int64)]
        for part in in_blocks(raw):
            words = find_words(raw[part])
            runs = find_runs(words.hashes(), words.first, least)
            depth = np.zeros(len(words.start) + 1, dtype=np.int64)
            begin = words.first[runs[:, 0]] + runs[:, 1]
            np.add.at(depth, begin + runs[:, 3], 1)
            np.add.at(depth, begin + runs[:, 2], -1)
            repeated = np.cumsum(depth)[:-1] > 0
            offset = np.cumsum([0, *(len(t) + 1 for t in raw[part])])
            for k in np.unique(runs[:, 0]).tolist():
                own = slice(words.first[k], words.first[k + 1])
                shortened = kept_text(raw[part][k], words.start[own] - offset[k], repeated[own])
                rest[part.start + k] = shortened.decode("utf-8", "replace")
            found.append(runs + [part.start, 0, 0, 0])
            counts.append(words.counts)
        runs = np.concatenate(found)
        spans = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], np.arange(len(raw) + 1)), pa.int32()), spans)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts), pa.int64()), lists, pa.array(rest, pa.string())], ["n_words", "runs", "rest"]
        )

    return scan.asNondeterministic()(text)  # so that no plan scans a text twice


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``docs`` with the runs of each ``text``, and the text without what they repeat.

    A run is a stretch of at least ``least`` words in which all words ``period`` apart are equal,
    that is at least twice as long as its smallest period, and that cannot be extended. Adds
    ``n_words`` and ``runs``, an array of (start, length, period) by start and period, counted in
    words from 0, and shortens ``text``: a word goes if any run has it behind its first
    ``period`` words. White space between kept words stays. Input columns of these names are replaced.

    Words are runs without ASCII white space and compare by 64-bit hashes of their bytes. A null
    text has no runs and stays null. Rows are independent of each other, whatever their doc_id.
    """
    kept = docs.drop("n_words", "runs")
    text = F.col("text").cast("string")
    row = F.struct(*(F.col(f"`{c}`") for c in kept.columns if c != "text"))
    found = kept.select(row.alias("row"), text.alias("text"), _runs_and_rest(text, least).alias("found"))
    columns = (
        F.coalesce("found.rest", "text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in kept.columns
    )
    return found.select(*columns, "found.n_words", "found.runs")
