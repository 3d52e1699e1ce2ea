"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Merging pairs in rank order needs a priority queue per word. There is an equivalent view:
the encoding of every prefix of a piece ends in exactly one token, and a token can follow
another exactly if the two, put together, encode to themselves. An automaton over the
vocabulary reports all tokens that end at each byte; the one that may follow the stored last
token of the prefix before it is the last token here. Following these last tokens back
from the end gives the ids. The work grows with the length of a piece, however odd it is.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies cut text: contractions, letters, numbers, signs, white space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: A blank between other white space, where cutting before the blank would split a run.
_RUN = re.compile(r"\s (?:\s|\Z)")
_MOST_KEPT = 200_000
_LENGTH_BITS, _ENTRY_BITS = 10, 40
_LENGTH = (1 << _LENGTH_BITS) - 1
_START = -1


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; all others follow from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairCodec:
    """A byte-level vocabulary with its merges, as stored in a ``tokenizer.json`` file."""

    def __init__(self, description: str):
        stored = json.loads(description)
        model = stored["model"]
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.ids: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        letters = byte_letters()
        self.letters = dict(enumerate(letters))
        self.pieces = regex.compile(PIECES)
        self.specials = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.tokens = {i: t for t, i in self.ids.items()}
        value = {letter: byte for byte, letter in enumerate(letters)}
        self.bytes = {i: bytes(map(value.__getitem__, t)) for t, i in self.ids.items() if all(c in value for c in t)}
        self.bytes |= {i: t.encode() for t, i in self.added.items()}
        self.whole = {token: self._entry(token) for token in self.ids if self._merged(token) == [token]}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, entry in self.whole.items():
            if len(token) > 1:
                self.automaton.add_word(token, entry)
        self.automaton.make_automaton()
        self.follows: dict[int, bool] = {}
        self.pieces_seen: dict[str, bytes] = {}
        self.words_seen: dict[str, bytes] = {}

    def _entry(self, token: str) -> int:
        """A token's id and length in one number."""
        return self.ids[token] << _LENGTH_BITS | len(token)

    def _merged(self, text: str) -> list[str]:
        """Tokens of a short text by merging its best-ranked pair until none is left."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = list(text)
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), none)
        return parts

    def _may_follow(self, before: int, entry: int) -> bool:
        """Whether two tokens, put together, encode to themselves; any token may start a piece."""
        if len(self.follows) >= 2 * _MOST_KEPT:
            self.follows.clear()
        fits = before == _START
        if not fits:
            pair = [self.tokens[e >> _LENGTH_BITS] for e in (before, entry)]
            fits = self._merged("".join(pair)) == pair
        self.follows[before << _ENTRY_BITS | entry] = fits
        return fits

    def piece_ids(self, piece: str) -> list[int]:
        """Ids of one piece of text that no token crosses.

        ``last`` holds the last token of the prefix up to each letter. That is the letter
        itself unless one of the longer tokens that end there may follow the last token of
        the prefix before it; at most one may. The entry behind the end, which Python also
        finds before the start, stands for the start.
        """
        letters = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        whole, follows = self.whole, self.follows
        if letters in whole:
            return [self.ids[letters]]
        last = [*map(whole.__getitem__, letters), _START]
        found = -1
        for end, entry in self.automaton.iter(letters):
            if end != found:
                before = last[end - (entry & _LENGTH)]
                fits = follows.get(before << _ENTRY_BITS | entry)
                if fits is None:
                    fits = self._may_follow(before, entry)
                if fits:
                    last[end], found = entry, end
        out, at = [], len(letters) - 1
        while at >= 0:
            out.append(last[at] >> _LENGTH_BITS)
            at -= last[at] & _LENGTH
        return out[::-1]

    def _packed(self, text: str) -> bytes:
        """Packed ids of a text, from its pieces; short pieces are kept for the next time."""
        out = []
        for piece in self.pieces.findall(text):
            kept, name = (self.words_seen, piece[1:]) if piece[0] == " " else (self.pieces_seen, piece)
            if (ids := kept.get(name)) is None:
                ids = array("i", self.piece_ids(piece)).tobytes()
                if len(piece) < 64:
                    kept[name] = ids
            out.append(ids)
        if len(self.pieces_seen) > _MOST_KEPT:
            self.pieces_seen.clear()
        return b"".join(out)

    def _words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word with a blank before it."""
        kept = self.words_seen
        found = [*map(kept.get, words)]
        at = -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            word = words[at]
            if (ids := kept.get(word)) is None:
                # A word of letters is one piece; any other has to be cut.
                ids = array("i", self.piece_ids(" " + word)).tobytes() if word.isalpha() else self._packed(" " + word)
                if len(word) < 64:
                    kept[word] = ids
            found[at] = ids
        if len(kept) > _MOST_KEPT:
            kept.clear()
        return found

    def _ordinary(self, text: str) -> list[bytes]:
        """Packed ids of text without special tokens.

        No piece reaches over a blank that starts a word, so words can be looked up whole.
        """
        if _RUN.search(text):
            return [self._packed(text)]
        head, *tail = text.split(" ")
        return [self._packed(head), *self._words(tail)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; strings of added tokens become their own ids."""
        packed, at = [], 0
        for match in self.specials.finditer(text) if self.specials else ():
            packed += self._ordinary(text[at : match.start()])
            packed.append(np.int32(self.added[match[0]]).tobytes())
            at = match.end()
        return np.frombuffer(b"".join(packed + self._ordinary(text[at:])), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; unknown ids stand for nothing."""
        known = self.bytes
        try:
            return b"".join([known[i] for i in ids]).decode("utf-8", "replace")
        except KeyError:
            return b"".join([known.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(description: str) -> BytePairCodec:
    """One codec per Python worker, with the words it has seen."""
    return BytePairCodec(description)


def read_vocabulary(path: str) -> str:
    """The contents of a ``tokenizer.json`` file, read where the job starts and sent to its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _list_array(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encoded(text: Column, vocabulary: str) -> Column:
    """Ids of each whole text as ``array<int>``; a null text gives an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        return _list_array([codec.encode(t or "") for t in texts.to_pylist()])

    return encode.asNondeterministic()(text.cast("string"))  # so that no plan encodes a text twice


def encoded_and_decoded(text: Column, vocabulary: str) -> Column:
    """``struct<ids, text>``: the ids of each whole text and the text decoded from these ids."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def convert(texts: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        ids = [codec.encode(t or "") for t in texts.to_pylist()]
        back = pa.array([codec.decode(i.tolist()) for i in ids], pa.string())
        return pa.StructArray.from_arrays([_list_array(ids), back], ["ids", "text"])

    return convert.asNondeterministic()(text.cast("string"))


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text of each array of ids; null stays null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(vocabulary)
        return pa.array([None if r is None else codec.decode(r) for r in rows.to_pylist()], pa.string())

    return decode(ids)
