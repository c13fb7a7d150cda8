"""Byte-level BPE encoding and decoding.

Each distinct word's bytes are merged by rank: of all neighbouring pieces whose
concatenation is in the rank map, the lowest-ranked pair is joined first, the
leftmost of equal ones, until none is left. Decoding concatenates the pieces.

The merges run in Arrow functions, not in Spark's higher-order functions: those
took over 100 microseconds for each distinct word, and joining encoded words
back to their documents would shuffle every word of the corpus. Some texts at a time
are split into words together, and their new words are merged side by side, one pair
of each word at a time.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.llm.word_tokens import Splitter, read_ranks

MOST_WORDS = 400_000  # a worker keeps up to twice as many encoded words
TEXTS_AT_ONCE = 500


class Merges:
    """Merges the bytes of many strings side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.none = ranks, max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = np.array(sorted((a * (self.none + 1) + b, rank) for a, b, rank in halves if a is not None and b is not None) + [(2 * self.none**2, self.none)])
        self.pairs, self.joined = pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)
        self.of_bytes = self._rank(np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every two neighbours as one piece, which is then its id too."""
        pair = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], np.int32(self.none))

    def __call__(self, strings: list[bytes]) -> list[bytes]:
        """The packed ids of each string."""
        whole = [*map(self.ranks.get, strings)]
        parted = [s for s, rank in zip(strings, whole) if rank is None]
        sizes = np.array([*map(len, parted), 0])
        # A wall, which joins nothing, stands before each string and after the last.
        owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 1)
        walls = np.cumsum(sizes + 1) - sizes - 1
        data = np.frombuffer(b"\0".join([b"", *parted, b""]), np.uint8)
        ids, pairs = self.of_byte[data], np.append(self.of_bytes[data[:-1] * np.uint16(256) + data[1:]], np.int32(self.none))
        ids[walls] = pairs[walls] = pairs[walls[1:] - 1] = self.none
        ended = []
        while len(ids) > 1:
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(pairs, begins), np.diff(begins, append=len(ids)))
            stay = lowest < self.none
            at = np.flatnonzero(stay & (pairs == lowest))
            at = at[np.diff(owner[at], prepend=-1) > 0]  # the leftmost of each string
            stay[-1] = True
            ended.append((owner[~stay], ids[~stay]))
            ids[at] = pairs[at]
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            ids, owner, pairs = ids[stay], owner[stay], pairs[stay]
            pairs[at], pairs[at - 1] = self._rank(ids[at], ids[at + 1]), self._rank(ids[at - 1], ids[at])
        owner, ids = map(np.concatenate, zip((owner, ids), *ended))
        owner, ids = owner[ids < self.none], ids[ids < self.none]
        packed = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(sizes))) * 4).tolist()
        merged = map(packed.__getitem__, map(slice, [0, *ends], ends))
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]


class Encoder:
    """Encodes texts and keeps the ids of their words, the matches of the split pattern."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merge, self.split = Merges(ranks), Splitter()
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of distinct words."""
        if len(self.known) > MOST_WORDS:
            self.known, self.older = {}, self.known
        found = [*map(self.known.get, words)]
        for source in (lambda new: map(self.older.get, new), self.merge):
            places = [i for i, ids in enumerate(found) if ids is None]
            new = [words[i] for i in places]
            for i, word, ids in zip(places, new, source(new)):
                if ids is not None:
                    found[i] = self.known[word] = ids
        return found

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; none for NULL."""
        texts = [t or "" for t in texts]
        joined, firsts = "".join(texts), np.cumsum([0, *map(len, texts)])
        begins, data = self.split.begins(joined, firsts), joined.encode()
        places = np.frombuffer(data, np.uint8) & 0xC0 != 0x80  # the bytes where characters begin
        places[places] = begins
        places = np.append(np.flatnonzero(places), len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.to_pylist()), pa.binary())
        _, ends, packed = ids.take(words.indices).buffers()
        ends = np.frombuffer(ends, np.int32)[np.searchsorted(np.flatnonzero(begins), firsts)].tolist()
        packed = memoryview(packed)
        return [bytes(packed[i:j]) for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    """One for each worker process and vocabulary."""
    return Encoder(read_ranks(path))


@lru_cache(maxsize=2)
def _pieces(path: str) -> pa.Array:
    """The bytes of every token, at the place of its id."""
    ranks = read_ranks(path)
    return pa.array(sorted(ranks, key=ranks.__getitem__), pa.binary())


def encode(text: Column | str, ranks_path: str) -> Column:
    """The token ids of whole texts as ``array<int>``; no ids for NULL or empty texts.

    Strings that look like special tokens are ordinary text.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder, slices = _encoder(ranks_path), range(0, len(texts), TEXTS_AT_ONCE)
        packed = [*chain.from_iterable(encoder(texts.slice(low, TEXTS_AT_ONCE).to_pylist()) for low in slices)]
        ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(packed), np.int32))

    return ids(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that token ids stand for; NULL for NULL."""
    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        pieces = pa.ListArray.from_arrays(lists.offsets, _pieces(ranks_path).take(lists.values))
        return pc.if_else(lists.is_valid(), pc.binary_join(pieces, b""), None)

    return joined(ids)
