"""Runs of words that repeat with a period, such as a sentence said ten times over.

The suffix array of a text puts equal word sequences side by side. Wherever a group of
suffixes shares exactly ``d`` words, two members ``d`` words apart begin a square: the
same ``d`` words twice, with another word after them. Only the smaller part of each
group is looked at, by asking whether the suffix ``d`` words before or after it is in
the other part. Each square is then rotated to the left as far as it stays one, which
gives the whole run.

Texts of an Arrow batch are worked on together, some 500,000 words at a time, so numpy
handles short texts as fast as long ones. A longer text is handled alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_AT_ONCE = 500_000
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order, and how many words each one shares with the
    one before it. Suffixes must differ before the end, as they do if the last word
    occurs once.

    The order by 1, 2, 4, ... words is refined until no two suffixes are equal; only
    suffixes that still equal another one are sorted again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.maximum.accumulate(np.where(np.append(True, np.diff(words[order]) != 0), np.arange(n), 0))
    rank = np.empty(n, np.int32)
    rank[order] = heads
    ranks = [rank]
    while True:
        tied = heads[1:] == heads[:-1]
        at = np.flatnonzero(np.append(tied, False) | np.append(False, tied))
        if not len(at):
            break
        key = heads[at] * n + rank[order[at] + (1 << len(ranks) - 1)]
        by = np.argsort(key, kind="stable")
        order[at], key = order[at][by], key[by]
        heads[at] = np.maximum.accumulate(np.where(np.append(True, np.diff(key) != 0), at, 0))
        rank = rank.copy()
        rank[order[at]] = heads[at]
        ranks.append(rank)
    shared = np.zeros(n, np.int64)
    at = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b = order[at - 1], order[at]
    for level in reversed(range(len(ranks))):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        a, b = a + step, b + step
    shared[at] = b - order[at]
    return order, shared


def _groups(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place where neighbours in the suffix order share words: that place,
    and where the suffixes begin and end that share as many words with it."""
    near = np.flatnonzero((shared > 0) | (np.append(0, shared[:-1]) > 0) | (np.append(shared[1:], 0) > 0))
    places, depths = [*near.tolist(), len(shared)], [*shared[near].tolist(), 0]
    start, end, waiting = dict.fromkeys(places, 0), {}, [(0, -1)]
    for place, depth in zip(places, depths):
        while waiting[-1][1] >= depth:
            end[waiting.pop()[0]] = place
        start[place] = waiting[-1][0]
        waiting.append((place, depth))
    at = near[shared[near] > 0]
    return at, np.array([start[p] for p in at.tolist()], np.int64), np.array([end[p] for p in at.tolist()], np.int64)


def squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that can't be rotated to the right."""
    order, shared = suffix_order(words)
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    at, first, last = _groups(shared)
    left = at - first <= last - at
    low, size = np.where(left, first, at), np.where(left, at - first, last - at)
    other_low, other_high = np.where(left, at, first), np.where(left, last, at)
    group = np.repeat(np.arange(len(at)), size)
    suffix = order[np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size) + low[group]]
    depth, found = shared[at][group], []
    for begin, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        there = place[np.maximum(partner, 0)]
        hit = (partner >= 0) & (there >= other_low[group]) & (there < other_high[group])
        found.append((begin[hit], depth[hit]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _rotate_left(words: np.ndarray, start: int, period: int) -> int:
    """How far to the left a square can begin and still be one."""
    size = 8
    while start:
        low = max(0, start - size)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, size = low, size * 2
    return 0


def runs(words: np.ndarray, exponent: int, least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of at least ``exponent`` periods (2 or more)
    and ``least`` words, in order."""
    start, period = squares(words)
    # Such a run lets its last square move this far to the left.
    spare = np.maximum(least, exponent * period) - 2 * period
    from_ = np.maximum(start - spare, 0)
    able = (start >= spare) & (words[from_] == words[from_ + period])
    found, end, here = [], -1, []
    for stop, q, s in sorted(zip((start + 2 * period)[able].tolist(), period[able].tolist(), start[able].tolist())):
        if stop != end:
            end, here = stop, []
        if any(q % p == 0 and first <= s for first, p in here):
            continue  # a multiple of a run's period
        here.append((_rotate_left(words, s, q), q))
        if stop - here[-1][0] >= max(least, exponent * q):
            found.append((here[-1][0], stop - here[-1][0], q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _parts(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about WORDS_AT_ONCE words; ``ends`` has the words before each text."""
    low = 0
    while low < len(ends) - 1:
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + WORDS_AT_ONCE, side="right")) - 1)
        yield low, high
        low = high


def find_runs(text: Column | str, exponent: int = 4, least: int = 6) -> Column:
    """The runs of a text, and the text without their repetitions.

    A run is a stretch of consecutive words in which words ``period`` apart are equal,
    for the smallest such period, and which no neighbouring word extends. It must have at
    least ``exponent`` times its period and ``least`` words. The result is a struct:

    * ``runs``: ``start`` (number of the run's first word, from 0), ``length`` and
      ``period`` in words, in order of start, then period;
    * ``collapsed``: the words joined by single spaces, where each run keeps only its
      first period.

    NULL, empty and blank texts have no runs and an empty ``collapsed``.
    """
    if exponent < 2:
        raise ValueError("a run has at least two periods")

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        words, cuts = split.values, split.offsets.to_numpy().astype(np.int64)
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        words, cuts = words.filter(pa.array(real)), np.append(0, np.cumsum(real))[cuts]
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        kept, rows, counts = np.ones(len(codes), bool), [], np.zeros(len(texts), np.int64)
        distinct = len(codes) + 2
        for low, high in _parts(cuts):
            # Each text has words of its own and one end, so no two texts share anything.
            own = np.arange(high - low)
            sizes = np.diff(cuts[low : high + 1])
            ends = np.cumsum(sizes + 1) - 1
            numbered = np.zeros(ends[-1] + 1, np.int64)
            numbered[np.delete(np.arange(len(numbered)), ends)] = codes[cuts[low] : cuts[high]]
            numbered += np.repeat(own, sizes + 1) * distinct
            for start, length, period in runs(numbered, exponent, least):
                text = int(np.searchsorted(ends, start))
                first = start - text + cuts[low]
                kept[first + period : first + length] = False
                rows.append((start - (ends[text] - sizes[text]), length, period))
                counts[low + text] += 1
        left = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(kept))[cuts], words.filter(pa.array(kept)))
        columns = [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))]
        listed = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), pa.StructArray.from_arrays(columns, ["start", "length", "period"])
        )
        return pa.StructArray.from_arrays([listed, pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())], ["runs", "collapsed"])

    return found(text)
