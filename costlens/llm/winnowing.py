"""Document fingerprints by winnowing.

Every run of ``k`` words is hashed, and each window of ``window`` successive
hashes contributes its smallest one, the rightmost of equal ones. Two texts that
share a passage of ``k + window - 1`` words therefore share a hash, wherever the
passage stands, and positions say where. By default six words are enough, so that
short texts share hashes too.

A hash and its position travel in one long: 33 bits of the hash above 30 bits
that count down with the position, so the smaller long is the smaller hash and,
between equal hashes, the one further right. Sliding minima then are a few
passes that each double the width covered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.columns import let, words

POSITION_BITS = 30
LAST = (1 << POSITION_BITS) - 1


def winnow(text: Column | str, k: int = 3, window: int = 4) -> Column:
    """The selected hashes of a text as ``array<struct<hash: long, position: int>>``
    in text order, with the word position at which each run begins.

    A text of fewer than ``k`` words is one run. NULL and texts without words
    have no hashes. Equal texts have equal fingerprints.
    """
    def hashes(h: Column) -> Column:
        runs = F.greatest(F.size(h) - k + 1, F.lit(1))
        parts = lambda i: [F.get(h, i + j) for j in range(k)]
        return F.transform(
            F.sequence(F.lit(0), runs - 1),
            lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(*parts(i)), 31), POSITION_BITS) + (LAST - i),
        )

    def unpack(packed: Column) -> Column:
        return F.struct(F.shiftright(packed, POSITION_BITS).alias("hash"), (LAST - packed.bitwiseAND(F.lit(LAST))).cast("int").alias("position"))

    chosen = let(F.transform(words(text), lambda w: F.xxhash64(w)), lambda h: F.when(
        F.size(h) > 0, F.array_distinct(_sliding_min(hashes(h), window))
    ).otherwise(F.array().cast("array<long>")))
    return F.transform(chosen, unpack)


def _sliding_min(values: Column, window: int) -> Column:
    """The minimum of each ``window`` successive values; of all, if there are fewer."""
    def whole(v: Column) -> Column:
        return let(F.least(F.size(v), F.lit(window)), lambda w: _widen(v, w, window))
    return let(values, whole)


def _widen(v: Column, wanted: Column, window: int) -> Column:
    covered = 1
    while covered < window:
        v = let(v, _doubled(F.least(F.lit(covered), wanted - covered)))
        covered *= 2
    return v


def _doubled(step: Column) -> Callable[[Column], Column]:
    """The smaller of each value and the one ``step`` further on."""
    return lambda v: F.when(step <= 0, v).otherwise(
        F.zip_with(F.slice(v, F.lit(1), F.size(v) - step), F.slice(v, step + 1, F.size(v)), lambda x, y: F.least(x, y))
    )


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: ``hash@position`` items with spaces between."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(F.hex(x["hash"]), F.lit("@"), x["position"].cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """The share of two fingerprints' distinct hashes that both have, from 0 to 1;
    two empty fingerprints are alike."""
    left, right = (F.array_distinct(F.transform(x, lambda y: y["hash"])) for x in (a, b))
    every = F.size(F.array_union(left, right))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / every)


def compare_fingerprints(df: DataFrame, text: str, *others: str, k: int = 3, window: int = 4) -> DataFrame:
    """Add ``fingerprint`` of ``text``, and for each other text column ``NAME`` the
    columns ``NAME_fingerprint`` and ``NAME_likeness`` to the first."""
    names = {text: "fingerprint"} | {x: f"{x}_fingerprint" for x in others}
    df = df.withColumns({name: winnow(x, k, window) for x, name in names.items()})
    df = df.withColumns({f"{x}_likeness": likeness(F.col("fingerprint"), F.col(names[x])) for x in others})
    return df.withColumns({name: fingerprint_text(F.col(name)) for name in names.values()})
