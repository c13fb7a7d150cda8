"""Finding credentials in texts: by their form, and by how random they look.

Three rules find named secrets, access keys and long hexadecimal strings. Beyond them,
every long string without spaces is a candidate. A window slides over it, and the counts
of the characters in the window are kept up to date as one comes in and one goes out, so
the Shannon entropy of each window follows from the last one. What counts as random
depends on the class of characters that the string is made of. Strings on the allow-list,
such as UUIDs, are not reported for their entropy.

All of it is Spark SQL expressions on one row; nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.llm.columns import let


@dataclass(frozen=True)
class Form:
    """A kind of secret with a form of its own: matches of ``pattern`` count if their
    ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


@dataclass(frozen=True)
class CharacterClass:
    """Strings that match ``pattern`` look random from ``bits`` of entropy a character."""

    pattern: str
    bits: float


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Form("access", r"AKIA[A-Z0-9]+", 0, 16),
    Form("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
ENTROPY = "entropy"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20  # characters
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: The first class that fits a string decides. 20 random characters have about 3.4 bits
#: with 16 different ones to choose from and 4.1 with 62; words of one case stay below 3.8.
CLASSES = (
    CharacterClass(r"^[0-9_=+/-]+$", math.inf),  # numbers and rules of dashes
    CharacterClass(r"^([0-9a-f-]+|[0-9A-F-]+)$", 3.0),
    CharacterClass(r"^([a-z_=+/-]+|[A-Z_=+/-]+|[A-Z]?[a-z]+)$", 4.1),
    CharacterClass(r"", 3.7),
)
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    r"^sha(256|384|512)-",  # checksums of web resources
    r"(?i)example|placeholder|abcdefghij|0123456789",
)


def running_totals(numbers: Column, block: int = 256) -> Column:
    """The sum of all elements up to and including each one.

    A fold copies its array at every step, so it runs over blocks of elements and then
    over the totals of the blocks.
    """
    fold = lambda xs: F.aggregate(xs, F.array(F.lit(0).cast("long")), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
    blocks = F.transform(
        F.sequence(F.lit(0), F.call_function("div", F.size(numbers) - 1, F.lit(block)).cast("int")),
        lambda b: fold(F.slice(numbers, b * block + 1, F.lit(block))),
    )
    return let(blocks, lambda bs: F.flatten(F.zip_with(
        bs, F.slice(fold(F.transform(bs, lambda b: F.element_at(b, -1))), F.lit(1), F.size(bs)),
        lambda b, before: F.transform(F.slice(b, F.lit(2), F.lit(block)), lambda x: x + before),
    )))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right as ``start``, ``end`` (in characters)
    and ``value``. The pattern matches no empty text."""
    def placed(found: Column) -> Column:
        # Each match ends after all gaps and matches up to it.
        gaps = F.split(text, pattern, -1)
        sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, m: (F.length(gap) + F.length(m)).cast("long"))
        return F.zip_with(running_totals(sizes), found, lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")))

    none = F.lit([]).cast("array<struct<start: bigint, end: bigint, value: string>>")
    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), found).otherwise(none)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` successive
    characters of a string over ALPHABET that is at least as long."""
    # A window has log2(window) bits less its characters' sum of count * log2(count) / window.
    weight = F.lit([c * math.log2(c) if c else 0.0 for c in range(window + 1)])
    change = lambda count, by: F.get(weight, count + by) - F.get(weight, count)

    def slide(letters: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            comes, goes = F.get(letters, i), F.coalesce(F.get(letters, i - window), F.lit(-1))
            counts, total = state["counts"], state["total"]
            total = total + F.when(goes >= 0, change(F.get(counts, goes), -1)).otherwise(0.0)
            total = total + change(F.get(counts, comes) - (comes == goes).cast("int"), 1)
            return F.struct(
                F.transform(counts, lambda c, k: c + (k == comes).cast("int") - (k == goes).cast("int")).alias("counts"),
                total.alias("total"),
                F.when(i >= window - 1, F.least(state["lowest"], total)).otherwise(state["lowest"]).alias("lowest"),
            )

        start = F.struct(
            F.lit([0] * len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("lowest")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(letters) - 1), start, step, lambda state: math.log2(window) - state["lowest"] / window)

    return let(F.transform(F.split(value, ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c) - 1), slide)


def find_secrets(
    text: Column | str,
    forms: Sequence[Form] = FORMS,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> Column:
    """All spans that look like credentials, as an array of ``start``, ``end`` and ``kind``.

    ``start`` and ``end`` count characters, ``end`` being the first one after the span.
    Spans are in order of ``start``, then of their kind in ``forms``. Matches of one form
    don't overlap; of those found from left to right, too short ones are left out.
    Spans of kind ``entropy`` come last: strings of WINDOW or more characters in which some
    window is as random as their class asks for, unless ``allowed`` has a pattern for them
    or they contain a match of a form. NULL and empty texts have no spans.
    """
    text = F.col(text) if isinstance(text, str) else text
    span = lambda place: lambda m: F.struct(m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"))
    found = []
    for place, form in enumerate(forms):
        long_enough = lambda m: F.length(F.regexp_extract(m["value"], form.pattern, form.group)) >= form.least
        found.append(F.transform(F.filter(matches(text, form.pattern), long_enough), span(place)))

    def random(m: Column) -> Column:
        needed = F.lit(math.inf)
        for c in reversed(classes):
            needed = F.when(m["value"].rlike(c.pattern), c.bits).otherwise(needed)
        known = F.lit(False)
        for pattern in [*allowed, *(form.pattern for form in forms)]:
            known = known | m["value"].rlike(pattern)
        return F.when(known, False).otherwise(let(needed, lambda bits: F.when(bits == math.inf, False).otherwise(highest_entropy(m["value"]) >= bits)))

    found.append(F.transform(F.filter(matches(text, CANDIDATE), random), span(len(forms))))
    kinds = F.lit([*(form.kind for form in forms), ENTROPY])
    return F.transform(
        F.array_sort(F.concat(*found)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["place"]).alias("kind"))
    )
