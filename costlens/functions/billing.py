"""Expressions over a line item's nested credits and labels.

Both are arrays inside one row. They are folded with higher-order functions, so
a row's cost is never repeated per element (as an ``explode`` would) and no
shuffle or join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.functions.money import MONEY, MONEY_SUM


def credit_total(credits: Column | str = "credits") -> Column:
    """Sum of a row's non-NULL credit amounts as a decimal; 0 for a NULL,
    empty or all-NULL array.

    Folding ``credits.amount`` (not ``credits``) lets the scan read only the
    amount field of the nested records.
    """
    credits = F.col(credits) if isinstance(credits, str) else credits
    zero = F.lit(0).cast(MONEY_SUM)
    folded = F.aggregate(
        credits.getField("amount"),
        zero,
        lambda acc, x: (acc + F.coalesce(x.cast(MONEY), F.lit(0).cast(MONEY))).cast(MONEY_SUM),
    )
    return F.coalesce(folded, zero)


def matching_label_values(labels: Column | str, keys: Sequence[str]) -> Column:
    """The labels (key/value records) whose key is exactly one of ``keys``, in array order."""
    labels = F.col(labels) if isinstance(labels, str) else labels
    keys = list(keys)
    return F.filter(labels, lambda l: l.getField("key").isin(keys))


def first_label_value(labels: Column | str, keys: Sequence[str], default: str | None) -> Column:
    """Value of the first label, in array order, whose key is one of ``keys``.

    Keys match case-sensitively. When no label matches, or the matching label's
    value is NULL, the result is ``default``. An empty string is a value and is
    kept. Repeated keys are allowed: the first one wins.
    """
    first = F.get(matching_label_values(labels, keys), 0).getField("value")
    if default is None:
        return first
    return F.coalesce(first, F.lit(default))
