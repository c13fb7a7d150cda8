"""Naming an intermediate value inside one expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    The optimizer copies a column's whole expression to each place that refers to it, also
    when it pushes a filter down. A value bound here stays one expression.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
