"""Text rendering of numbers for messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(c: Column | str, places: int) -> Column:
    """A number as text with exactly ``places`` decimals, rounded half away from
    zero from its decimal value, without thousands separators. NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("decimal(38,6)"), places).cast(f"decimal(38,{places})").cast("string")
