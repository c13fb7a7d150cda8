"""Exact money arithmetic.

Billing amounts arrive as doubles with up to six decimals. Summing doubles makes
a result depend on the summation order, and a rounding tie at the fourth place
may then fall either way. Every amount is therefore cast to a six-place decimal
first, summed and averaged as decimals, rounded half away from zero, and cast
back to double only when a measure leaves an operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An input amount: up to 22 integer digits and six decimals.
MONEY = "decimal(28,6)"
# A sum of input amounts.
MONEY_SUM = "decimal(38,6)"
# A measure rounded to four places, as the cost views publish it.
AMOUNT4 = "decimal(38,4)"


def money(c: Column | str) -> Column:
    """An amount as an exact six-place decimal (a double is rounded to 6 places)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def to_double(c: Column) -> Column:
    """Publish a decimal measure as double."""
    return c.cast("double")


def _unscaled(c: Column, scale: int) -> Column:
    # A decimal of up to ``scale`` places as an integer count of 10**-scale units.
    return (c.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")


def round_div(num: Column, den: Column, places: int, scale: int = 6) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero,
    exactly; NULL when either is NULL or ``den`` is 0.

    Spark divides two wide decimals at only six decimal places, and rounding
    that result again could move a value that lies just below a tie. Here the
    quotient is taken on integers, ``(2|n|·10^p + |d|) / 2|d|`` rounded down,
    with ``n`` and ``d`` the inputs as counts of ``10**-scale`` units. Operands
    small enough for 64-bit arithmetic take a fast long-integer path; larger
    ones a 38-digit decimal path. Inputs may carry up to ``scale`` decimals.
    """
    digits = 18 - scale - places - 1
    bound = F.lit(10**digits if digits >= 0 else 0).cast("decimal(38,0)")
    small = (F.abs(num) < bound) & (F.abs(den) < bound)
    result = F.when(small, _round_div_long(num, den, places, scale)).otherwise(
        _round_div_decimal(num, den, places, scale)
    )
    return F.when(den != 0, result.cast(f"decimal(38,{places})"))


def _scaled_unit(places: int) -> Column:
    return F.lit(f"1e-{places}").cast(f"decimal({max(places, 1)},{places})") if places > 0 else F.lit(1)


def _round_div_long(num: Column, den: Column, places: int, scale: int) -> Column:
    # Both operands below 10^(18 - scale - places - 1): every step fits a long.
    n = (num.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("bigint")
    d = (den.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("bigint")
    x = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    q = F.call_function("div", x, F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return signed.cast(f"decimal({37 - places},0)") * _scaled_unit(places)


def _round_div_decimal(num: Column, den: Column, places: int, scale: int) -> Column:
    n = _unscaled(num, scale)
    d = _unscaled(den, scale)
    two = F.lit(2).cast("decimal(38,0)")
    x = F.abs(n) * two * F.lit(10**places).cast("decimal(38,0)") + F.abs(d)
    y = F.abs(d) * two
    c0 = F.floor(x / y).cast("decimal(38,0)")
    # x / y is rounded at six places, which can lift it to the next integer.
    c = (c0 - F.when(c0 * y > x, F.lit(1)).otherwise(F.lit(0))).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -c).otherwise(c)
    return signed.cast(f"decimal({37 - places},0)") * _scaled_unit(places)
