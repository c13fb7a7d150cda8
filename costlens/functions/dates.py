"""Date expressions that never depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


_DAY = 86_400_000_000  # microseconds


def _days(ts: Column) -> Column:
    # Whole days since 1970-01-01 UTC, counted from the instant itself: a session
    # zone's wall clock repeats an hour when its clocks go back.
    micros = F.unix_micros(ts)
    return F.call_function("div", micros - F.pmod(micros, F.lit(_DAY)), F.lit(_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (NULL stays NULL).

    A plain ``to_date`` follows the session zone, which moves a charge at
    00:30 UTC to the previous day in a zone west of Greenwich.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(_days(ts))


def utc_month(month: str, later: int = 0) -> Column:
    """The instant at which the month ``later`` months after ``month`` (``yyyy-MM``)
    begins in UTC, as a literal that filters can carry into a scan."""
    year, number = divmod(int(month[:4]) * 12 + int(month[5:7]) - 1 + later, 12)
    return F.lit(_dt.datetime(year, number + 1, 1, tzinfo=_dt.timezone.utc))


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_sub(d, F.weekday(d))


def utc_iso_text(ts: Column | str) -> Column:
    """An instant as ISO-8601 text in UTC with six fractional digits."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    rest = F.pmod(F.unix_micros(ts), F.lit(_DAY))
    part = lambda unit, most: F.pmod(F.call_function("div", rest, F.lit(unit)), F.lit(most))
    text = F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00", utc_date(ts).cast("string"),
        part(3_600_000_000, 24), part(60_000_000, 60), part(1_000_000, 60), part(1, 1_000_000),
    )
    return F.when(ts.isNotNull(), text)
