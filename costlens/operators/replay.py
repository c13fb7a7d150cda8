"""What each morning's alert run would have reported, knowing only what was exported by then.

Billing rows arrive over days, so a daily cost has versions, each valid from one run to
the next. Rows are added up once by the first run that knows them. Each series is then
walked through its runs: a run changes some daily costs, and only those and the seven rows
after each are scored again. The result is a list of flags with the runs in which they
stood, so no run reads the bill again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.billing import credit_total
from costlens.functions.dates import utc_date
from costlens.functions.money import MONEY_SUM, money
from costlens.operators.anomalies import ALERT_COLUMNS, SERIES, alert_order

_FLAGS = (
    "usage_date date, project_id string, project_name string, service_description string, net_cost double, "
    "avg_cost_past_7_days double, cost_difference double, percentage_increase double, "
    "first_run int, last_run int, still_flagged boolean"
)


def daily_runs(first: _dt.date, last: _dt.date, at: _dt.time, zone: str) -> list[_dt.datetime]:
    """One run on each date, at the same local time."""
    days = range((last - first).days + 1)
    return [_dt.datetime.combine(first + _dt.timedelta(d), at, ZoneInfo(zone)) for d in days]


def _first_run(exported: Column, runs: list[_dt.datetime]) -> Column:
    """The number of the first of some daily runs at or after an instant; ``len(runs)``
    for a later or NULL one. A run lies at most a day from the UTC date of its number,
    so three comparisons find it."""
    micros = [int((r - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1)) for r in runs]
    bounds = F.lit([-(2**62), *micros, 2**62, 2**62])
    day = F.date_diff(utc_date(exported), F.lit(runs[0].date()))
    day = F.least(F.greatest(day, F.lit(0)), F.lit(len(runs)))
    later = [(F.unix_micros(exported) > F.get(bounds, day + i)).cast("int") for i in range(3)]
    return F.coalesce(day - 1 + later[0] + later[1] + later[2], F.lit(len(runs))).cast("int")


def _flag_versions(runs: int, rows: int, min_ratio: float, min_amount: float) -> Callable[[pa.Table], pa.Table]:
    """Scores one series run by run. All helpers are local, so workers need no installed copy."""
    import bisect
    from decimal import Decimal
    from fractions import Fraction

    ratio, amount = Fraction(Decimal(str(min_ratio))), Fraction(Decimal(str(min_amount))) * 10_000

    def divided(a: int, b: int) -> int:
        """a / b rounded half away from zero, for b > 0."""
        half = (2 * abs(a) + b) // (2 * b)
        return half if a >= 0 else -half

    def score(net: int | None, before: list[int | None]) -> tuple[int, ...] | None:
        """Net cost, baseline, difference (in 0.0001) and percentage (in 0.01) of a flagged row."""
        known = [x for x in before if x is not None]
        if net is None or not known:
            return None
        baseline = divided(sum(known), len(known))
        difference = divided(net * len(known) - sum(known), len(known))
        if not baseline or Fraction(difference, baseline) < ratio or difference < amount:
            return None
        return net, baseline, difference, divided(difference * 10_000 * (1 if baseline > 0 else -1), abs(baseline))

    def replay(table: pa.Table) -> pa.Table:
        null_first = lambda *values: tuple((v is not None, v) for v in values)
        changes: dict[int, list] = {}
        for r in table.to_pylist():
            place = null_first(r["usage_date"], r["project_name"], r["currency"])
            changes.setdefault(r["run"], []).append((place, r["costs"], int(r["gross"].scaleb(6)), int(r["credits"].scaleb(6))))
        places: list = []  # daily rows known so far, in order
        sums: dict = {}
        nets: dict = {}
        standing: dict = {}  # flagged rows: since which run, and with what scores
        found = []
        for run in sorted(changes):
            touched = set()
            for place, costs, gross, credits in changes[run]:
                if place not in sums:
                    bisect.insort(places, place)
                old = sums.get(place, (0, 0))
                sums[place] = old[0] + costs, old[1] + gross + credits
                nets[place] = divided(sums[place][1], 100) if sums[place][0] else None
                touched.add(place)
            again = set()
            for place in touched:
                at = bisect.bisect_left(places, place)
                again.update(range(at, min(at + rows + 1, len(places))))
            for at in again:
                place = places[at]
                new = score(nets[place], [nets[p] for p in places[max(0, at - rows) : at]])
                since, old = standing.get(place, (None, None))
                if new != old:
                    if old:
                        found.append((place, old, since, run - 1))
                    standing[place] = (run, new)
        found += [(place, scores, since, runs) for place, (since, scores) in standing.items() if scores]
        last = {place[:2] for place, _, _, until in found if until == runs}
        series = table.slice(0, 1).to_pylist()[0]
        out = [
            {
                "usage_date": place[0][1], "project_id": series["project_id"], "project_name": place[1][1],
                "service_description": series["service_description"], "net_cost": scores[0] / 10_000,
                "avg_cost_past_7_days": scores[1] / 10_000, "cost_difference": scores[2] / 10_000,
                "percentage_increase": scores[3] / 100, "first_run": since, "last_run": until, "still_flagged": place[:2] in last,
            }
            for place, scores, since, until in found
        ]
        text, number, whole = pa.string(), pa.float64(), pa.int32()
        return pa.Table.from_pylist(out, pa.schema([
            ("usage_date", pa.date32()), ("project_id", text), ("project_name", text), ("service_description", text), ("net_cost", number),
            ("avg_cost_past_7_days", number), ("cost_difference", number), ("percentage_increase", number),
            ("first_run", whole), ("last_run", whole), ("still_flagged", pa.bool_()),
        ]))

    return replay


def alert_run_replay(
    billing: DataFrame, runs: list[_dt.datetime], limit: int = 5, rows: int = 7, min_ratio: float = 1.0, min_amount: float = 20.0
) -> DataFrame:
    """The ``limit`` latest anomalies that each run would have reported.

    ``runs`` are daily, in order, as :func:`daily_runs` gives them. A run knows the billing
    rows with an ``export_time`` up to its instant. Returns ``run_date``, ``rank`` from 1,
    the alert's columns as the run saw them, and ``still_flagged``: whether the same
    day, project, name and service is flagged once all rows are known.
    """
    known = billing.groupBy(
        F.col("project.id").alias("project_id"), F.col("service.description").alias("service_description"),
        utc_date("usage_start_time").alias("usage_date"), F.col("project.name").alias("project_name"), "currency",
        _first_run(F.col("export_time"), runs).alias("run"),
    ).agg(
        F.count("cost").alias("costs"), F.coalesce(F.sum(money("cost")), F.lit(0)).cast(MONEY_SUM).alias("gross"),
        F.sum(credit_total("credits")).cast(MONEY_SUM).alias("credits"),
    )
    # A series has at most one row for each day, name, currency and run.
    flags = known.groupBy(*SERIES).applyInArrow(_flag_versions(len(runs), rows, min_ratio, min_amount), _FLAGS)
    standing = F.explode(F.sequence("first_run", F.least(F.col("last_run"), F.lit(len(runs) - 1))))
    seen = flags.where(F.col("first_run") < len(runs)).withColumn("run", standing)
    rank = F.row_number().over(Window.partitionBy("run").orderBy(*alert_order()))
    reported = seen.withColumn("rank", rank).where(F.col("rank") <= limit)
    return reported.select(F.date_add(F.lit(runs[0].date()), F.col("run")).alias("run_date"), "rank", *ALERT_COLUMNS, "still_flagged")
