"""Anomaly scoring of daily cost series.

A series is one (project_id, service_description), NULL being a value. Each
daily row is compared with the mean net cost of up to seven *preceding rows*
of its series (rows, not calendar days: gaps are not filled), and flagged when
the rise is at least the baseline (ratio 1.0) and at least 20 in money.

Rounding is staged on exact decimals: the mean is rounded to 4 places for
display, the difference uses the unrounded mean, and the percentage divides the
two rounded values. The window is partitioned by series only; one series holds
about one row per day, so its partition stays small however large the billing
table grows. The daily rows are not sorted before the window (a sort under a
window is kept by the optimizer, with its shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.binding import let
from costlens.functions.money import round_div, to_double

SERIES = ("project_id", "service_description")
# Order of rows within a series: a rename or a second currency gives two rows
# on one date, ordered by name, then currency.
SERIES_ORDER = ("usage_date", "project_name", "currency")
ALERT_COLUMNS = [
    "usage_date",
    "project_id",
    "project_name",
    "service_description",
    "net_cost",
    "avg_cost_past_7_days",
    "percentage_increase",
]
SCORED_COLUMNS = [
    "usage_date",
    "project_id",
    "project_name",
    "service_description",
    "net_cost",
    "avg_cost_past_7_days",
    "cost_difference",
    "percentage_increase",
    "is_anomaly",
]


def series_window(order: Sequence[str] = SERIES_ORDER) -> Window:
    """Rows of one series in score order, NULLs first."""
    return Window.partitionBy(*SERIES).orderBy(*[F.col(c).asc_nulls_first() for c in order])


_UNIT = 10_000  # money held as integer counts of 0.0001
# A four-place amount of any size.
_EXACT = "decimal(28,4)"
# Baselines of amounts below this are exact in 64-bit arithmetic; larger ones use decimals.
_ORDINARY = 40_000_000_000


def _units(c: Column) -> Column:
    """A four-place amount as a long count of 0.0001 units."""
    return (c.cast("decimal(18,4)") * F.lit(_UNIT)).cast("bigint")


def _div_half_away(a: Column, b: Column) -> Column:
    """``a / b`` rounded half away from zero, for longs with ``b > 0``."""
    q = F.call_function("div", F.abs(a), b)
    r = F.abs(a) - q * b
    rounded = q + F.when(r * 2 >= b, F.lit(1)).otherwise(F.lit(0))
    return F.when(a < 0, -rounded).otherwise(rounded)


def _from_units(u: Column, places: int = 4) -> Column:
    return u.cast("decimal(20,0)") * F.lit(f"1e-{places}").cast(f"decimal({places},{places})")


def trailing_sum_count(daily: DataFrame, rows: int = 7, order: Sequence[str] = SERIES_ORDER) -> tuple[Column, Column]:
    """Sum and count of the non-NULL net costs of the up to ``rows`` preceding
    rows of the series; their quotient is the exact mean."""
    w = series_window([c for c in order if c in daily.columns]).rowsBetween(-rows, -1)
    net = F.col("net_cost").cast(_EXACT)
    return F.sum(net).over(w), F.count(net).over(w)


def percentage_increase(diff: Column, baseline: Column) -> Column:
    """Rounded difference over rounded baseline times 100, to 2 places; NULL for
    a zero or NULL baseline. Both inputs are four-place decimals."""
    return round_div(diff * 100, baseline, 2, scale=4)


def _percentage_units(diff_u: Column, base_u: Column) -> Column:
    # round(100 * diff / base, 2), exact in long arithmetic for ordinary amounts.
    sign = F.when(base_u < 0, F.lit(-1)).otherwise(F.lit(1))
    pct = _div_half_away(diff_u * F.lit(_UNIT) * sign, F.abs(base_u))
    return F.when(base_u != 0, _from_units(pct, 2))


def is_anomaly(diff: Column, baseline: Column, min_ratio: float = 1.0, min_amount: float = 20.0) -> Column:
    """True when a baseline exists, ``diff / baseline >= min_ratio`` and
    ``diff >= min_amount`` (both inclusive); never NULL.

    ``diff / baseline >= r`` is tested without dividing, on exact decimals:
    ``diff >= r * baseline`` for a positive baseline, ``diff <= r * baseline``
    for a negative one; a zero baseline has no ratio. Inputs are decimals.
    """
    ratio = F.lit(str(min_ratio)).cast("decimal(12,6)")
    amount = F.lit(str(min_amount)).cast("decimal(30,10)")
    threshold = baseline * ratio
    ratio_ok = ((baseline > 0) & (diff >= threshold)) | ((baseline < 0) & (diff <= threshold))
    cond = baseline.isNotNull() & diff.isNotNull() & ratio_ok & (diff >= amount)
    return F.coalesce(cond, F.lit(False))


def _is_anomaly_units(diff_u: Column, base_u: Column, min_ratio: float, min_amount: float) -> Column:
    # The same rule on 0.0001 units with the thresholds as exact fractions.
    ratio = Fraction(Decimal(str(min_ratio)))
    amount = Fraction(Decimal(str(min_amount))) * _UNIT
    num, den = F.lit(ratio.numerator), F.lit(ratio.denominator)
    lhs, rhs = diff_u * den, base_u * num
    ratio_ok = ((base_u > 0) & (lhs >= rhs)) | ((base_u < 0) & (lhs <= rhs))
    amount_ok = diff_u * F.lit(amount.denominator) >= F.lit(amount.numerator)
    cond = base_u.isNotNull() & diff_u.isNotNull() & ratio_ok & amount_ok
    return F.coalesce(cond, F.lit(False))


def _rounded_baseline(net: Column, total: Column, count: Column) -> Column:
    """Rounded baseline and difference from the sum and count of the baseline
    rows. The mean ``total / count`` is never materialised: the baseline rounds
    it and the difference rounds ``(net * count - total) / count``.

    Ordinary amounts give ``base_u`` and ``diff_u``, longs in 0.0001 units;
    amounts too large for that give the decimals ``base`` and ``diff``, by the
    same rounding. The other two are NULL."""
    small = lambda c: F.coalesce(F.abs(c) < F.lit(_ORDINARY), F.lit(True))
    ordinary = small(total) & small(net)
    fast, wide = (count > 0) & ordinary, (count > 0) & ~ordinary
    return F.struct(
        F.when(fast, _div_half_away(_units(total), count)).alias("base_u"),
        F.when(fast, _div_half_away(_units(net) * count - _units(total), count)).alias("diff_u"),
        F.when(wide, round_div(total, count, 4, scale=4)).alias("base"),
        F.when(wide, round_div(net * count - total, count, 4, scale=4)).alias("diff"),
    )


def _with_scores(daily: DataFrame, total: Column, count: Column, min_ratio: float, min_amount: float) -> DataFrame:
    """All columns with the scores from the sum and count of each row's baseline, and
    ``baseline_rows``, that count.

    Every intermediate value is bound once, so a filter on a score stays as short as
    the score itself when it is pushed below the projection."""
    def publish(r: Column) -> Column:
        base_u, diff_u, base, diff = (r[c] for c in ("base_u", "diff_u", "base", "diff"))
        return F.struct(
            to_double(F.coalesce(_from_units(base_u), base)).alias("avg_cost_past_7_days"),
            to_double(F.coalesce(_from_units(diff_u), diff)).alias("cost_difference"),
            to_double(F.coalesce(_percentage_units(diff_u, base_u), percentage_increase(diff, base))).alias("percentage_increase"),
        )

    def flag(r: Column) -> Column:
        wide = is_anomaly(r["diff"], r["base"], min_ratio, min_amount)
        return F.when(r["base"].isNotNull(), wide).otherwise(_is_anomaly_units(r["diff_u"], r["base_u"], min_ratio, min_amount))

    baseline = F.struct(F.col("net_cost").cast(_EXACT).alias("net"), F.col("_total").alias("total"), F.col("_count").alias("count"))
    rounded = let(baseline, lambda b: _rounded_baseline(b["net"], b["total"], b["count"]))
    scored = daily.withColumns({"_total": total, "_count": count})
    scored = scored.withColumns({"_scores": let(rounded, publish), "is_anomaly": let(rounded, flag)})
    return scored.select(*daily.columns, "_scores.*", "is_anomaly", F.col("_count").alias("baseline_rows"))


def detect_anomalies(
    daily: DataFrame, rows: int = 7, min_ratio: float = 1.0, min_amount: float = 20.0
) -> DataFrame:
    """The anomaly view: every daily row scored against its trailing baseline.

    Input: the daily cost view (:func:`costlens.operators.costs.daily_cost_by_service`).
    Output columns: ``usage_date, project_id, project_name, service_description,
    net_cost, avg_cost_past_7_days, cost_difference, percentage_increase,
    is_anomaly``; currency is dropped. Scores are exact for amounts of any size:
    ordinary ones are rounded and compared as long counts of 0.0001, larger ones
    as decimals.
    """
    return score_daily_rows(daily, rows, min_ratio, min_amount).select(*SCORED_COLUMNS)


def score_daily_rows(daily: DataFrame, rows: int = 7, min_ratio: float = 1.0, min_amount: float = 20.0) -> DataFrame:
    """The daily rows with all their columns, their scores and ``baseline_rows``, the
    number of net costs behind each baseline."""
    return _with_scores(daily, *trailing_sum_count(daily, rows), min_ratio, min_amount)


def flagged_anomalies(scored: DataFrame) -> DataFrame:
    """Flagged rows with the seven columns an alert carries."""
    return scored.where(F.col("is_anomaly")).select(*ALERT_COLUMNS)


def alert_order() -> list[Column]:
    """Newest first, biggest rise first, then the keys (NULLs last), then net cost."""
    return [
        F.col("usage_date").desc_nulls_last(),
        F.col("cost_difference").desc_nulls_last(),
        F.col("project_id").asc_nulls_last(),
        F.col("service_description").asc_nulls_last(),
        F.col("project_name").asc_nulls_last(),
        F.col("net_cost").desc_nulls_last(),
    ]


def latest_anomalies(scored: DataFrame, limit: int = 5, columns: Sequence[str] = ALERT_COLUMNS) -> DataFrame:
    """The ``limit`` most recent flagged rows of all history (a top-k, planned
    as one ``TakeOrderedAndProject``: each task keeps its best ``limit`` rows)."""
    return scored.where(F.col("is_anomaly")).orderBy(*alert_order()).limit(limit).select(*columns)


def calendar_day_anomalies(
    daily: DataFrame, days: int = 7, min_ratio: float = 1.0, min_amount: float = 20.0
) -> DataFrame:
    """Scoring with a true calendar baseline: the mean of the series' rows dated
    ``d - days`` to ``d - 1`` (all names and currencies; missing days are not
    zeros). Rows with a NULL date are left out."""
    dated = daily.where(F.col("usage_date").isNotNull())
    w = (
        Window.partitionBy(*SERIES)
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-days, -1)
    )
    net = F.col("net_cost").cast(_EXACT)
    return _with_scores(dated, F.sum(net).over(w), F.count(net).over(w), min_ratio, min_amount).select(*SCORED_COLUMNS)


def severity(pct: Column, critical_pct: float = 200.0) -> Column:
    """``red`` when the percentage is strictly above ``critical_pct``, else ``yellow``."""
    return F.when(pct > F.lit(critical_pct), F.lit("red")).otherwise(F.lit("yellow"))


def anomaly_counts_by_series(scored: DataFrame, critical_pct: float = 200.0) -> DataFrame:
    """How often each series was flagged, how many flags were red, and when."""
    flagged = F.col("is_anomaly")
    red = flagged & (F.col("percentage_increase") > critical_pct)
    agg = scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count(F.when(flagged, 1)).alias("anomalies"),
        F.count(F.when(red, 1)).alias("red"),
        F.min(F.when(flagged, F.col("usage_date"))).alias("first_anomaly"),
        F.max(F.when(flagged, F.col("usage_date"))).alias("last_anomaly"),
    )
    return agg.where(F.col("anomalies") > 0)


def anomaly_recurrence_by_weekday(scored: DataFrame) -> DataFrame:
    """Per series and ISO weekday (1 = Monday): rows scored, rows flagged and the
    flagged share, for series-weekdays flagged at least once. A series flagged
    on the same weekday week after week usually runs a weekly job that a
    seven-row baseline keeps treating as a spike."""
    flagged = F.col("is_anomaly")
    per_day = scored.where(F.col("usage_date").isNotNull()).groupBy(
        *SERIES, (F.weekday("usage_date") + 1).alias("iso_weekday")
    ).agg(F.count(F.lit(1)).alias("scored_rows"), F.count(F.when(flagged, 1)).alias("anomalies"))
    share = round_div(100 * F.col("anomalies"), F.col("scored_rows"), 2)
    return per_day.where(F.col("anomalies") > 0).select(
        *SERIES, "iso_weekday", "scored_rows", "anomalies", to_double(share).alias("anomaly_share_pct")
    )


def daily_anomaly_counts(scored: DataFrame, critical_pct: float = 200.0) -> DataFrame:
    """Per day: rows scored, flagged, flagged red, and rows without a baseline."""
    flagged = F.col("is_anomaly")
    return scored.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count(F.when(flagged, 1)).alias("anomalies"),
        F.count(F.when(flagged & (F.col("percentage_increase") > critical_pct), 1)).alias("red"),
        F.count(F.when(F.col("avg_cost_past_7_days").isNull(), 1)).alias("no_baseline"),
    )


DEFAULT_SWEEP = ((1.0, 20.0), (0.5, 20.0), (2.0, 20.0), (1.0, 50.0), (0.5, 10.0))


def threshold_sweep(
    scored: DataFrame, pairs: Sequence[tuple[float, float]] = DEFAULT_SWEEP, critical_pct: float = 200.0
) -> DataFrame:
    """How many rows, red rows and series each (min_ratio, min_amount) pair flags.

    The rule is re-evaluated on the scored rows' rounded baseline and difference.
    Every pair is one conditional count in a single pass: one aggregate per
    series (partial aggregation first), then one global aggregate over series.
    """
    diff = F.col("cost_difference").cast(_EXACT)
    base = F.col("avg_cost_past_7_days").cast(_EXACT)
    red = F.col("percentage_increase") > critical_pct
    per_series = scored.groupBy(*SERIES).agg(
        *[
            F.count(F.when(is_anomaly(diff, base, r, a), 1)).alias(f"_n{i}")
            for i, (r, a) in enumerate(pairs)
        ],
        *[
            F.count(F.when(is_anomaly(diff, base, r, a) & red, 1)).alias(f"_r{i}")
            for i, (r, a) in enumerate(pairs)
        ],
    )
    totals = per_series.agg(
        *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"_n{i}") for i in range(len(pairs))],
        *[F.coalesce(F.sum(f"_r{i}"), F.lit(0)).alias(f"_r{i}") for i in range(len(pairs))],
        *[F.count(F.when(F.col(f"_n{i}") > 0, 1)).alias(f"_s{i}") for i in range(len(pairs))],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(float(r)).alias("min_ratio"),
                F.lit(float(a)).alias("min_amount"),
                F.col(f"_n{i}").cast("bigint").alias("anomalies"),
                F.col(f"_r{i}").cast("bigint").alias("red"),
                F.col(f"_s{i}").cast("bigint").alias("series"),
            )
            for i, (r, a) in enumerate(pairs)
        ]
    )
    return totals.select(F.inline(rows))


_EXCLUDING_SCHEMA = T.StructType(
    [
        T.StructField("usage_date", T.DateType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("service_description", T.StringType()),
        T.StructField("net_cost", T.DoubleType()),
        T.StructField("avg_cost_past_7_days", T.DoubleType()),
        T.StructField("cost_difference", T.DoubleType()),
        T.StructField("percentage_increase", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
    ]
)


def anomalies_excluding_past_spikes(
    daily: DataFrame, rows: int = 7, min_ratio: float = 1.0, min_amount: float = 20.0
) -> DataFrame:
    """Scoring where flagged rows are left out of later baselines.

    A row's candidates are the preceding rows of its series that this same rule
    did not flag, so whether a row counts depends on the scores before it: a
    sequential scan that no window frame expresses. Each series (one row per day
    and currency, so a bounded group) is scored in order by a grouped pandas
    function with exact integer arithmetic in units of 0.0001.
    """
    from pyspark import cloudpickle

    from costlens.operators import sequential

    # Ship the scoring code with the task itself, so Python workers need no
    # installed copy of this package.
    cloudpickle.register_pickle_by_value(sequential)
    score_excluding_flagged = sequential.score_excluding_flagged

    series = daily.select(
        "usage_date", "project_id", "project_name", "service_description", "currency", "net_cost"
    )

    def score(pdf):
        return score_excluding_flagged(pdf, rows, min_ratio, min_amount)

    return series.groupBy(*SERIES).applyInPandas(score, schema=_EXCLUDING_SCHEMA)
