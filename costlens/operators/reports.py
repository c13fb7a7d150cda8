"""Dashboard tables built on the cost views: scorecards, shares, trends,
rankings, the deviation table and cross-filtering.

Sums over published (four-place) measures are exact: the values are read back
as four-place decimals before adding.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import utc_date, utc_month, week_start
from costlens.functions.money import AMOUNT4, money, round_div, to_double
from costlens.functions.billing import credit_total
from costlens.operators.anomalies import SCORED_COLUMNS, severity
from costlens.operators.costs import sum_measures

_MEASURES = ("total_gross_cost", "total_credits", "net_cost")
_GOV_MEASURES = ("gross_cost", "total_credits", "net_cost")


def cost_scorecard(daily: DataFrame) -> DataFrame:
    """Total gross cost, credits and net cost per currency (never added across currencies)."""
    return sum_measures(daily, ["currency"], _MEASURES)


def _share(net: Column, total: Column) -> Column:
    return to_double(round_div(100 * net, total, 2))


def project_share(daily: DataFrame) -> DataFrame:
    """Each project's net cost and its percentage of all net cost in its currency.

    The currency totals (one row per currency) are joined back to the
    per-project rows instead of gathering every project of a currency into one
    window partition; adaptive execution broadcasts them after measuring their
    actual size, and shuffles both sides otherwise.
    """
    per_project = daily.groupBy("currency", "project_id").agg(
        F.sum(F.col("net_cost").cast(AMOUNT4)).alias("_net")
    )
    totals = per_project.groupBy(F.col("currency").alias("_currency")).agg(F.sum("_net").alias("_total"))
    joined = per_project.join(totals, per_project["currency"].eqNullSafe(totals["_currency"]), "left")
    return joined.select(
        "currency",
        "project_id",
        to_double(F.col("_net")).alias("net_cost"),
        _share(F.col("_net"), F.col("_total")).alias("share_pct"),
    )


def service_trend(daily: DataFrame) -> DataFrame:
    """Daily cost series per service across all projects, per currency."""
    return sum_measures(daily, ["usage_date", "service_description", "currency"], _MEASURES)


def anomaly_report(scored: DataFrame, critical_pct: float = 200.0) -> DataFrame:
    """Every scored row with spikes marked ``red`` or ``yellow`` (NULL when not flagged)."""
    sev = F.when(F.col("is_anomaly"), severity(F.col("percentage_increase"), critical_pct))
    return scored.select(*SCORED_COLUMNS, sev.alias("severity"))


def anomaly_report_sorted(scored: DataFrame, critical_pct: float = 200.0) -> DataFrame:
    """:func:`anomaly_report` in presentation order: newest first, then the
    biggest difference (NULLs last)."""
    return anomaly_report(scored, critical_pct).orderBy(
        F.col("usage_date").desc_nulls_last(), F.col("cost_difference").desc_nulls_last()
    )


def showback(governance: DataFrame, by: Sequence[str] = ("environment", "cost_center")) -> DataFrame:
    """Spend and share per environment and cost centre (or any dimensions of the
    governance view); untagged spend shows as ``unallocated``.

    The grand total is a global aggregate, exactly one row, broadcast to the
    groups, so no single task has to see every group.
    """
    per_group = governance.groupBy(*by).agg(
        *[F.sum(F.col(m).cast(AMOUNT4)).alias(f"_{m}") for m in _GOV_MEASURES]
    )
    total = per_group.agg(F.sum("_net_cost").alias("_total")).withColumn("_one", F.lit(1))
    joined = per_group.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return joined.select(
        *by,
        *[to_double(F.col(f"_{m}")).alias(m) for m in _GOV_MEASURES],
        _share(F.col("_net_cost"), F.col("_total")).alias("share_pct"),
    )


def environment_daily_trend(governance: DataFrame) -> DataFrame:
    """Daily cost per allocated environment."""
    return sum_measures(governance, ["usage_date", "environment"], _GOV_MEASURES)


def slice_costs(
    df: DataFrame,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    **dimensions: object,
) -> DataFrame:
    """Cross-filter a view by an inclusive date range and dimension values.

    A dimension value may be one value or a list. Apply it *after* scoring: the
    filter then sits above the window, so baselines of the first days of the
    range still use rows before it. Filters on the series keys are pushed below
    the window (and into the scan) by the optimizer, as they cannot change a
    series' own rows; the date filter correctly stays above it.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("usage_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("usage_date") <= F.lit(end).cast("date"))
    for name, value in dimensions.items():
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        cond = cond & F.col(name).isin(values)
    return df.where(cond)


def top_projects_by_net_cost(billing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` projects with the highest net cost in each currency.

    Ranking runs per currency over one row per project, after the aggregate.
    """
    per_project = (
        billing.where(F.col("project.id").isNotNull() & F.col("currency").isNotNull())
        .select(
            F.col("currency"),
            F.col("project.id").alias("project_id"),
            money("cost").alias("_gross"),
            credit_total("credits").alias("_credits"),
        )
        .groupBy("currency", "project_id")
        .agg(F.round(F.sum("_gross") + F.sum("_credits"), 4).alias("_net"))
        .where(F.col("_net").isNotNull())
    )
    w = Window.partitionBy("currency").orderBy(F.col("_net").desc(), F.col("project_id").asc())
    return (
        per_project.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("currency", "rank", "project_id", to_double(F.col("_net")).alias("net_cost"))
    )


def top_cost_growth_services(
    billing: DataFrame, month_a: str = "2026-05", month_b: str = "2026-06", k: int = 10
) -> DataFrame:
    """The ``k`` (project, service, currency) series whose net cost grew most
    from ``month_a`` to ``month_b`` (``yyyy-MM``).

    Both months come from one scan that skips row groups outside them; the month
    totals are a conditional aggregate, and the top ``k`` is a global top-k.
    """
    a = F.to_date(F.lit(month_a + "-01"))
    b = F.to_date(F.lit(month_b + "-01"))
    d = utc_date("usage_start_time")
    m = F.trunc(d, "month")
    start = F.col("usage_start_time")
    in_months = reduce(or_, [(start >= utc_month(x)) & (start < utc_month(x, 1)) for x in (month_a, month_b)])
    rows = billing.where(in_months).select(
        F.col("project.id").alias("project_id"),
        F.col("service.description").alias("service_description"),
        F.col("currency"),
        m.alias("_month"),
        money("cost").alias("_gross"),
        credit_total("credits").alias("_credits"),
    )

    def month_net(month: Column) -> Column:
        g = F.sum(F.when(F.col("_month") == month, F.col("_gross")))
        c = F.sum(F.when(F.col("_month") == month, F.col("_credits")))
        return F.coalesce(F.round(g + c, 4), F.lit(0).cast(AMOUNT4))

    per_series = rows.groupBy("project_id", "service_description", "currency").agg(
        month_net(a).alias("_a"), month_net(b).alias("_b")
    )
    order = [
        (F.col("_b") - F.col("_a")).desc(),
        F.col("project_id").asc_nulls_last(),
        F.col("service_description").asc_nulls_last(),
        F.col("currency").asc_nulls_last(),
    ]
    top = per_series.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "project_id",
        "service_description",
        "currency",
        to_double(F.col("_a")).alias("net_a"),
        to_double(F.col("_b")).alias("net_b"),
        to_double(F.col("_b") - F.col("_a")).alias("growth"),
    )


def week_over_week_change(billing: DataFrame) -> DataFrame:
    """Weekly (Monday-start) net cost per project, service and currency, with the
    previous week's value and the percentage change.

    The previous row of a series is taken with ``lag`` over the weekly rows
    (one shuffle, one row per series-week) and kept only when it is exactly the
    week before, so a missing week gives NULL rather than an older one.
    """
    rows = billing.where(F.col("usage_start_time").isNotNull()).select(
        week_start(utc_date("usage_start_time")).alias("week"),
        F.col("project.id").alias("project_id"),
        F.col("service.description").alias("service_description"),
        F.col("currency"),
        money("cost").alias("_gross"),
        credit_total("credits").alias("_credits"),
    )
    keys = ["project_id", "service_description", "currency"]
    weekly = rows.groupBy("week", *keys).agg(F.round(F.sum("_gross") + F.sum("_credits"), 4).alias("_net"))
    w = Window.partitionBy(*keys).orderBy("week")
    prev = F.when(F.lag("week").over(w) == F.date_sub("week", 7), F.lag("_net").over(w))
    with_prev = weekly.withColumn("_prev", prev)
    change = round_div(100 * (F.col("_net") - F.col("_prev")), F.col("_prev"), 2)
    return with_prev.select(
        "week",
        *keys,
        to_double(F.col("_net")).alias("net_cost"),
        to_double(F.col("_prev")).alias("prev_net"),
        to_double(change).alias("change_pct"),
    )


def approx_daily_cost_percentiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily net cost per service
    and currency. Each is a value of the group (never interpolated) within a
    rank error of ``n / accuracy``; the sketch per group has a fixed size."""
    q = F.percentile_approx("net_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        daily.where(F.col("net_cost").isNotNull())
        .groupBy("service_description", "currency")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "service_description",
            "currency",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
