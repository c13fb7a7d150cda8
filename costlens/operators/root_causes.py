"""Which SKU, environment and cost centre stand behind a cost anomaly."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import utc_date
from costlens.functions.money import AMOUNT4, MONEY_SUM, round_div, to_double
from costlens.operators.anomalies import score_daily_rows, series_window
from costlens.operators.costs import daily_cost_by_service, with_measures
from costlens.operators.line_items import allocation_columns

_DAILY = ["usage_date", "project_id", "project_name", "service_description", "currency"]
_PARTS = ["sku_id", "environment", "cost_center"]


def anomaly_root_causes(billing: DataFrame, rows: int = 7, min_percent: int = 80) -> DataFrame:
    """For every flagged daily cost, the narrowest combination of ``sku_id``,
    ``environment`` and ``cost_center`` whose own increase explains it.

    The increase of a combination is the net cost of the day's line items with its values,
    less the mean of such items over the baseline's rows. It must be ``min_percent`` of the
    anomaly's. The combination with most values wins, then the greatest increase, then the
    first in order, NULLs last. Without one, its columns and ``increase`` are NULL.

    Line items are first added up by day and combination of all three. Only days that a
    flagged row or its baseline covers go on, and only their sums are combined further.
    """
    scored = score_daily_rows(daily_cost_by_service(billing), rows).withColumn("place", F.row_number().over(series_window()))
    alert = F.struct("place", "baseline_rows", F.col("cost_difference").cast(AMOUNT4).alias("cost_difference"), *_DAILY)
    ahead = F.collect_list(F.when(F.col("is_anomaly"), alert)).over(series_window().rowsBetween(0, rows))
    covered = scored.withColumn("ahead", ahead).select(*_DAILY, "place", "net_cost", F.explode("ahead").alias("alert"))
    today = F.col("place") == F.col("alert.place")
    covered = covered.where(today | F.col("net_cost").isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in _DAILY], today.alias("today"), "alert")

    labels = allocation_columns()
    items = with_measures(
        billing,
        usage_date=utc_date("usage_start_time"), project_id=F.col("project.id"), project_name=F.col("project.name"),
        service_description=F.col("service.description"), currency=F.col("currency"),
        sku_id=F.col("sku.id"), environment=labels["environment"], cost_center=labels["cost_center"],
    )
    cost = (F.coalesce("_gross", F.lit(0)) + F.col("_credits")).cast(MONEY_SUM)
    sums = items.groupBy(*_DAILY, *_PARTS).agg(F.sum(cost).cast(MONEY_SUM).alias("cost"))

    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _DAILY]
    of_day = lambda is_today: F.coalesce(F.sum(F.when(F.col("today") == is_today, F.col("cost"))), F.lit(0)).cast(MONEY_SUM)
    behind = sums.join(covered, same_day).groupBy("alert", *_PARTS).agg(of_day(True).alias("now"), of_day(False).alias("before"))
    sets = [[F.col("alert"), *map(F.col, some)] for n in (1, 2, 3) for some in combinations(_PARTS, n)]
    given = {c: 1 - F.grouping(c) for c in _PARTS}
    combined = behind.groupingSets(sets, "alert", *_PARTS).agg(
        sum(given.values(), F.lit(0)).alias("given"), given["sku_id"].alias("has_sku"),
        F.sum("now").cast(MONEY_SUM).alias("now"), F.sum("before").cast(MONEY_SUM).alias("before"),
    )
    n = F.col("alert.baseline_rows")
    increase = round_div((F.col("now") * n - F.col("before")).cast(MONEY_SUM), n.cast("decimal(20,0)"), 4)
    combined = combined.withColumn("increase", increase)
    explains = (F.col("increase") * 100 >= F.col("alert.cost_difference") * min_percent) & ((F.col("has_sku") == 0) | F.col("sku_id").isNotNull())
    in_order = [x for c in _PARTS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    best = F.min(F.when(explains, F.struct((-F.col("given")).alias("given"), (-F.col("increase")).alias("less"), *in_order)))
    return combined.groupBy("alert").agg(best.alias("best")).select(
        *[F.col(f"alert.{c}").alias(c) for c in _DAILY], to_double(F.col("alert.cost_difference")).alias("cost_difference"),
        *[F.col(f"best.{c}").alias(c) for c in _PARTS], to_double(-F.col("best.less")).alias("increase"),
    )
