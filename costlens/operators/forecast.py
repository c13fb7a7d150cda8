"""Forecast of daily net costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import utc_date, utc_month
from costlens.functions.money import MONEY_SUM, to_double
from costlens.operators.budgets import net_cost


def net_cost_forecast(billing: DataFrame, month: str = "2026-06") -> DataFrame:
    """Every day of ``month`` for each project and currency that was billed in the
    month before, with the forecast and the actual net cost.

    A working day is forecast as the median working day of the month before, and a
    weekend day as its median weekend day, so one spike doesn't raise a whole month.
    Days without cost count as 0. Rows of ``month`` itself change no forecast.
    """
    start = F.to_date(F.lit(f"{month}-01"))
    series = ["project_id", "currency"]
    recent = billing.where((F.col("usage_start_time") >= utc_month(month, -1)) & (F.col("usage_start_time") < utc_month(month, 1)))
    daily = recent.select(
        F.col("project.id").alias("project_id"), "currency", utc_date("usage_start_time").alias("usage_date"), net_cost().alias("net")
    ).groupBy(*series, "usage_date").agg(F.sum("net").alias("net"))
    # A series has at most 62 days here, so its days can be laid out in one row.
    known = daily.groupBy(*series).agg(
        F.map_from_entries(F.collect_list(F.struct("usage_date", "net"))).alias("costs"), F.min("usage_date").alias("first")
    ).where(F.col("first") < start)
    days = known.select(*series, "costs", F.explode(F.sequence(F.add_months(start, -1), F.last_day(start))).alias("usage_date"))
    cost = F.coalesce(F.try_element_at("costs", F.col("usage_date")), F.lit(0).cast(MONEY_SUM))
    days = days.select(*series, "usage_date", cost.alias("net"), (F.weekday("usage_date") >= 5).alias("weekend"))
    alike = Window.partitionBy(*series, "weekend")
    usual = F.median(F.when(F.col("usage_date") < start, F.col("net").cast("double"))).over(alike)
    return days.withColumn("forecast_cost", F.round(usual, 4)).where(F.col("usage_date") >= start).select(
        "usage_date", *series, "forecast_cost", to_double(F.round("net", 4)).alias("actual_cost")
    )
