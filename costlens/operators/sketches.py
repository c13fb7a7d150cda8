"""Small daily summaries of line-item costs that answer any date range.

A quantile sketch and a distinct-count sketch can be merged, so a range needs only the
stored summaries of its days, not the bill.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import utc_date

#: Ranks are within 0.7 % of the rows with this size, and counts of projects within 3 %.
QUANTILE_SIZE = 400
DISTINCT_BITS = 14


def daily_cost_sketches(billing: DataFrame) -> DataFrame:
    """One summary for each UTC usage date, service and currency: the number of line items
    with a cost, and sketches of their costs and projects."""
    items = billing.where("cost is not null and usage_start_time is not null").select(
        utc_date("usage_start_time").alias("usage_date"), F.col("service.description").alias("service_description"),
        "currency", "cost", F.col("project.id").alias("project_id"),
    )
    return items.groupBy("usage_date", "service_description", "currency").agg(
        F.count("*").alias("line_items"), F.kll_sketch_agg_double("cost", QUANTILE_SIZE).alias("costs"), F.hll_sketch_agg("project_id", DISTINCT_BITS).alias("projects")
    )


def costs_in_ranges(sketches: DataFrame, ranges: Sequence[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """Line items, cost percentiles and number of projects by service and currency in each
    range of dates (both ends included), from stored summaries."""
    def one(start: _dt.date, end: _dt.date) -> DataFrame:
        merged = sketches.where(F.col("usage_date").between(F.lit(start), F.lit(end))).groupBy("service_description", "currency").agg(
            F.sum("line_items").alias("line_items"), F.kll_merge_agg_double("costs", QUANTILE_SIZE).alias("costs"), F.hll_union_agg("projects").alias("projects")
        )
        percentile = lambda p: F.kll_sketch_get_quantile_double("costs", F.lit(p / 100)).alias(f"p{p}")
        return merged.select(
            F.lit(start).alias("start_date"), F.lit(end).alias("end_date"), "service_description", "currency", "line_items",
            percentile(50), percentile(90), percentile(99), F.coalesce(F.hll_sketch_estimate("projects"), F.lit(0)).alias("approx_projects"),
        )

    return reduce(DataFrame.unionByName, [one(*r) for r in ranges])
