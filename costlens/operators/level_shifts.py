"""Dates on which a series' daily cost moved to a lastingly higher or lower level.

A spike raises the mean of the days around it, but hardly their median. So the median of
the two weeks before a date is compared with that of the two weeks from it on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.billing import credit_total
from costlens.functions.dates import utc_date
from costlens.functions.money import MONEY_SUM, money

_SERIES = ["project_id", "service_description", "currency"]


def _twice_median(sorted_values: Column, days: int) -> Column:
    """Twice the median, which keeps it exact for an even number of values."""
    at = lambda i: F.get(sorted_values, F.lit(i))
    return at((days - 1) // 2) + at(days // 2)


def daily_net_cost_without_gaps(billing: DataFrame) -> DataFrame:
    """Net cost of every series on all dates from its first to its last, 0 on dates
    without rows. NULL costs and credits count as nothing."""
    keys = [F.col("project.id").alias("project_id"), F.col("service.description").alias("service_description"), "currency"]
    cost = F.coalesce(money("cost"), F.lit(0)) + credit_total("credits")
    daily = billing.select(*keys, utc_date("usage_start_time").alias("day"), cost.alias("cost")).where("day is not null")
    daily = daily.groupBy(*_SERIES, "day").agg(F.sum("cost").cast(MONEY_SUM).alias("cost"))
    following = F.lead("day").over(Window.partitionBy(*_SERIES).orderBy("day"))
    daily = daily.withColumn("until", F.coalesce(F.date_sub(following, 1), "day"))
    filled = daily.select(*_SERIES, F.posexplode(F.sequence("day", "until")).alias("gap", "day"), "cost")
    return filled.select(*_SERIES, "day", F.when(F.col("gap") == 0, F.col("cost")).otherwise(0).cast(MONEY_SUM).alias("cost"))


def cost_level_shifts(billing: DataFrame, days: int = 14, min_ratio: int = 2, min_amount: int = 20) -> DataFrame:
    """One row for each lasting rise or fall of a series' daily net cost.

    On a date with ``days`` dates before it and ``days - 1`` after it, the level before is
    the median of the former and the level after that of the others. The date is a candidate
    if the levels differ by ``min_amount`` and the higher is ``min_ratio`` times the lower.
    Candidates of one direction that follow each other within ``days`` form one shift,
    dated to the candidate whose costs lie closest to the levels of their sides.
    """
    order = Window.partitionBy(*_SERIES).orderBy("day")
    costs = lambda low, high: F.collect_list("cost").over(order.rowsBetween(low, high))
    around = daily_net_cost_without_gaps(billing).select(*_SERIES, "day", costs(-days, -1).alias("earlier"), costs(0, days - 1).alias("later"))
    around = around.where((F.size("earlier") == days) & (F.size("later") == days))
    around = around.withColumn("before", _twice_median(F.sort_array("earlier"), days)).withColumn("after", _twice_median(F.sort_array("later"), days))
    high, low = F.greatest("before", "after"), F.least("before", "after")
    shifts = around.where((high - low >= 2 * min_amount) & (high >= min_ratio * low)).withColumn("rises", F.col("after") > F.col("before"))

    apart = lambda costs, level: F.aggregate(costs, F.lit(0).cast(MONEY_SUM), lambda sum_, c: (sum_ + F.abs(2 * c - F.col(level))).cast(MONEY_SUM))
    shifts = shifts.withColumn("error", apart("earlier", "before") + apart("later", "after"))
    one_way = Window.partitionBy(*_SERIES, "rises").orderBy("day")
    gap = F.date_diff("day", F.lag("day").over(one_way))
    shifts = shifts.withColumn("starts", F.coalesce(gap >= days, F.lit(True)).cast("int"))
    shifts = shifts.withColumn("shift", F.sum("starts").over(one_way))
    best = shifts.groupBy(*_SERIES, "rises", "shift").agg(F.min(F.struct("error", "day", "before", "after")).alias("best"))
    level = lambda name: F.round(F.col(f"best.{name}") * F.lit("0.5").cast("decimal(2,1)"), 4).cast("double")
    return best.select(*_SERIES, F.col("best.day").alias("shift_date"), level("before").alias("level_before"), level("after").alias("level_after"))
