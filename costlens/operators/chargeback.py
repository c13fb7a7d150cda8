"""Who pays for what: shared costs, and costs that arise outside working hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import month_start, utc_date
from costlens.functions.money import AMOUNT4, money, round_div, to_double
from costlens.operators.budgets import net_cost
from costlens.operators.line_items import allocation_columns

NOBODY = "unallocated"
BILL = ("billing_account_id", "month", "currency")


def _part(whole: Column, share: Column, of: Column) -> Column:
    """``whole * share / of`` to 4 places, exactly for amounts below 10**14."""
    units = [(c * 10_000).cast("decimal(38,0)") for c in (whole, share, of)]
    fits = (F.abs(units[0]) < 10**18) & (units[1] < 10**18)
    rough = F.round(units[0].cast("double") * (units[1].cast("double") / units[2].cast("double"))).cast("decimal(38,0)")
    exact = round_div((units[0] * units[1]).cast("decimal(38,0)"), units[2], 0, scale=0)
    return (F.when(fits, exact).otherwise(rough) * F.lit("0.0001").cast("decimal(4,4)")).cast(AMOUNT4)


def full_cost_chargeback(billing: DataFrame) -> DataFrame:
    """The whole bill of each account, month and currency by cost centre.

    Spend without a cost centre is spread over the centres with a positive cost, in
    proportion to it; the greatest one takes the rounding remainder, so the charges
    add up to the bill. A bill without such a centre keeps its unallocated row.
    """
    items = billing.select(
        "billing_account_id", month_start(utc_date("usage_start_time")).alias("month"), "currency",
        allocation_columns()["cost_center"].alias("cost_center"), net_cost().alias("net"),
    )
    direct = items.groupBy(*BILL, "cost_center").agg(F.round(F.sum("net"), 4).cast(AMOUNT4).alias("direct"))
    zero = F.lit(0).cast(AMOUNT4)
    bill = Window.partitionBy(*BILL)  # one row for each cost centre
    pays = (F.col("cost_center") != NOBODY) & (F.col("direct") > 0)
    shared = direct.withColumns({
        "pays": pays,
        "to_spread": F.coalesce(F.sum(F.when(F.col("cost_center") == NOBODY, F.col("direct"))).over(bill).cast(AMOUNT4), zero),
        "paying": F.sum(F.when(pays, F.col("direct"))).over(bill).cast(AMOUNT4),
        "place": F.row_number().over(bill.orderBy(F.desc(pays), F.desc("direct"), "cost_center")),
    })
    shared = shared.withColumn("part", F.when(F.col("pays"), _part(F.col("to_spread"), F.col("direct"), F.col("paying"))).otherwise(zero))
    rest = (F.col("to_spread") - F.sum("part").over(bill)).cast(AMOUNT4)
    shared = shared.withColumn("part", (F.col("part") + F.when(F.col("pays") & (F.col("place") == 1), rest).otherwise(zero)).cast(AMOUNT4))
    return shared.where((F.col("cost_center") != NOBODY) | F.col("paying").isNull()).select(
        *BILL, "cost_center", to_double(F.col("direct")).alias("direct_cost"), to_double(F.col("part")).alias("shared_cost"),
        to_double(F.col("direct") + F.col("part")).alias("total_cost"),
    )


def off_hours_cost(billing: DataFrame, zone: str = "America/Sao_Paulo", opens: int = 8, closes: int = 18) -> DataFrame:
    """Monthly gross cost by project and environment, and how much of it arose on
    weekends or outside ``opens`` to ``closes`` o'clock in ``zone``."""
    local = F.from_utc_timestamp("usage_start_time", zone)  # the zone's wall clock, read as if it were UTC
    hour = F.pmod(F.floor(F.unix_seconds(local) / 3600), F.lit(24))
    off = (F.weekday(utc_date(local)) >= 5) | (hour < opens) | (hour >= closes)
    keys = {
        "month": month_start(utc_date("usage_start_time")), "project_id": F.col("project.id"),
        "environment": allocation_columns()["environment"], "currency": F.col("currency"),
    }
    items = billing.where("usage_start_time is not null and cost is not null").select(
        *[c.alias(name) for name, c in keys.items()], money("cost").alias("cost"), off.alias("off")
    )
    sums = items.groupBy(*keys).agg(
        F.round(F.sum("cost"), 4).alias("gross"), F.round(F.sum(F.when(F.col("off"), F.col("cost")).otherwise(0)), 4).alias("off")
    )
    return sums.select(
        *keys, to_double(F.col("gross")).alias("gross_cost"), to_double(F.col("off")).alias("off_hours_cost"),
        to_double(round_div(F.col("off"), F.col("gross"), 4)).alias("off_hours_share"),
    )
