"""What hourly spend to commit to in a discount contract."""

from __future__ import annotations

import calendar
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import utc_month
from costlens.functions.money import MONEY, money, round_div, to_double


def hourly_commitment_advice(billing: DataFrame, first: str = "2026-01", months: int = 6, price: str = "0.7") -> DataFrame:
    """The hourly commitment that would have cost each billing account and currency least
    in the ``months`` from ``first`` (``yyyy-MM``).

    A commitment costs ``price`` of its amount in every hour, used or not, and covers that
    much regular cost; the rest is paid in full. One more unit pays off while more than
    ``price`` of all hours cost more, so the best commitment is a quantile of the hourly
    costs. These are summed before they are gathered: an account has one value an hour.
    """
    year, month = map(int, first.split("-"))
    hours = 24 * sum(calendar.monthrange(year + (month - 1 + i) // 12, (month - 1 + i) % 12 + 1)[1] for i in range(months))
    used = F.col("usage_start_time")
    items = billing.where((used >= utc_month(first)) & (used < utc_month(first, months)) & (F.col("cost_type") == "regular") & F.col("cost").isNotNull())
    hour = F.call_function("div", F.unix_micros(used), F.lit(3_600_000_000))
    hourly = items.groupBy("billing_account_id", "currency", hour.alias("hour")).agg(F.sum(money("cost")).alias("cost"))
    zero = F.lit(0).cast(MONEY)
    costs = F.sort_array(F.collect_list(F.greatest(F.col("cost").cast(MONEY), zero)), asc=False)
    bills = hourly.groupBy("billing_account_id", "currency").agg(costs.alias("costs"))
    bills = bills.withColumn("best", F.coalesce(F.get("costs", F.lit(int(Decimal(price) * hours))), zero))

    total = lambda value: F.aggregate("costs", zero, lambda sum_, x: (sum_ + value(x)).cast(MONEY))
    bills = bills.withColumn("all", total(lambda x: x)).withColumn("above", total(lambda x: F.greatest(x - F.col("best"), zero)))
    committed = (F.col("best") * F.lit(hours)).cast(MONEY)
    return bills.select(
        "billing_account_id", "currency", to_double(F.col("best")).alias("hourly_commitment"), to_double(F.round("all", 4)).alias("on_demand_cost"),
        to_double(F.round(committed * F.lit(Decimal(price)) + F.col("above"), 4)).alias("committed_cost"),
        to_double(round_div(committed - F.col("all") + F.col("above"), committed, 4)).alias("unused_share"),
    )
