"""Monthly bills: the bill that a charge belongs to, and why a bill changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.billing import credit_total
from costlens.functions.dates import month_start, utc_date
from costlens.functions.money import MONEY_SUM, money, to_double

PAYER = ["billing_account_id", "project_id", "currency"]


def bill_month(usage: Column, exported: Column, day: int = 5, hour: int = 8, zone: str = "America/Sao_Paulo") -> Column:
    """First day of the month whose bill a charge belongs to.

    The bill of a month closes on ``day`` of the next month at ``hour`` in ``zone``. A
    charge exported after that goes to the next bill still open; without an export time
    it stays with its month of use.
    """
    wall_clock = F.unix_micros(F.from_utc_timestamp(exported, zone))
    since_month = ((day - 1) * 24 + hour) * 3_600_000_000 + 1  # a bill still takes what is exported as it closes
    return F.greatest(month_start(utc_date(usage)), month_start(utc_date(F.timestamp_micros(wall_clock - since_month))))


def monthly_bills(billing: DataFrame) -> DataFrame:
    """Line items and net cost of each bill by month of use, account, project and
    currency. NULL costs and credits count as 0; charges without a time of use are left out."""
    items = billing.where("usage_start_time is not null").select(
        bill_month(F.col("usage_start_time"), F.col("export_time")).alias("bill_month"),
        month_start(utc_date("usage_start_time")).alias("usage_month"),
        "billing_account_id", F.col("project.id").alias("project_id"), "currency",
        (F.coalesce(money("cost"), F.lit(0)) + credit_total("credits")).cast(MONEY_SUM).alias("net"),
    )
    return items.groupBy("bill_month", "usage_month", *PAYER).agg(
        F.count("*").alias("line_items"), to_double(F.round(F.sum("net"), 4)).alias("net_cost")
    )


def bill_change_drivers(billing: DataFrame) -> DataFrame:
    """Each project's bill beside that of the month before, and what changed it.

    SKUs that started or ended count in full. The change of one that is in both months
    is split into usage, at the former unit price, and price; ``other_change`` has what
    was used without a former amount, and charges that aren't regular. The six parts
    add up to the change in net cost. Every month is summed once and then stands both
    for itself and as the month before the next, so no table is joined with itself.
    """
    dated = billing.where("usage_start_time is not null")
    first, last = dated.select(month_start(utc_date("usage_start_time")).alias("month")).agg(F.min("month"), F.max("month")).first()
    regular = F.coalesce(F.col("cost_type") == "regular", F.lit(False))
    cost, credits = F.coalesce(money("cost"), F.lit(0)), credit_total("credits")
    sku = [*PAYER, "sku_id", "unit"]
    sums = (
        dated.select(
            month_start(utc_date("usage_start_time")).alias("month"), "billing_account_id", F.col("project.id").alias("project_id"), "currency",
            F.col("sku.id").alias("sku_id"), F.col("usage.unit").alias("unit"), regular.cast("int").alias("rows"), (cost + credits).alias("net"),
            F.when(regular, cost).otherwise(F.lit(0)).alias("cost"), credits.alias("credits"),
            F.when(regular, F.coalesce("usage.amount", F.lit(0.0))).otherwise(0.0).alias("amount"),
        ).groupBy("month", *sku).agg(*[F.sum(x).alias(x) for x in ("rows", "net", "cost", "credits", "amount")])
    )
    both = sums.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("month", F.add_months("month", F.col("later")))
    both = both.where(F.col("month").between(F.add_months(F.lit(first), 1), F.lit(last))).groupBy("month", *sku).agg(*[
        F.coalesce(F.sum(F.when(F.col("later") == later, F.col(x))), F.lit(0)).alias(name + x)
        for later, name in ((0, ""), (1, "old_")) for x in ("rows", "net", "cost", "credits", "amount")
    ])
    now, before = F.col("rows") > 0, F.col("old_rows") > 0
    kept = now & before & (F.col("old_amount") > 0)
    change = F.col("cost") - F.col("old_cost")
    usage = F.col("old_cost").cast("double") / F.col("old_amount") * (F.col("amount") - F.col("old_amount"))
    total = lambda value, when=F.lit(True): F.sum(F.when(when, value).otherwise(F.lit(0)))
    parts = both.groupBy(*PAYER, "month").agg(
        total(F.col("old_net")).alias("old_net"), total(F.col("net")).alias("net"),
        total(F.col("cost"), now & ~before).alias("started"), total(-F.col("old_cost"), before & ~now).alias("ended"),
        total(change, kept).alias("kept"), total(usage, kept).alias("usage"), total(F.col("credits") - F.col("old_credits")).alias("credits"),
    )
    other = F.col("net") - F.col("old_net") - F.col("started") - F.col("ended") - F.col("kept") - F.col("credits")
    amount = lambda value, name: (F.round(value, 4).cast("double") + F.lit(0.0)).alias(name)  # adding 0 makes -0.0 a 0
    return parts.select(
        *PAYER, "month", amount(F.col("old_net"), "previous_net_cost"), amount(F.col("net"), "net_cost"),
        amount(F.col("started"), "started_cost"), amount(F.col("ended"), "ended_cost"), amount(F.col("usage"), "usage_change"),
        amount(F.col("kept").cast("double") - F.col("usage"), "price_change"), amount(F.col("credits"), "credit_change"), amount(other, "other_change"),
    )
