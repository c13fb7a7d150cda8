"""Spend against budgets.

A budget covers one month, one currency and an account, a project, both or
neither. Daily costs are summed once for each of these four scopes, so budgets
meet their costs in an equality join, however many budgets there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.billing import credit_total
from costlens.functions.dates import utc_date
from costlens.functions.money import MONEY, MONEY_SUM, money, round_div, to_double


def net_cost(cost: Column | str = "cost", credits: Column | str = "credits") -> Column:
    """A line item's cost and credits together; a NULL cost counts as 0."""
    return F.coalesce(money(cost), F.lit(0).cast(MONEY)) + credit_total(credits)


def _scoped_costs(billing: DataFrame) -> DataFrame:
    """Net cost by day and currency for every account, project, pair of both, and in total."""
    daily = billing.select(
        "billing_account_id", F.col("project.id").alias("project_id"), "currency",
        utc_date("usage_start_time").alias("usage_date"), net_cost().alias("net"),
    ).groupBy("billing_account_id", "project_id", "currency", "usage_date").agg(F.sum("net").alias("net"))
    nothing = F.lit(None).cast("string")
    scopes = [
        F.struct(
            F.lit(account).alias("by_account"), F.lit(project).alias("by_project"),
            (F.col("billing_account_id") if account else nothing).alias("account"),
            (F.col("project_id") if project else nothing).alias("project"),
        )
        for account in (True, False) for project in (True, False)
    ]
    each = daily.select("currency", "usage_date", "net", F.inline(F.array(*scopes)))
    return each.groupBy("by_account", "by_project", "account", "project", "currency", "usage_date").agg(
        F.sum("net").cast(MONEY_SUM).alias("net")
    )


def cost_to_date(billing: DataFrame, budgets: DataFrame) -> DataFrame:
    """Each budget on each day of its month, with the exact ``spent`` so far, to 4 places."""
    first = F.trunc("month", "month")
    days = budgets.select(
        "budget_id", "amount", F.col("currency").alias("of_currency"), F.last_day("month").alias("last"),
        F.col("billing_account_id").alias("of_account"), F.col("project_id").alias("of_project"),
        F.explode(F.sequence(first, F.last_day("month"))).alias("day"),
    )
    costs = _scoped_costs(billing)
    covered = (
        (F.col("day") == F.col("usage_date")) & (F.col("of_currency") == F.col("currency"))
        & (F.col("of_account").isNotNull() == F.col("by_account")) & F.col("of_account").eqNullSafe(F.col("account"))
        & (F.col("of_project").isNotNull() == F.col("by_project")) & F.col("of_project").eqNullSafe(F.col("project"))
    )
    so_far = Window.partitionBy("budget_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.round(F.coalesce(F.sum("net").over(so_far), F.lit(0).cast(MONEY_SUM)), 4)
    return days.join(costs, covered, "left").select("budget_id", F.col("day").alias("usage_date"), "last", "amount", spent.cast(MONEY).alias("spent"))


def budget_burn_daily(billing: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spend so far on each day of each budget's month, its share of the budget
    (NULL for a budget of 0), and the month's cost at this pace."""
    projected = round_div(F.col("spent") * F.dayofmonth("last"), F.dayofmonth("usage_date").cast(MONEY), 4)
    return cost_to_date(billing, budgets).select(
        "budget_id", "usage_date", to_double(F.col("spent")).alias("cost_to_date"),
        to_double(round_div(F.col("spent"), money("amount"), 4)).alias("spent_share"), to_double(projected).alias("projected_cost"),
    )


def budget_thresholds_reached(billing: DataFrame, budgets: DataFrame, percents: Sequence[int] = (50, 90, 100)) -> DataFrame:
    """One row for each budget and threshold that its spend has reached, with the
    first day on which it did, the spend of that day and a JSON ``message``.

    Later credits don't undo a threshold. Budgets of 0 or less have none.
    """
    each = cost_to_date(billing, budgets).where("amount > 0").withColumn("threshold_percent", F.explode(F.lit(list(percents))))
    reached = each.where(F.col("spent") * 100 >= money("amount") * F.col("threshold_percent"))
    first = reached.groupBy("budget_id", "threshold_percent").agg(
        F.min("usage_date").alias("crossed_on"), to_double(F.min_by("spent", "usage_date")).alias("cost_to_date"), F.first("amount").alias("amount")
    )
    text = F.format_string("Budget %d has reached %d percent", "budget_id", "threshold_percent")
    return first.withColumn("message", F.to_json(F.struct(text.alias("text"), *first.columns)))
