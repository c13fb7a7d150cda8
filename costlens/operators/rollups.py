"""Every subtotal of the monthly bill in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import month_start, utc_date
from costlens.operators.costs import summary_aggs, with_measures

LEVELS = ["billing_account_id", "project_id", "service_description", "sku_description"]


def cost_rollup_levels(billing: DataFrame) -> DataFrame:
    """Gross cost, credits and net cost of each month and currency at five levels: the
    total (0), and by the first 1 to 4 columns of LEVELS.

    Columns below a row's level are NULL. A NULL in the data has its own row, which its
    level tells from a subtotal. Line items are added up once, by SKU; the subtotals are
    made of those sums.
    """
    keys = ["month", "currency", *LEVELS]
    items = with_measures(
        billing,
        month=month_start(utc_date("usage_start_time")),
        currency=F.col("currency"),
        billing_account_id=F.col("billing_account_id"),
        project_id=F.col("project.id"),
        service_description=F.col("service.description"),
        sku_description=F.col("sku.description"),
    )
    by_sku = items.groupBy(*keys).agg(F.sum("_gross").alias("_gross"), F.sum("_credits").alias("_credits"))
    sets = [[F.col(k) for k in keys[: 2 + level]] for level in range(len(LEVELS) + 1)]
    left_out = sum((F.grouping(c) for c in LEVELS[1:]), F.grouping(LEVELS[0]))
    sums = by_sku.groupingSets(sets, *keys).agg((len(LEVELS) - left_out).cast("int").alias("level"), *summary_aggs())
    return sums.select("month", "currency", "level", *LEVELS, "gross_cost", "total_credits", "net_cost")
