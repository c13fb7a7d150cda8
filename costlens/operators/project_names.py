"""Daily costs that a renamed project does not split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import utc_date
from costlens.operators.costs import summary_aggs, with_measures


def costs_under_current_names(billing: DataFrame) -> DataFrame:
    """Daily costs by service, project id and currency, all names of a project together.

    ``name_on_date`` is the project's name on its last line item up to the end of the day,
    whatever the service, and ``current_name`` the one on its last line item at all. Items
    without a start time or name tell no name; of names at one instant, the last in
    code-point order counts. Both are NULL without a project id.

    Each day's latest name is found in the same aggregate as its costs. A running maximum
    over the days then carries names forward, without joining dates to periods.
    """
    keys = ["usage_date", "service_description", "project_id", "currency"]
    named = F.struct(F.col("usage_start_time").alias("at"), F.col("project.name").alias("name"))
    items = with_measures(
        billing,
        usage_date=utc_date("usage_start_time"),
        service_description=F.col("service.description"),
        project_id=F.col("project.id"),
        currency=F.col("currency"),
        named=F.when(F.col("usage_start_time").isNotNull() & F.col("project.name").isNotNull(), named),
    )
    daily = items.groupBy(*keys).agg(F.max("named").alias("named"), *summary_aggs("total_gross_cost"))
    days = Window.partitionBy("project_id")
    so_far = days.orderBy(F.col("usage_date").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = lambda window: F.when(F.col("project_id").isNotNull(), F.max("named").over(window)["name"])
    return daily.select(
        *keys, latest(so_far).alias("name_on_date"), latest(days).alias("current_name"), "total_gross_cost", "total_credits", "net_cost"
    )
