"""Cost summaries: gross cost, credits and net cost per group.

All of them share one shape: a narrow projection of exact decimal measures per
line item, then one hash aggregate with a partial (map-side) step, so the
shuffle moves one partial row per group per task rather than line items. A hot
key (one project holding a third of all rows) is pre-aggregated on every task
before the shuffle and costs one row per task after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.billing import credit_total
from costlens.functions.dates import month_start, utc_date
from costlens.functions.money import AMOUNT4, money, round_div, to_double
from costlens.operators.line_items import DEFAULT_RULES, AllocationRule, allocation_columns


def _r4(c: Column) -> Column:
    return F.round(c, 4)


def summary_aggs(
    gross: str = "gross_cost", credits: str = "total_credits", net: str | None = "net_cost"
) -> list[Column]:
    """Aggregates over rows carrying decimal ``_gross`` and ``_credits``.

    Gross is the sum of non-NULL costs (NULL when all are NULL), credits the
    sum of credit totals, and net is ``sum(gross) + sum(credits)`` rounded once
    (NULL when gross is NULL). Each is rounded to 4 places, halves away from
    zero, and published as double.
    """
    g = F.sum("_gross")
    c = F.sum("_credits")
    out = [to_double(_r4(g)).alias(gross), to_double(_r4(c)).alias(credits)]
    if net:
        out.append(to_double(_r4(g + c)).alias(net))
    return out


def with_measures(billing: DataFrame, **extra: Column) -> DataFrame:
    """Billing rows reduced to the requested key columns and exact measures."""
    cols = {name: c for name, c in extra.items()}
    return billing.select(
        *[c.alias(name) for name, c in cols.items()],
        money("cost").alias("_gross"),
        credit_total("credits").alias("_credits"),
    )


def cost_summary(
    items: DataFrame,
    keys: Sequence[str],
    gross: str = "gross_cost",
    credits: str = "total_credits",
    net: str | None = "net_cost",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Gross, credits and net per group of ``keys`` over rows with ``_gross``/``_credits``."""
    return items.groupBy(*keys).agg(*extra_aggs, *summary_aggs(gross, credits, net))


def daily_cost_by_service(billing: DataFrame) -> DataFrame:
    """The daily cost view: gross cost, credits and net cost per UTC usage day,
    service, project id, project name and currency.

    NULL keys form their own groups; every cost type is summed and credits
    (negative) are added. The view is unsorted so that anything stacked on it
    (the anomaly window) does not pay for a sort; use :func:`newest_first` last.
    """
    items = with_measures(
        billing,
        usage_date=utc_date("usage_start_time"),
        service_description=F.col("service.description"),
        project_id=F.col("project.id"),
        project_name=F.col("project.name"),
        currency=F.col("currency"),
    )
    keys = ["usage_date", "service_description", "project_id", "project_name", "currency"]
    return cost_summary(items, keys, gross="total_gross_cost")


def cost_by_project_and_env(billing: DataFrame, rules: Sequence[AllocationRule] = DEFAULT_RULES) -> DataFrame:
    """The governance view: daily cost per project and service, allocated to the
    dimensions of ``rules`` (by default environment, cost centre and management
    tool) from resource labels.

    It has no currency key, so amounts in different currencies are added
    together, as the view has always done.
    """
    alloc = allocation_columns(rules)
    items = with_measures(
        billing,
        usage_date=utc_date("usage_start_time"),
        project_id=F.col("project.id"),
        project_name=F.col("project.name"),
        service_description=F.col("service.description"),
        **alloc,
    )
    keys = ["usage_date", "project_id", "project_name", "service_description", *alloc.keys()]
    return cost_summary(items, keys, gross="gross_cost")


def monthly_cost_by_project_service(billing: DataFrame) -> DataFrame:
    """Monthly gross cost, credits and net cost per project, service and currency."""
    items = with_measures(
        billing,
        month=month_start(utc_date("usage_start_time")),
        project_id=F.col("project.id"),
        service_description=F.col("service.description"),
        currency=F.col("currency"),
    )
    return cost_summary(items, ["month", "project_id", "service_description", "currency"])


def cost_by_sku_daily(billing: DataFrame) -> DataFrame:
    """Daily cost per priced SKU with its line-item count."""
    items = with_measures(
        billing,
        usage_date=utc_date("usage_start_time"),
        service_description=F.col("service.description"),
        sku_id=F.col("sku.id"),
        sku_description=F.col("sku.description"),
        currency=F.col("currency"),
    )
    keys = ["usage_date", "service_description", "sku_id", "sku_description", "currency"]
    return cost_summary(items, keys, extra_aggs=[F.count(F.lit(1)).alias("line_items")])


def cost_by_billing_account(billing: DataFrame) -> DataFrame:
    """Monthly cost per billing account and currency with its count of projects."""
    items = with_measures(
        billing,
        billing_account_id=F.col("billing_account_id"),
        month=month_start(utc_date("usage_start_time")),
        currency=F.col("currency"),
        project_id=F.col("project.id"),
    )
    return cost_summary(
        items,
        ["billing_account_id", "month", "currency"],
        extra_aggs=[F.count_distinct("project_id").alias("projects")],
    )


def cost_by_cost_type(billing: DataFrame) -> DataFrame:
    """Daily cost split by cost type (regular, tax, adjustment, rounding) per currency."""
    items = with_measures(
        billing,
        usage_date=utc_date("usage_start_time"),
        cost_type=F.col("cost_type"),
        currency=F.col("currency"),
    )
    return cost_summary(
        items, ["usage_date", "cost_type", "currency"], extra_aggs=[F.count(F.lit(1)).alias("line_items")]
    )


def cost_by_label(billing: DataFrame, key: str = "team", default: str = "unallocated") -> DataFrame:
    """Monthly showback by the value of any resource label key (first match wins)."""
    from costlens.functions.billing import first_label_value

    items = with_measures(
        billing,
        month=month_start(utc_date("usage_start_time")),
        label_value=first_label_value("labels", [key], default),
        currency=F.col("currency"),
    )
    return cost_summary(items, ["month", "label_value", "currency"])


def cost_center_chargeback_monthly(billing: DataFrame, rules: Sequence[AllocationRule] = DEFAULT_RULES) -> DataFrame:
    """Monthly net cost per cost centre, project and currency."""
    alloc = allocation_columns([r for r in rules if r.dimension == "cost_center"])
    items = with_measures(
        billing,
        month=month_start(utc_date("usage_start_time")),
        cost_center=alloc["cost_center"],
        project_id=F.col("project.id"),
        currency=F.col("currency"),
    )
    return cost_summary(items, ["month", "cost_center", "project_id", "currency"])


def credit_savings_by_type(billing: DataFrame) -> DataFrame:
    """Savings from credits per month, credit type and currency.

    Credit entries are exploded, but only the entry's type and amount travel
    with the row's month and currency: a row's cost is never repeated. The
    number of rows having an entry of a type is counted with a per-row
    pre-aggregation, so no distinct count over line-item ids is needed.
    """
    entries = billing.select(
        month_start(utc_date("usage_start_time")).alias("month"),
        F.col("currency"),
        F.transform(
            F.col("credits"), lambda e: F.struct(e.getField("type").alias("type"), e.getField("amount").alias("amount"))
        ).alias("_entries"),
    ).where(F.size("_entries") > 0)
    # One record per row and credit type: that type's entries of the row.
    per_type = F.transform(
        F.array_distinct(F.transform("_entries", lambda e: e.getField("type"))),
        lambda t: F.struct(
            t.alias("credit_type"),
            F.filter("_entries", lambda e: e.getField("type").eqNullSafe(t)).alias("es"),
        ),
    )
    zero = F.lit(0).cast("decimal(38,6)")
    per_row = entries.select("month", "currency", F.inline(per_type)).select(
        "month",
        "currency",
        "credit_type",
        F.aggregate(
            F.col("es"), zero, lambda a, e: (a + F.coalesce(money(e.getField("amount")), zero)).cast("decimal(38,6)")
        ).alias("amount"),
        F.size("es").cast("bigint").alias("n"),
        F.exists("es", lambda e: e.getField("amount").isNotNull()).alias("has_amount"),
    )
    return per_row.groupBy("month", "credit_type", "currency").agg(
        to_double(F.round(F.sum(F.when(F.col("has_amount"), F.col("amount"))), 4)).alias("credit_amount"),
        F.sum("n").alias("entries"),
        F.count(F.lit(1)).alias("line_items"),
    )


def credit_coverage_by_project(billing: DataFrame) -> DataFrame:
    """Share of each project's monthly gross cost covered by each credit type.

    Each line item gives one record for its cost and one for each credit, so one
    partially aggregated group-by over one scan sums both. A window over those few
    sums then sets each credit beside its gross cost. ``coverage_pct`` is
    ``-100 * credit_amount / gross_cost`` on the rounded values, to 2 places; NULL
    when gross is NULL or 0.
    """
    keys = ["month", "project_id", "currency"]
    record = lambda is_cost, kind, amount: F.struct(F.lit(is_cost).alias("is_cost"), kind.alias("credit_type"), amount.alias("amount"))
    records = F.concat(
        F.array(record(True, F.lit(None).cast("string"), F.col("cost"))),
        F.coalesce(F.transform("credits", lambda e: record(False, e.getField("type"), e.getField("amount"))), F.array()),
    )
    rows = billing.select(
        month_start(utc_date("usage_start_time")).alias("month"), F.col("project.id").alias("project_id"), "currency", F.inline(records)
    )
    sums = rows.groupBy(*keys, "is_cost", "credit_type").agg(F.round(F.sum(money("amount")), 4).alias("_sum"))
    gross = F.max(F.when(F.col("is_cost"), F.col("_sum"))).over(Window.partitionBy(*keys))
    return sums.withColumn("_gross", gross).where(~F.col("is_cost")).select(
        *keys,
        "credit_type",
        to_double(F.col("_gross")).alias("gross_cost"),
        to_double(F.col("_sum")).alias("credit_amount"),
        to_double(round_div(-100 * F.col("_sum"), F.col("_gross"), 2)).alias("coverage_pct"),
    )


def effective_discount_rate(billing: DataFrame) -> DataFrame:
    """Share of gross cost removed by credits, per service and currency.

    ``discount_pct`` is ``-100 * credits / gross`` on the rounded values, to 2
    places; positive means savings.
    """
    items = with_measures(billing, service_description=F.col("service.description"), currency=F.col("currency"))
    g = F.round(F.sum("_gross"), 4)
    c = F.round(F.sum("_credits"), 4)
    return items.groupBy("service_description", "currency").agg(
        to_double(g).alias("gross_cost"),
        to_double(c).alias("total_credits"),
        to_double(round_div(-100 * c, g, 2)).alias("discount_pct"),
    )


def unit_cost_by_sku(billing: DataFrame) -> DataFrame:
    """Monthly usage quantity, cost and cost per usage unit of each SKU (regular usage only)."""
    items = billing.where(F.col("cost_type") == "regular").select(
        month_start(utc_date("usage_start_time")).alias("month"),
        F.col("sku.id").alias("sku_id"),
        F.col("sku.description").alias("sku_description"),
        F.col("usage.unit").alias("usage_unit"),
        F.col("currency"),
        money("cost").alias("_gross"),
        F.col("usage.amount").cast("decimal(26,12)").alias("_usage"),  # quantities can be far below a millionth
    )
    u = F.sum("_usage")
    g = F.sum("_gross")
    return items.groupBy("month", "sku_id", "sku_description", "usage_unit", "currency").agg(
        to_double(u).alias("usage_amount"),
        to_double(F.round(g, 4)).alias("gross_cost"),
        to_double(round_div(g, u, 8, scale=12)).alias("unit_cost"),
    )


def sku_unit_price_changes(unit_costs: DataFrame, min_change_pct: float = 10.0) -> DataFrame:
    """SKUs whose unit cost moved by at least ``min_change_pct`` percent from the
    previous calendar month, to tell price changes from usage growth.

    Input: :func:`unit_cost_by_sku`. A SKU series is (sku_id, sku_description,
    usage_unit, currency); the previous value is taken with ``lag`` over the
    series' monthly rows (one shuffle of a few rows per SKU) and kept only when
    it is exactly the month before.
    """
    keys = ["sku_id", "sku_description", "usage_unit", "currency"]
    w = Window.partitionBy(*keys).orderBy("month")
    # Narrow enough that subtracting and scaling by 100 keep all eight places
    # (Spark trims the scale of results wider than 38 digits).
    unit = F.col("unit_cost").cast("decimal(28,8)")
    prev = F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag(unit).over(w))
    rows = unit_costs.select("month", *keys, unit.alias("_unit"), prev.alias("_prev"))
    change = round_div(100 * (F.col("_unit") - F.col("_prev")), F.col("_prev"), 2, scale=8)
    out = rows.select(
        "month",
        *keys,
        to_double(F.col("_unit")).alias("unit_cost"),
        to_double(F.col("_prev")).alias("prev_unit_cost"),
        to_double(change).alias("change_pct"),
    )
    return out.where(F.abs(F.col("change_pct")) >= F.lit(min_change_pct))


def newest_first(df: DataFrame, by: str = "net_cost") -> DataFrame:
    """Presentation order of the views: date descending, then ``by`` descending, NULLs last.

    Apply it as the last step only: a sort under a window is kept by the
    optimizer, with its shuffle.
    """
    return df.orderBy(F.col("usage_date").desc_nulls_last(), F.col(by).desc_nulls_last())


def sum_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Exact sums of published four-place measures per group (NULLs skipped).

    The measures are read back as four-place decimals, so the sums are exact.
    """
    return df.groupBy(*keys).agg(
        *[to_double(F.sum(F.col(m).cast(AMOUNT4))).alias(m) for m in measures]
    )
