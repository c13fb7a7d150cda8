"""Data-quality checks on billing exports, landed files and daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.billing import credit_total
from costlens.functions.dates import utc_date
from costlens.functions.money import money, round_div, to_double
from costlens.sources.schema import RESOURCE_PREFIX, STANDARD_PREFIX
from costlens.operators.anomalies import SERIES


def duplicate_line_items(billing: DataFrame) -> DataFrame:
    """Rows exported more than once into the same export table, with their copy count.

    Copies are rows equal in all columns (nested values compared element by
    element, NULL equal to NULL); a row repeated in another export table differs in
    ``source_table`` and is not a copy. Copies have equal hashes, so rows are counted by
    hash first, and only those whose hash occurs again are grouped and compared whole.
    """
    cols = billing.columns
    hashed = billing.withColumn("_hash", F.xxhash64(*cols))
    again = hashed.groupBy("_hash").agg(F.count("*").alias("_rows")).where("_rows > 1").select("_hash")
    candidates = hashed.join(again, "_hash", "left_semi")
    counted = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return counted.select(
        "billing_account_id",
        "source_table",
        F.col("project.id").alias("project_id"),
        F.col("sku.id").alias("sku_id"),
        "usage_start_time",
        "cost",
        "export_time",
        "copies",
    )


def export_freshness(billing: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """How current each export table of each account is: rows, usage-date span,
    last export time and rows exported over ``late_after_hours`` after usage end."""
    late = F.col("export_time") > F.col("usage_end_time") + F.make_interval(hours=F.lit(late_after_hours))
    d = utc_date("usage_start_time")
    return billing.groupBy("source_table", "billing_account_id").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.min(d).alias("first_usage_date"),
        F.max(d).alias("last_usage_date"),
        F.max("export_time").alias("last_export_time"),
        F.count(F.when(late, 1)).alias("late_items"),
    )


def late_row_report(billing: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per usage day: rows, rows exported over ``late_after_hours`` after usage
    end, their gross cost, and the greatest export lag in hours."""
    lag_seconds = F.unix_micros("export_time") - F.unix_micros("usage_end_time")
    rows = billing.where(F.col("usage_start_time").isNotNull()).select(
        utc_date("usage_start_time").alias("usage_date"),
        lag_seconds.alias("_lag_us"),
        money("cost").alias("_gross"),
    )
    late = F.col("_lag_us") > F.lit(late_after_hours * 3600 * 1_000_000)
    return rows.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count(F.when(late, 1)).alias("late_items"),
        to_double(F.round(F.coalesce(F.sum(F.when(late, F.col("_gross"))), F.lit(0)), 4)).alias("late_gross_cost"),
        (F.max("_lag_us") / F.lit(3600 * 1_000_000)).cast("double").alias("max_lag_hours"),
    )


def shard_reconciliation(
    billing: DataFrame, resource_prefix: str = RESOURCE_PREFIX, standard_prefix: str = STANDARD_PREFIX
) -> DataFrame:
    """Gross cost per account, day and currency in the resource-level export
    against the standard export, and their difference (one aggregate with a
    conditional sum per export, not a join of two aggregates)."""
    is_res = F.col("source_table").startswith(resource_prefix)
    is_std = F.col("source_table").startswith(standard_prefix)
    rows = billing.where(is_res | is_std).select(
        "billing_account_id",
        utc_date("usage_start_time").alias("usage_date"),
        "currency",
        is_res.alias("_res"),
        money("cost").alias("_gross"),
    )
    res = F.round(F.coalesce(F.sum(F.when(F.col("_res"), F.col("_gross"))), F.lit(0)), 4)
    std = F.round(F.coalesce(F.sum(F.when(~F.col("_res"), F.col("_gross"))), F.lit(0)), 4)
    return rows.groupBy("billing_account_id", "usage_date", "currency").agg(
        to_double(res).alias("resource_gross"),
        to_double(std).alias("standard_gross"),
        to_double(res - std).alias("difference"),
    )


def project_rename_history(billing: DataFrame) -> DataFrame:
    """Projects seen under two or more names, with each name's first and last
    day and row count.

    One aggregate per (project, name), then the name count per project with a
    window over those few rows.
    """
    rows = billing.where(F.col("project.id").isNotNull() & F.col("project.name").isNotNull()).select(
        F.col("project.id").alias("project_id"),
        F.col("project.name").alias("project_name"),
        utc_date("usage_start_time").alias("_d"),
    )
    per_name = rows.groupBy("project_id", "project_name").agg(
        F.min("_d").alias("first_date"), F.max("_d").alias("last_date"), F.count(F.lit(1)).alias("line_items")
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("project_id"))
    return per_name.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


def multi_currency_series(billing: DataFrame) -> DataFrame:
    """Project and service series billed in two or more currencies, one row per currency."""
    rows = billing.where(F.col("currency").isNotNull()).select(
        F.col("project.id").alias("project_id"),
        F.col("service.description").alias("service_description"),
        "currency",
        utc_date("usage_start_time").alias("_d"),
        money("cost").alias("_gross"),
    )
    per_currency = rows.groupBy(*SERIES, "currency").agg(
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.count(F.lit(1)).alias("line_items"),
        to_double(F.round(F.sum("_gross"), 4)).alias("gross_cost"),
    )
    currencies = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    return per_currency.withColumn("_n", currencies).where(F.col("_n") >= 2).drop("_n")


def series_gap_report(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Per series: date span, active and missing days, the longest run of
    missing days, and rows whose ``rows``-th preceding row is dated more than
    ``rows`` days earlier (a row-count baseline stretching past a week)."""
    dated = daily.where(F.col("usage_date").isNotNull()).select(*SERIES, "usage_date")
    w = Window.partitionBy(*SERIES).orderBy("usage_date")
    back = F.lag("usage_date", rows).over(w)
    prev = F.lag("usage_date", 1).over(w)
    marked = dated.select(
        *SERIES,
        "usage_date",
        (F.coalesce(F.datediff("usage_date", back) > rows, F.lit(False))).alias("_stretched"),
        F.greatest(F.coalesce(F.datediff("usage_date", prev) - 1, F.lit(0)), F.lit(0)).alias("_gap"),
    )
    return marked.groupBy(*SERIES).agg(
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
        F.count_distinct("usage_date").alias("active_days"),
        (F.datediff(F.max("usage_date"), F.min("usage_date")) + 1 - F.count_distinct("usage_date"))
        .cast("bigint")
        .alias("missing_days"),
        F.max("_gap").cast("bigint").alias("longest_gap"),
        F.count(F.when(F.col("_stretched"), 1)).alias("stretched_rows"),
    )


def anomaly_sku_drilldown(flagged: DataFrame, billing: DataFrame) -> DataFrame:
    """For each flagged series-day, the SKUs behind its cost and each one's share.

    The billing rows are aggregated to (day, project, service, SKU) first, then
    semi-joined with the distinct flagged keys (NULL equal to NULL); both sides
    are aggregates, so the join moves at most one row per series-day-SKU.
    """
    keys = ["usage_date", "project_id", "project_name", "service_description"]
    per_sku = (
        billing.select(
            utc_date("usage_start_time").alias("usage_date"),
            F.col("project.id").alias("project_id"),
            F.col("project.name").alias("project_name"),
            F.col("service.description").alias("service_description"),
            F.col("sku.id").alias("sku_id"),
            F.col("sku.description").alias("sku_description"),
            money("cost").alias("_gross"),
            credit_total("credits").alias("_credits"),
        )
        .groupBy(*keys, "sku_id", "sku_description")
        .agg(F.round(F.sum("_gross") + F.sum("_credits"), 4).alias("_net"))
    )
    targets = flagged.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    cond = [per_sku[k].eqNullSafe(targets[f"_t_{k}"]) for k in keys]
    picked = per_sku.join(targets, cond, "left_semi")
    total = F.sum("_net").over(Window.partitionBy(*keys))
    share = round_div(100 * F.col("_net"), total, 2)
    return picked.select(
        *keys, "sku_id", "sku_description", to_double(F.col("_net")).alias("sku_net"), to_double(share).alias("share_pct")
    )
