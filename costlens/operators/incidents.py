"""Flagged days joined into incidents, for cost reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.money import AMOUNT4, to_double
from costlens.operators.anomalies import SERIES


def anomaly_incidents(scored: DataFrame, sent: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """One row for each run of flagged days of a series that lie at most
    ``max_gap_days`` apart: its dates, its cost above the baseline, its worst day
    and when the first alert about it was delivered (NULL if none was)."""
    in_order = Window.partitionBy(*SERIES).orderBy("usage_date")
    flagged = scored.where("is_anomaly and usage_date is not null").select(
        *SERIES, "usage_date", F.col("cost_difference").cast(AMOUNT4).alias("extra"),
        F.date_diff("usage_date", F.lag("usage_date").over(in_order)).alias("gap"),
    )
    starts = F.col("gap").isNull() | (F.col("gap") > max_gap_days)
    incidents = flagged.withColumn("incident", F.sum(starts.cast("int")).over(in_order)).groupBy(*SERIES, "incident").agg(
        F.min("usage_date").alias("first_date"), F.max("usage_date").alias("last_date"),
        F.count_if(F.col("gap").isNull() | (F.col("gap") > 0)).alias("flagged_days"), to_double(F.sum("extra")).alias("extra_cost"),
        F.min_by("usage_date", F.struct(-F.col("extra"), "usage_date")).alias("worst_date"),
    )
    delivered = sent.where("delivery_status = 'delivered'").groupBy(
        F.col("project_id").alias("_project"), F.col("service_description").alias("_service"), F.col("usage_date").alias("_day")
    ).agg(F.min("sent_at").alias("sent_at"))
    about = (
        F.col("project_id").eqNullSafe(F.col("_project")) & F.col("service_description").eqNullSafe(F.col("_service"))
        & F.col("_day").between(F.col("first_date"), F.col("last_date"))
    )
    columns = [*SERIES, "first_date", "last_date", "flagged_days", "extra_cost", "worst_date"]
    return incidents.join(delivered, about, "left").groupBy(*columns).agg(F.min("sent_at").alias("first_alert_at"))
