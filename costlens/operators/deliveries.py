"""Deliveries: of alerts to chat channels, and of billing files that replace earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.dates import utc_date
from costlens.functions.money import to_double
from costlens.operators.alerts import ALERT_KEYS
from costlens.operators.budgets import net_cost


def failed_alert_deliveries(sent: DataFrame) -> DataFrame:
    """Per channel and UTC day of posting: posts, delivered, failed and
    unconfigured posts, distinct alerted series-days, and repeat posts of a
    series-day first posted on an earlier day (in any channel).

    The first posting day of a series-day is a window over that series-day's
    posts (a handful of rows each).
    """
    rows = sent.select(
        "channel",
        utc_date("sent_at").alias("sent_date"),
        "delivery_status",
        *ALERT_KEYS,
    )
    first_day = F.min("sent_date").over(Window.partitionBy(*ALERT_KEYS))
    rows = rows.withColumn("_repeat", F.col("sent_date") > first_day)
    status = F.col("delivery_status")
    return rows.groupBy("channel", "sent_date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(status == "delivered", 1)).alias("delivered"),
        F.count(F.when(status == "failed", 1)).alias("failed"),
        F.count(F.when(status == "not_configured", 1)).alias("not_configured"),
        F.count_distinct(F.struct(*ALERT_KEYS)).alias("distinct_alerts"),
        F.count(F.when(F.col("_repeat"), 1)).alias("repeat_posts"),
    )


def undelivered_alerts(sent: DataFrame) -> DataFrame:
    """Alerted series-days none of whose posts was delivered, to be resent, with
    the post count, last posting time and the status of the last post (ties on
    time broken by the greatest alert id)."""
    return (
        sent.groupBy(*ALERT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("delivery_status") == "delivered", 1)).alias("_delivered"),
            F.max("sent_at").alias("last_sent_at"),
            F.max_by("delivery_status", F.struct("sent_at", "alert_id")).alias("last_status"),
        )
        .where(F.col("_delivered") == 0)
        .drop("_delivered")
    )


def redelivery_restatements(parsed: DataFrame) -> DataFrame:
    """What each redelivered billing file changes against the delivery before it, by
    day, project, service and currency, from parsed landed lines.

    Every delivery counts once as the new one and once as the previous one of its
    successor, so one aggregation compares them. Only good lines are summed, but a
    delivery of bad lines alone still replaces the earlier one.
    """
    in_time = Window.partitionBy("file_name").orderBy("arrived_at")  # one row for each delivery
    deliveries = parsed.select("file_name", "arrived_at").distinct().withColumns(
        {"first": F.row_number().over(in_time) == 1, "next": F.lead("arrived_at").over(in_time)}
    )
    keys = {
        "usage_date": F.col("usage_date"), "project_id": F.col("project.id"),
        "service_description": F.col("service.description"), "currency": F.col("currency"),
    }
    sums = parsed.where("line_status = 'good'").select(
        "file_name", "arrived_at", *[c.alias(name) for name, c in keys.items()], net_cost().alias("net")
    ).groupBy("file_name", "arrived_at", *keys).agg(F.count("*").alias("n"), F.sum("net").alias("net"))
    sides = F.array(
        F.struct(F.when(~F.col("first"), F.col("arrived_at")).alias("at"), F.lit(True).alias("now")),
        F.struct(F.col("next").alias("at"), F.lit(False).alias("now")),
    )
    each = sums.join(deliveries, ["file_name", "arrived_at"]).select("file_name", *keys, "n", "net", F.inline(sides)).where("at is not null")
    side = lambda now, name: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(name))), F.lit(0))
    compared = each.groupBy("file_name", F.col("at").alias("arrived_at"), *keys).agg(
        side(False, "n").alias("previous_lines"), side(True, "n").alias("lines"),
        F.round(side(False, "net"), 4).alias("before"), F.round(side(True, "net"), 4).alias("after"),
    )
    return compared.where("previous_lines <> lines or before <> after").select(
        "file_name", "arrived_at", *keys, "previous_lines", "lines", to_double(F.col("before")).alias("previous_net_cost"),
        to_double(F.col("after")).alias("net_cost"), to_double(F.col("after") - F.col("before")).alias("net_cost_change"),
    )
