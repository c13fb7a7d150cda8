"""Alert tables: severity, message fields, chat payloads, run summary and
de-duplication against the log of alerts already sent.

Messages are built as columns for any number of anomalies, so nothing is
formatted row by row in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import utc_iso_text
from costlens.functions.text import fixed_decimals
from costlens.operators.anomalies import ALERT_COLUMNS, severity

# Chat embed colours: red for a critical rise, yellow otherwise.
RED = 15158332
YELLOW = 15844367

ALERT_KEYS = ["usage_date", "project_id", "project_name", "service_description"]


@dataclass(frozen=True)
class MessageStyle:
    """Wording and sender of alert messages; all of it is free text."""

    username: str = "Cost Watch"
    avatar_url: str = ""
    title: str = "Cost anomaly detected"
    description: str = "A daily cost rose well above its trailing average."
    footer: str = "costlens anomaly alerts"
    currency: str = "USD"
    field_names: tuple[str, ...] = (
        "Date",
        "Project",
        "Service",
        "Cost of the day",
        "Average of the previous 7 rows",
        "Change",
    )


def alert_severity(alerts: DataFrame, critical_pct: float = 200.0) -> DataFrame:
    """Adds ``severity`` (red above ``critical_pct``, strictly; else yellow) and
    the chat ``color`` code."""
    sev = severity(F.col("percentage_increase"), critical_pct)
    return alerts.withColumns(
        {
            "severity": sev,
            "color": F.when(sev == "red", F.lit(RED)).otherwise(F.lit(YELLOW)).cast("int"),
        }
    )


def field_texts(currency: str = "USD") -> dict[str, Column]:
    """The six display values of a message, in order."""
    return {
        "date_text": F.date_format("usage_date", "yyyy-MM-dd"),
        "project_text": F.concat(F.lit("`"), F.col("project_id"), F.lit("`")),
        "service_text": F.col("service_description"),
        "cost_text": F.concat(F.lit("**$"), fixed_decimals("net_cost", 2), F.lit(f" {currency}**")),
        "baseline_text": F.concat(F.lit("$"), fixed_decimals("avg_cost_past_7_days", 2), F.lit(f" {currency}")),
        "change_text": F.concat(F.lit("**+"), fixed_decimals("percentage_increase", 1), F.lit("%**")),
    }


def alert_fields(alerts: DataFrame, currency: str = "USD") -> DataFrame:
    """The six display values shown in each alert message."""
    return alerts.select(
        "usage_date", "project_id", "service_description",
        *[c.alias(n) for n, c in field_texts(currency).items()],
    )


def message_column(
    style: MessageStyle = MessageStyle(), sent_at: Column | None = None, critical_pct: float = 200.0
) -> Column:
    """One chat webhook JSON message per alert row."""
    sent_at = F.current_timestamp() if sent_at is None else sent_at
    texts = list(field_texts(style.currency).values())
    fields = F.array(
        *[
            F.struct(F.lit(name).alias("name"), value.alias("value"), F.lit(True).alias("inline"))
            for name, value in zip(style.field_names, texts)
        ]
    )
    color = F.when(F.col("percentage_increase") > F.lit(critical_pct), F.lit(RED)).otherwise(F.lit(YELLOW))
    embed = F.struct(
        F.lit(style.title).alias("title"),
        F.lit(style.description).alias("description"),
        color.alias("color"),
        fields.alias("fields"),
        F.struct(F.lit(style.footer).alias("text")).alias("footer"),
        utc_iso_text(sent_at).alias("timestamp"),
    )
    payload = F.struct(
        F.lit(style.username).alias("username"),
        F.lit(style.avatar_url).alias("avatar_url"),
        F.array(embed).alias("embeds"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def alert_payloads(
    alerts: DataFrame, sent_at: Column | None = None, style: MessageStyle = MessageStyle()
) -> DataFrame:
    """One webhook JSON message (``payload``) per alert, with its four keys."""
    return alerts.select(*ALERT_KEYS, message_column(style, sent_at).alias("payload"))


def alert_summary(latest: DataFrame) -> DataFrame:
    """Exactly one status row for an alert run over the reported (top-k) alerts.

    ``ok`` with count 0 and an empty list when nothing is reported, else
    ``alert_triggered`` with the count and the details. The input is the top-k
    of :func:`latest_anomalies`, so the collected list is bounded by k.
    """
    detail = F.struct(*[F.col(c) for c in ALERT_COLUMNS])
    agg = latest.agg(
        F.count(F.lit(1)).alias("anomalies_count"),
        F.collect_list(detail).alias("_details"),
    )

    details = F.array_sort(
        F.col("_details"),
        lambda a, b: _compare_details(a, b),
    )
    return agg.select(
        F.when(F.col("anomalies_count") == 0, F.lit("ok")).otherwise(F.lit("alert_triggered")).alias("status"),
        F.col("anomalies_count").cast("bigint").alias("anomalies_count"),
        details.alias("details"),
    )


def _cmp(x: Column, y: Column, descending: bool) -> Column:
    """-1/0/1 comparison with NULLs last in either direction."""
    lt = F.lit(1) if descending else F.lit(-1)
    gt = F.lit(-1) if descending else F.lit(1)
    return (
        F.when(x.isNull() & y.isNull(), F.lit(0))
        .when(x.isNull(), F.lit(1))
        .when(y.isNull(), F.lit(-1))
        .when(x < y, lt)
        .when(x > y, gt)
        .otherwise(F.lit(0))
    )


def _compare_details(a: Column, b: Column) -> Column:
    keys = [
        ("usage_date", True),
        ("project_id", False),
        ("service_description", False),
        ("project_name", False),
        ("net_cost", True),
    ]
    out = F.lit(0)
    for name, desc in reversed(keys):
        c = _cmp(a.getField(name), b.getField(name), desc)
        out = F.when(c != 0, c).otherwise(out)
    return out


def new_alerts(flagged: DataFrame, sent: DataFrame) -> DataFrame:
    """Flagged rows not already posted: a left anti join on the four alert keys
    with NULL matching NULL.

    The sent log is first reduced to its distinct keys (a partial aggregate), so
    a series-day posted many times matches once and flagged rows are never
    repeated. Both sides are shuffled on the keys; adaptive execution turns the
    join into a broadcast when the reduced log is small.
    """
    posted = sent.select(*ALERT_KEYS).distinct()
    cond = [flagged[k].eqNullSafe(posted[k]) for k in ALERT_KEYS]
    return flagged.join(posted, cond, "left_anti")
