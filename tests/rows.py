"""Builders for small billing inputs written by the tests themselves.

All content is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from costlens.sources.schema import BILLING_SCHEMA, RESOURCE_PREFIX

UTC = dt.timezone.utc
SCHEMA = T.StructType(BILLING_SCHEMA.fields + [T.StructField("source_table", T.StringType())])


def ts(text: str) -> dt.datetime:
    """An ISO-8601 instant as an aware datetime."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def item(
    cost=10.0,
    start="2026-01-01T10:00:00Z",
    project=("p1", "Project One"),
    service="Compute",
    sku=("sku-1", "Cores"),
    currency="USD",
    credits=(),
    labels=(),
    project_labels=(("environment", "production"),),
    account="ACCT-1",
    source=RESOURCE_PREFIX + "ACCT_1",
    export_lag_hours=5,
    cost_type="regular",
    usage=(1.0, "seconds", "hour"),
) -> tuple:
    s = ts(start) if start is not None else None
    e = s + dt.timedelta(hours=1) if s is not None else None
    x = e + dt.timedelta(hours=export_lag_hours) if e is not None else None
    proj = None
    if project is not None:
        proj = (project[0], project[1], [(k, v) for k, v in project_labels] if project_labels is not None else None)
    creds = None
    if credits is not None:
        creds = [("c", t, a, "credit") for t, a in credits] if credits and isinstance(credits[0], tuple) else [
            ("c", "DISCOUNT", a, "credit") for a in credits
        ]
    labs = None if labels is None else [(k, v) for k, v in labels]
    cost = float(cost) if cost is not None else None
    if creds:
        creds = [(n, t, float(a) if a is not None else None, f) for n, t, a, f in creds]
    return (
        account,
        ("svc-" + service, service) if service is not None else None,
        sku,
        s,
        e,
        proj,
        labs,
        cost,
        currency,
        usage,
        creds,
        x,
        cost_type,
        source,
    )


def billing(spark: SparkSession, items: list[tuple]) -> DataFrame:
    return spark.createDataFrame(items, SCHEMA)


def series(spark: SparkSession, nets: list, start: str = "2026-01-01", gap_days: list[int] | None = None) -> DataFrame:
    """One (project, service) series of line items whose daily net costs are ``nets``."""
    day = dt.date.fromisoformat(start)
    rows = []
    for i, net in enumerate(nets):
        if gap_days and i < len(gap_days):
            day = day + dt.timedelta(days=gap_days[i])
        rows.append(item(cost=net, start=f"{day.isoformat()}T10:00:00Z"))
        day = day + dt.timedelta(days=1)
    return billing(spark, rows)
