"""Closing bills, what changed them, and commitments. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from costlens.operators.bills import bill_change_drivers, monthly_bills
from costlens.operators.commitments import hourly_commitment_advice
from costlens.sources.tables import resource_billing
from tests.rows import billing, item, ts


def _exported(spark, rows):
    """Billing of (cost, time of use, export time)."""
    made = [list(item(cost=cost, start=used)) for cost, used, _ in rows]
    for row, (_, _, exported) in zip(made, rows):
        row[-3] = exported and ts(exported)
    return billing(spark, [tuple(r) for r in made])


def test_late_charges_go_to_the_next_open_bill(spark):
    rows = [
        (1, "2026-01-31T23:00:00Z", "2026-02-05T11:00:00Z"),  # as the bill closes
        (2, "2026-01-31T23:00:00Z", "2026-02-05T11:00:01Z"),
        (4, "2026-01-10T00:00:00Z", "2026-04-20T00:00:00Z"),
        (8, "2026-01-10T00:00:00Z", None),
        (16, "2026-03-01T00:00:00Z", "2026-01-01T00:00:00Z"),  # exported before its use
        (32, None, "2026-01-01T00:00:00Z"),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found = {(str(r.bill_month)[:7], str(r.usage_month)[:7]): (r.line_items, r.net_cost) for r in monthly_bills(_exported(spark, rows)).collect()}
            assert found == {("2026-01", "2026-01"): (2, 9.0), ("2026-02", "2026-01"): (1, 2.0), ("2026-04", "2026-01"): (1, 4.0), ("2026-03", "2026-03"): (1, 16.0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_changes_of_a_bill_are_explained(spark):
    month = lambda n: f"2026-0{n}-10T00:00:00Z"
    made = lambda n, sku, cost, amount, **more: item(cost=cost, start=month(n), sku=(sku, sku), usage=(amount, "h", "h"), **more)
    rows = [
        made(1, "grew", 10, 5.0), made(2, "grew", 24, 8.0),  # at 2 each: 6 for usage, 8 for price
        made(1, "ended", 3, 1.0), made(2, "started", 7, 1.0, credits=[-2]),
        made(1, "free", 1, None), made(2, "free", 5, 1.0), made(2, "tax", 9, 1.0, cost_type="tax"),
        made(4, "other", 1, 1.0, project=("p2", "")),
    ]
    found = {(r.project_id, r.month.month): tuple(r)[4:] for r in bill_change_drivers(billing(spark, rows)).collect()}
    assert found == {
        ("p1", 2): (14.0, 43.0, 7.0, -3.0, 6.0, 8.0, -2.0, 13.0),
        ("p1", 3): (43.0, 0.0, 0.0, -36.0, 0.0, 0.0, 2.0, -9.0),
        ("p2", 4): (0.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    }
    assert bill_change_drivers(billing(spark, rows).where("false")).count() == 0


def test_parts_add_up_to_the_change(spark, sf001):
    parts = ["started_cost", "ended_cost", "usage_change", "price_change", "credit_change", "other_change"]
    gap = sum(map(F.col, parts), F.lit(0)) - F.col("net_cost") + F.col("previous_net_cost")
    n, worst = bill_change_drivers(resource_billing(spark, sf001)).agg(F.count("*"), F.max(F.abs(gap))).first()
    assert n and worst < 0.0005


def test_a_commitment_pays_off_only_if_most_hours_use_it(spark):
    hour = lambda n: f"2026-02-{1 + n // 24:02d}T{n % 24:02d}:30:00Z"
    busy = [item(cost=3 if n < 480 else 2, start=hour(n), account="busy") for n in range(600)]  # of 672 hours
    idle = [item(cost=9, start=hour(n), account="idle") for n in range(470)] + [item(cost=-5, start=hour(500), account="idle")]
    found = {r.billing_account_id: tuple(r)[2:] for r in hourly_commitment_advice(billing(spark, busy + idle), "2026-02", 1).collect()}
    # 70 % of 672 hours are 470.4: 480 hours cost 3, but only 470 cost 9.
    assert found == {"busy": (3.0, 1680.0, 1411.2, 0.1667), "idle": (0.0, 4230.0, 4230.0, None)}
