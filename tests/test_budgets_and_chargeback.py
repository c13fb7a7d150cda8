"""Budgets, chargeback, forecast and redeliveries on small rows written out here."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from costlens.operators.budgets import budget_burn_daily
from costlens.operators.chargeback import full_cost_chargeback, off_hours_cost
from costlens.operators.deliveries import redelivery_restatements
from costlens.operators.forecast import net_cost_forecast
from costlens.plans import batch
from costlens.plans.duckdb_sql import all_sql
from costlens.sources.landing import parse_landing_lines
from tests.compare import duckdb_rows
from tests.rows import billing, item, ts

BUDGETS = "budget_id long, billing_account_id string, project_id string, month date, currency string, amount double"
JANUARY = dt.date(2026, 1, 1)


def _budgets(spark, *rows):
    return spark.createDataFrame([(*r[:3], JANUARY, "USD", float(r[3])) for r in rows], BUDGETS)


def test_budgets_cover_an_account_a_project_both_or_everything(spark):
    items = [
        item(40, "2026-01-02T00:00:00Z"), item(10, "2026-01-31T23:59:59Z", credits=[-5.0]), item(None, "2026-01-03T00:00:00Z"),
        item(7, "2026-01-05T00:00:00Z", project=None), item(3, "2026-01-05T00:00:00Z", account="ACCT-2"),
        item(99, "2026-02-01T00:00:00Z"), item(99, "2026-01-02T00:00:00Z", currency="EUR"),
    ]
    budgets = _budgets(spark, (1, None, "p1", 100), (2, "ACCT-1", None, 100), (3, "ACCT-2", "p1", 0), (4, None, None, 100), (5, None, "none", 1))
    rows = {(r.budget_id, r.usage_date.day): r for r in budget_burn_daily(billing(spark, items), budgets).collect()}
    assert len(rows) == 5 * 31
    assert [rows[n, 31].cost_to_date for n in (1, 2, 3, 4, 5)] == [48.0, 52.0, 3.0, 55.0, 0.0]
    assert all(rows[n, 31].projected_cost == rows[n, 31].cost_to_date for n in range(1, 6))
    assert (rows[1, 1].cost_to_date, rows[1, 2].cost_to_date, rows[1, 2].projected_cost, rows[1, 2].spent_share) == (0.0, 40.0, 620.0, 0.4)
    assert rows[3, 31].spent_share is None


def test_charges_add_up_to_the_bill(spark):
    centre = lambda cost, name, **more: item(cost, labels=[("cc", name)] if name else (), **more)
    items = [
        centre(10, "a"), centre(10, "b"), centre(10, "c"), centre(-4, "d"), centre(1, None),
        centre(5, None, account="ACCT-2"), centre(-1, "a", account="ACCT-2"), centre(2e14, "a", account="ACCT-3"), centre(3e14, None, account="ACCT-3"),
    ]
    got = {(r.billing_account_id, r.cost_center): (r.direct_cost, r.shared_cost, r.total_cost) for r in full_cost_chargeback(billing(spark, items)).collect()}
    assert got == {
        ("ACCT-1", "a"): (10.0, 0.3334, 10.3334), ("ACCT-1", "b"): (10.0, 0.3333, 10.3333), ("ACCT-1", "c"): (10.0, 0.3333, 10.3333),
        ("ACCT-1", "d"): (-4.0, 0.0, -4.0), ("ACCT-2", "unallocated"): (5.0, 0.0, 5.0), ("ACCT-2", "a"): (-1.0, 0.0, -1.0),
        ("ACCT-3", "a"): (2e14, 3e14, 5e14),
    }


def test_off_hours_follow_the_local_clock(spark):
    # Friday 2 January 2026 in São Paulo, three hours behind UTC.
    times = {"2026-01-02T10:59:59Z": 1, "2026-01-02T11:00:00Z": 2, "2026-01-02T20:59:59Z": 4, "2026-01-02T21:00:00Z": 8, "2026-01-03T15:00:00Z": 16, "2026-01-05T02:00:00Z": 32}
    row = off_hours_cost(billing(spark, [item(c, t) for t, c in times.items()])).first()
    assert (row.gross_cost, row.off_hours_cost, row.off_hours_share) == (63.0, 57.0, 0.9048)


def test_forecast_ignores_the_month_it_covers(spark):
    may = [item(10, f"2026-05-{d:02d}T05:00:00Z") for d in range(1, 32)] + [item(500, "2026-05-06T05:00:00Z")]
    june = [item(70, "2026-06-02T05:00:00Z"), item(5, "2026-06-02T05:00:00Z", project=("new", "New"))]
    got = net_cost_forecast(billing(spark, may + june)).collect()
    assert len(got) == 30 and {r.forecast_cost for r in got} == {10.0} and sum(r.actual_cost for r in got) == 70.0
    assert {(r.usage_date, r.forecast_cost) for r in net_cost_forecast(billing(spark, may)).collect()} == {(r.usage_date, r.forecast_cost) for r in got}


def test_a_redelivery_shows_only_what_it_changes(spark):
    body = lambda cost, project="p": json.dumps({"usage_start_time": "2026-01-01T10:00:00Z", "project": {"id": project}, "cost": cost, "currency": "USD"})
    deliveries = {  # of one file; the second repeats the first in another order, the fourth holds a broken line only
        "2026-01-02T00:00:00Z": [body(1.0), body(2.0, "q")], "2026-01-03T00:00:00Z": [body(2.0, "q"), body(1.0)],
        "2026-01-04T00:00:00Z": [body(1.5), body(2.0, "q")], "2026-01-05T00:00:00Z": ["{broken"],
    }
    rows = [(i * 10 + n, "f", n, ts(at), b) for i, (at, lines) in enumerate(deliveries.items()) for n, b in enumerate(lines)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, arrived_at timestamp, body string")
    got = redelivery_restatements(parse_landing_lines(lines)).selectExpr("day(to_utc_timestamp(arrived_at, current_timezone())) d", "*").collect()
    assert sorted((r.d, r.project_id, r.previous_lines, r.lines, r.previous_net_cost, r.net_cost, r.net_cost_change) for r in got) == [
        (4, "p", 1, 1, 1.0, 1.5, 0.5), (5, "p", 1, 0, 1.5, 0.0, -1.5), (5, "q", 1, 0, 2.0, 0.0, -2.0),
    ]


def test_forecast_is_about_as_good_as_the_mean_of_the_month_before(spark, sf001):
    items = all_sql()["flat_line_items"]
    _, means = duckdb_rows(
        f"SELECT project_id, currency, sum(coalesce(gross_cost, 0) + total_credits) / 31 FROM ({items}) "
        "WHERE usage_date BETWEEN '2026-05-01' AND '2026-05-31' GROUP BY ALL", sf001,
    )
    mean = {(project, currency): value for project, currency, value in means}
    rows = batch.net_cost_forecast(spark, sf001).collect()
    assert len(rows) == 30 * len(mean)
    error = sum(abs(r.forecast_cost - r.actual_cost) for r in rows)
    assert error <= 1.1 * sum(abs(mean[r.project_id, r.currency] - r.actual_cost) for r in rows)
