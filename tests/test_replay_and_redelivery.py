"""Replayed alert runs, retracted deliveries and silent series. Rows are made up for the
tests but those of the data folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from costlens.operators.anomalies import detect_anomalies, latest_anomalies
from costlens.operators.costs import daily_cost_by_service
from costlens.operators.replay import alert_run_replay, daily_runs
from costlens.sources.landing import good_lines, latest_deliveries, parse_landing_lines
from costlens.sources.schema import BILLING_FIELDS, LANDING_SCHEMA
from costlens.sources.tables import read_table, resource_billing
from costlens.streaming.retract import build_retractable_state, retractable_daily_costs
from costlens.streaming.silence import silent_series
from tests.compare import assert_same_rows, spark_rows
from tests.rows import UTC, billing, item
from tests.test_streaming import _land


def test_a_late_row_overturns_an_alert(spark):
    rows = [item(cost=10, start=f"2026-01-{d:02d}T10:00:00Z") for d in range(1, 9)]
    rows += [item(cost=100, start="2026-01-09T10:00:00Z"), item(cost=900, start="2026-01-05T10:00:00Z", export_lag_hours=24 * 7)]
    runs = daily_runs(dt.date(2026, 1, 1), dt.date(2026, 1, 20), dt.time(8), "America/Sao_Paulo")
    found = sorted(alert_run_replay(billing(spark, rows), runs).collect())
    # The late row is exported on the 12th at the very instant of that morning's run, which knows it.
    assert [(r.run_date.day, r["rank"], r.usage_date.day, r.net_cost, r.avg_cost_past_7_days, r.still_flagged) for r in found] == [
        *((day, 1, 9, 100.0, 10.0, False) for day in (10, 11)), *((day, 1, 5, 910.0, 10.0, True) for day in range(12, 21))
    ]


def test_runs_report_what_the_rows_of_their_morning_give(spark, sf0001):
    source = resource_billing(spark, sf0001)
    runs = daily_runs(dt.date(2026, 1, 1), dt.date(2026, 6, 30), dt.time(8), "America/Sao_Paulo")
    reports = alert_run_replay(source, runs).collect()
    for at in (8, 70, 180):
        known = source.where(f"export_time <= timestamp'{runs[at].astimezone(UTC).isoformat()}'")
        want = [tuple(r) for r in latest_anomalies(detect_anomalies(daily_cost_by_service(known))).collect()]
        assert [tuple(r)[2:9] for r in sorted(reports) if r.run_date == runs[at].date()] == want


def test_redelivered_files_are_taken_back_however_the_stream_is_cut(spark, sf0001):
    root = tempfile.mkdtemp(prefix="retract-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    lines, source = read_table(spark, sf0001, "landing_lines"), resource_billing(spark, sf0001)
    build_retractable_state(source, state)
    _land(spark, lines, landing, 5, 0, 3)  # slices cut deliveries in two
    retractable_daily_costs(spark, landing, state, max_files_per_trigger=1)
    _land(spark, lines, landing, 5, 3, 5)
    got = retractable_daily_costs(spark, landing, state, max_files_per_trigger=1)
    good = good_lines(parse_landing_lines(latest_deliveries(lines))).select(*BILLING_FIELDS)
    assert_same_rows(spark_rows(got), spark_rows(daily_cost_by_service(source.select(*BILLING_FIELDS).unionByName(good))))


def _deliver(spark, folder, *lines):
    rows = [(i, name, 1, at, body) for i, (name, at, body) in enumerate(lines)]
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_delivery_without_good_lines_leaves_nothing_of_its_file(spark):
    root = tempfile.mkdtemp(prefix="retract-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    at = lambda day: dt.datetime(2026, 1, day, tzinfo=UTC)
    body = '{"cost": %s, "usage_start_time": "2026-01-01T10:00:00Z"}'
    build_retractable_state(billing(spark, [item(cost=3)]), state)
    _deliver(spark, landing, ("f", at(2), body % 5), ("g", at(2), body % "null"))
    first = retractable_daily_costs(spark, landing, state).collect()
    assert sorted((r.net_cost or 0, r.project_id or "") for r in first) == [(3.0, "p1"), (5.0, "")]
    _deliver(spark, landing, ("f", at(3), "<html>"))
    second = retractable_daily_costs(spark, landing, state).collect()
    assert sorted((r.net_cost or 0, r.project_id or "") for r in second) == [(0, ""), (3.0, "p1")]
    _deliver(spark, landing, ("g", at(4), ""))
    assert [r.project_id for r in retractable_daily_costs(spark, landing, state).collect()] == ["p1"]


def test_a_silence_is_reported_once_and_again_after_a_return(spark):
    root = tempfile.mkdtemp(prefix="silence-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour, tzinfo=UTC)
    body = lambda name, day: '{"project": {"id": "%s"}, "usage_start_time": "2026-01-%02dT10:00:00Z"}' % (name, day)
    seen = lambda: sorted((r.project_id, r.last_arrived_at.astimezone(UTC).day, r.last_usage_date.day) for r in silent_series(spark, landing, state).collect())
    _deliver(spark, landing, ("1", at(1), body("a", 1)), ("1", at(1), body("b", 1)))
    assert seen() == []
    _deliver(spark, landing, ("2", at(8), body("b", 3)))  # exactly seven days later
    assert seen() == []
    _deliver(spark, landing, ("3", at(8, 1), "not a line"))
    assert seen() == [("a", 1, 1)]
    _deliver(spark, landing, ("4", at(9), body("b", 2)), ("4", at(10), body("a", 1)))
    assert seen() == [("a", 1, 1)]
    _deliver(spark, landing, ("5", at(20), body("c", 9)))
    assert seen() == [("a", 1, 1), ("a", 10, 1), ("b", 9, 3)]
