"""Anomaly scoring on hand-written series: thresholds, rounding stages, frames."""

from __future__ import annotations

import pytest

from costlens.operators import anomalies
from costlens.operators.alerts import alert_severity
from costlens.operators.anomalies import detect_anomalies, flagged_anomalies
from costlens.operators.costs import daily_cost_by_service
from tests.rows import billing, item, series

# Each case: daily net costs of one series, then the expected last row:
# baseline, difference, percentage, anomaly, severity (None when not flagged).
CASES = {
    "first row has no baseline": ([10], None, None, None, False, None),
    "exactly on both thresholds": ([20, 40], 20, 20, 100.00, True, "yellow"),
    "just under the amount": ([10, 29.9999], 10, 19.9999, 200.00, False, None),
    "shows 100 but under the ratio": ([1000, 1999.96], 1000, 999.96, 100.00, False, None),
    "zero baseline": ([0, 500], 0, 500, None, False, None),
    "negative baseline": ([-10, 50], -10, 60, -600.00, False, None),
    "drop": ([100, 10], 100, -90, -90.00, False, None),
    "on the colour boundary": ([10, 30], 10, 20, 200.00, True, "yellow"),
    "past the colour boundary": ([10, 30.01], 10, 20.01, 200.10, True, "red"),
    "eighth row back is excluded": ([1000, 10, 10, 10, 10, 10, 10, 10, 30], 10, 20, 200.00, True, "yellow"),
    "one spike hides the next": ([10, 10, 10, 10, 10, 10, 10, 150, 50], 30, 20, 66.67, False, None),
    "staged rounding on a tie": ([0.0001, 0.0002, 1], 0.0002, 0.9999, 499950.00, False, None),
}


def _last(spark, nets, gap_days=None):
    scored = detect_anomalies(daily_cost_by_service(series(spark, nets, gap_days=gap_days)))
    rows = scored.orderBy("usage_date").collect()
    assert len(rows) == len(nets)
    return rows[-1], scored


@pytest.mark.parametrize("case", sorted(CASES))
def test_last_row(spark, case):
    nets, base, diff, pct, flag, sev = CASES[case]
    last, scored = _last(spark, nets)
    assert last.avg_cost_past_7_days == base
    assert last.cost_difference == diff
    assert last.percentage_increase == pct
    assert last.is_anomaly is flag
    if flag:
        graded = alert_severity(flagged_anomalies(scored)).collect()
        assert graded[-1].severity == sev


def test_rows_sixty_days_apart_still_form_a_baseline(spark):
    last, _ = _last(spark, [10, 40], gap_days=[0, 59])
    assert (last.avg_cost_past_7_days, last.cost_difference, last.percentage_increase) == (10, 30, 300.0)
    assert last.is_anomaly is True


def test_null_cost_in_history_is_skipped(spark):
    nets = [10, None, 40]
    last, _ = _last(spark, nets)
    assert (last.avg_cost_past_7_days, last.cost_difference, last.is_anomaly) == (10, 30, True)


def test_null_cost_today_is_never_flagged(spark):
    last, _ = _last(spark, [10, None])
    assert last.net_cost is None and last.cost_difference is None and last.is_anomaly is False


def test_second_currency_enters_the_baseline_in_order(spark):
    # 10 USD and 40 EUR on one day: two daily rows; EUR sorts first, so the USD
    # row's baseline is the EUR row.
    rows = [item(cost=10, currency="USD"), item(cost=40, currency="EUR")]
    scored = detect_anomalies(daily_cost_by_service(billing(spark, rows))).collect()
    by_net = {r.net_cost: r for r in scored}
    assert by_net[40].avg_cost_past_7_days is None
    assert by_net[10].avg_cost_past_7_days == 40


def test_future_rows_never_change_past_scores(spark):
    nets = [10, 12, 9, 11, 50, 10, 13, 70, 12]
    full = detect_anomalies(daily_cost_by_service(series(spark, nets))).orderBy("usage_date").collect()
    head = detect_anomalies(daily_cost_by_service(series(spark, nets[:5]))).orderBy("usage_date").collect()
    assert full[:5] == head


def test_amounts_beyond_long_arithmetic_score_alike(spark):
    big = 2.0**50  # above 10^15, and exact as a double
    last, scored = _last(spark, [big, big, 3 * big])
    assert (last.avg_cost_past_7_days, last.cost_difference, last.percentage_increase, last.is_anomaly) == (big, 2 * big, 200.0, True)
    assert [r.is_anomaly for r in scored.orderBy("usage_date").collect()] == [False, False, True]


def test_long_and_decimal_scores_agree(spark, monkeypatch):
    nets = [10, -3.3333, 0.0001, 40.5, 7, None, 29.9999, 100.00005, 12, 55.5555, 0, 70]
    daily = daily_cost_by_service(series(spark, nets))
    fast = detect_anomalies(daily).orderBy("usage_date").collect()
    monkeypatch.setattr(anomalies, "_ORDINARY", 0)  # every amount takes the decimal way
    assert detect_anomalies(daily).orderBy("usage_date").collect() == fast
