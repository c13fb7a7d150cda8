"""Line items, credits, labels, dates and the cost views on hand-written rows."""

from __future__ import annotations

from costlens.operators.costs import cost_by_project_and_env, daily_cost_by_service
from costlens.operators.line_items import flatten_line_items, line_item_allocation
from tests.rows import billing, item


def test_cost_counted_once_with_two_credits(spark):
    row = daily_cost_by_service(billing(spark, [item(cost=10, credits=[-1.0, -2.0])])).collect()[0]
    assert (row.total_gross_cost, row.total_credits, row.net_cost) == (10, -3, 7)


def test_null_cost_gives_null_gross_and_net_but_credits(spark):
    row = daily_cost_by_service(billing(spark, [item(cost=None, credits=[-1.0])])).collect()[0]
    assert (row.total_gross_cost, row.total_credits, row.net_cost) == (None, -1, None)


def test_rounding_is_done_once_on_exact_sums(spark):
    row = daily_cost_by_service(billing(spark, [item(cost=0.00014, credits=[-0.00006])])).collect()[0]
    assert (row.total_gross_cost, row.total_credits, row.net_cost) == (0.0001, -0.0001, 0.0001)


def test_binary_noise_does_not_move_a_tie(spark):
    # 0.1 + 0.2 in doubles is 0.30000000000000004; as 6-place decimals it is 0.3.
    rows = [item(cost=0.1), item(cost=0.2), item(cost=0.00005)]
    row = daily_cost_by_service(billing(spark, rows)).collect()[0]
    assert row.total_gross_cost == 0.3001


def test_null_empty_and_null_amount_credits(spark):
    rows = [item(cost=1, credits=None), item(cost=1, credits=[]), item(cost=1, credits=[-0.5, None])]
    flat = flatten_line_items(billing(spark, rows)).collect()
    assert sorted(r.total_credits for r in flat) == [-0.5, 0.0, 0.0]


def test_usage_date_is_utc_in_any_session_zone(spark):
    rows = [item(start="2026-01-01T23:30:00-03:00")]
    flat = flatten_line_items(billing(spark, rows)).collect()
    assert str(flat[0].usage_date) == "2026-01-02"


def test_null_project_is_its_own_group(spark):
    rows = [item(project=None, cost=3), item(project=None, cost=4)]
    out = daily_cost_by_service(billing(spark, rows)).collect()
    assert len(out) == 1 and out[0].project_id is None and out[0].total_gross_cost == 7


def test_label_allocation_rules(spark):
    cases = [
        ([("ENV", "x")], ("unallocated", "unallocated", "manual")),
        ([("env", "")], ("", "unallocated", "manual")),
        ([("env", "a"), ("env", "b")], ("a", "unallocated", "manual")),
        ([("environment", "legacy"), ("env", "prod"), ("cost_center", "c1"), ("managed_by", "iac")],
         ("legacy", "c1", "iac")),
        ([("env", None), ("environment", "prod"), ("cc", "c2")], ("unallocated", "c2", "manual")),
        (None, ("unallocated", "unallocated", "manual")),
        ([], ("unallocated", "unallocated", "manual")),
    ]
    rows = [item(cost=float(i + 1), labels=labels) for i, (labels, _) in enumerate(cases)]
    out = {r.cost: (r.environment, r.cost_center, r.managed_by) for r in line_item_allocation(billing(spark, rows)).collect()}
    for i, (_, want) in enumerate(cases):
        assert out[float(i + 1)] == want


def test_project_labels_are_ignored(spark):
    rows = [item(labels=[], project_labels=[("environment", "production")])]
    out = cost_by_project_and_env(billing(spark, rows)).collect()[0]
    assert out.environment == "unallocated"


def test_governance_view_adds_currencies_together(spark):
    rows = [item(cost=10, currency="USD"), item(cost=40, currency="EUR")]
    gov = cost_by_project_and_env(billing(spark, rows)).collect()
    daily = daily_cost_by_service(billing(spark, rows)).collect()
    assert len(gov) == 1 and gov[0].net_cost == 50
    assert len(daily) == 2


def test_daily_and_governance_totals_agree(spark, sf0001):
    from costlens.sources.tables import resource_billing

    b = resource_billing(spark, sf0001).where("cost IS NOT NULL")
    d = daily_cost_by_service(b).selectExpr("sum(CAST(net_cost AS DECIMAL(38,4)))").collect()[0][0]
    g = cost_by_project_and_env(b).selectExpr("sum(CAST(net_cost AS DECIMAL(38,4)))").collect()[0][0]
    assert d is not None and g is not None
    # Both add rounded group totals; they agree to within rounding per group.
    assert abs(d - g) < 0.01


def test_presentation_order_is_newest_first(spark):
    from costlens.operators.anomalies import detect_anomalies
    from costlens.operators.costs import newest_first
    from costlens.operators.reports import anomaly_report_sorted

    rows = [item(cost=c, start=f"2026-01-0{d}T10:00:00Z", service=s) for d, s, c in
            [(1, "A", 5.0), (2, "A", 7.0), (2, "B", 9.0), (3, "A", 1.0), (3, "B", None)]]
    daily = daily_cost_by_service(billing(spark, rows))
    got = [(str(r.usage_date), r.net_cost) for r in newest_first(daily).collect()]
    assert got == [("2026-01-03", 1.0), ("2026-01-03", None), ("2026-01-02", 9.0), ("2026-01-02", 7.0), ("2026-01-01", 5.0)]
    report = anomaly_report_sorted(detect_anomalies(daily)).collect()
    assert [str(r.usage_date) for r in report] == ["2026-01-03", "2026-01-03", "2026-01-02", "2026-01-02", "2026-01-01"]
    assert report[0].cost_difference is not None and report[1].cost_difference is None
