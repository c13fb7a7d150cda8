"""Physical plans: the cost views stay in the JVM, read only what they need and
shuffle only where they must."""

from __future__ import annotations

import os
import tempfile

from costlens.operators.quality import duplicate_line_items
from costlens.plans import batch
from costlens.plans.views import register_views
from tests.rows import billing, item, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_cost_views_run_without_python_or_joins(spark, sf0001):
    for job in (batch.daily_cost_by_service, batch.cost_by_project_and_env, batch.cost_anomalies):
        plan = _plan(job(spark, sf0001))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Join" not in plan
        assert "StringStartsWith(source_table,billing_export_resource_v1_)" in plan


def test_anomaly_view_has_one_window_and_two_shuffles(spark, sf0001):
    plan = _plan(batch.cost_anomalies(spark, sf0001))
    assert plan.count("Window [") == 1 or plan.count("Window ") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_scan_reads_only_needed_nested_fields(spark, sf0001):
    plan = _formatted(batch.daily_cost_by_service(spark, sf0001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "credits:array<struct<amount:double>>" in schema
    assert "labels" not in schema and "sku" not in schema and "usage:" not in schema


def test_top_projects_limit_before_the_shuffle(spark, sf0001):
    plan = _plan(batch.top_projects_by_net_cost(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_growth_and_coverage_scan_once_and_prune(spark, sf0001):
    growth = _formatted(batch.top_cost_growth_services(spark, sf0001))
    assert "GreaterThanOrEqual(usage_start_time" in growth.split("PushedFilters: ")[1].split("\n")[0]
    assert _plan(batch.credit_coverage_by_project(spark, sf0001)).count("FileScan parquet") == 1


def test_other_sessions_read_the_published_views(spark):
    names = register_views(series(spark, [10, 40]), "shared")
    other = spark.newSession()
    read = lambda view: other.table(names[view]).orderBy("usage_date").collect()
    assert [r.net_cost for r in read("v_daily_cost_by_service")] == [10, 40]
    assert [r.environment for r in read("v_cost_by_project_and_env")] == ["unallocated", "unallocated"]
    assert [r.is_anomaly for r in read("v_cost_anomalies_detection")] == [False, True]


def test_the_alert_filter_is_short_and_compiles(spark, sf0001):
    df = batch.flagged_anomalies(spark, sf0001)
    spark.conf.set("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")  # fails where it can't compile
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert df.count() > 0
    finally:
        spark.conf.unset("spark.sql.codegen.factoryMode")
        spark.conf.unset("spark.sql.codegen.fallback")
    filters = [line for line in _formatted(df).split("\n") if line.startswith("Condition") and "transform" in line]
    assert filters and max(map(len, filters)) < 12_000


def test_only_rows_with_equal_hashes_are_compared_whole(spark):
    # NULL and empty labels have equal hashes, but such rows are no copies.
    rows = billing(spark, [item(cost=1), item(cost=2), item(cost=2), item(cost=3, labels=None), item(cost=3, labels=()), item(cost=None), item(cost=None)])
    found = duplicate_line_items(rows)
    assert sorted((r.cost or 0, r.copies) for r in found.collect()) == [(0, 2), (2, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
