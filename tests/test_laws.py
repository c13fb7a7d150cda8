"""Laws that hold between jobs, and brute-force checks of jobs without SQL."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from costlens.plans import batch
from costlens.sources.tables import billing_export, resource_billing
from costlens.sources.landing import parse_landing_lines
from pyspark.sql import types as T
from tests.compare import assert_same_rows, spark_rows


def test_allocation_rules_table_gives_the_governance_view(spark, sf001):
    assert_same_rows(
        spark_rows(batch.allocate_with_rules(spark, sf001)), spark_rows(batch.cost_by_project_and_env(spark, sf001))
    )


def test_slice_rows_equal_unfiltered_rows(spark, sf001):
    sliced = spark_rows(batch.slice_costs(spark, sf001))
    full = Counter(spark_rows(batch.cost_anomalies(spark, sf001)))
    assert sliced and all(full[r] > 0 for r in sliced)


def test_threshold_sweep_default_pair_counts_flagged_rows(spark, sf001):
    sweep = {(r.min_ratio, r.min_amount): r for r in batch.threshold_sweep(spark, sf001).collect()}
    assert len(sweep) == 5
    assert sweep[(1.0, 20.0)].anomalies == batch.flagged_anomalies(spark, sf001).count()


def test_billing_family_scan_keeps_repeats(spark, sf001):
    scan = batch.billing_family_scan(spark, sf001)
    raw = billing_export(spark, sf001)
    want = raw.where(F.col("source_table").startswith("billing_export_resource_v1_"))
    assert_same_rows(spark_rows(scan), spark_rows(want))


def test_quarantine_reasons(spark):
    # Bodies made up for the test: one good line and one of each kind of bad line.
    bodies = [
        '{"billing_account_id": "A", "cost": 1.5, "usage_start_time": "2026-01-01T23:30:00-03:00"}',
        '{"billing_account_id": "A", "cost": "1.5"}',
        '{"billing_account_id": "A", "usage_start_time": "2026-13-01-13T04:30:00+05:30"}',
        '<html><body>503 Service Unavailable</body></html>',
        '{"billing_account_id": "A", "cost": 2',
        '   ',
        '',
        '{"billing_account_id": "A", "unknown_field": [1, 2], "cost": null}',
    ]
    rows = [(i, "f.json", i + 1, None, b) for i, b in enumerate(bodies)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, arrived_at timestamp, body string")
    status = {r.line_id: (r.line_status, r.usage_date) for r in parse_landing_lines(lines).collect()}
    assert [status[i][0] for i in range(len(bodies))] == ["good", "bad", "bad", "bad", "bad", "blank", "blank", "good"]
    assert str(status[0][1]) == "2026-01-02"


def test_approx_percentiles_are_within_rank_error(spark, sf001):
    daily = batch.daily_cost_by_service(spark, sf001).where("net_cost IS NOT NULL")
    groups = defaultdict(list)
    for r in daily.select("service_description", "currency", "net_cost").collect():
        groups[(r[0], r[1])].append(r[2])
    for r in batch.approx_daily_cost_percentiles(spark, sf001).collect():
        values = sorted(groups[(r.service_description, r.currency)])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_label_values_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    entries = Counter()
    for r in resource_billing(spark, sf001).select("labels").collect():
        for l in r.labels or []:
            entries[l.key] += 1
            if l.value is not None:
                exact[l.key].add(l.value)
    got = {r.label_key: r for r in batch.approx_distinct_label_values(spark, sf001).collect()}
    assert set(got) == set(entries)
    for k, r in got.items():
        assert r.entries == entries[k]
        n = len(exact[k])
        assert (r.approx_distinct_values == 0) if n == 0 else abs(r.approx_distinct_values - n) <= 0.05 * n


def _units(x):
    return None if x is None else round(Fraction(str(x)) * 10000)


def _round(q: Fraction, places=0):
    v = q * 10**places
    r = (2 * abs(v.numerator) + v.denominator) // (2 * v.denominator)
    return Fraction(r if v >= 0 else -r, 10**places)


def test_calendar_day_baseline_by_brute_force(spark, sf001):
    daily = batch.daily_cost_by_service(spark, sf001).where("usage_date IS NOT NULL").collect()
    by_series = defaultdict(list)
    for r in daily:
        by_series[(r.project_id, r.service_description)].append(r)
    want = []
    for rows in by_series.values():
        for r in rows:
            prior = [_units(o.net_cost) for o in rows if 1 <= (r.usage_date - o.usage_date).days <= 7 and o.net_cost is not None]
            mean = Fraction(sum(prior), len(prior)) if prior else None
            base = _round(mean) if mean is not None else None
            n = _units(r.net_cost)
            diff = _round(n - mean) if mean is not None and n is not None else None
            pct = float(_round(diff * 100 / base, 2)) if diff is not None and base else None
            flag = bool(base is not None and diff is not None and base != 0 and diff / base >= 1 and diff >= 200000)
            want.append((r.usage_date, r.project_id, r.project_name, r.service_description, r.net_cost,
                         None if base is None else float(base) / 10000, None if diff is None else float(diff) / 10000,
                         pct, flag))
    assert_same_rows(spark_rows(batch.calendar_day_anomalies(spark, sf001)), want)


def test_excluding_past_spikes_by_brute_force(spark, sf001):
    daily = batch.daily_cost_by_service(spark, sf001).collect()
    by_series = defaultdict(list)
    for r in daily:
        by_series[(r.project_id, r.service_description)].append(r)

    def key(r):
        return tuple((v is not None, v) for v in (r.usage_date, r.project_name, r.currency))

    want = []
    for rows in by_series.values():
        rows.sort(key=key)
        kept = []
        for r in rows:
            prior = [v for v in kept[-7:] if v is not None]
            mean = Fraction(sum(prior), len(prior)) if prior else None
            base = _round(mean) if mean is not None else None
            n = _units(r.net_cost)
            diff = _round(n - mean) if mean is not None and n is not None else None
            pct = float(_round(diff * 100 / base, 2)) if diff is not None and base else None
            flag = bool(base is not None and diff is not None and base != 0 and diff / base >= 1 and diff >= 200000)
            if not flag:
                kept.append(n)
            want.append((r.usage_date, r.project_id, r.project_name, r.service_description, r.net_cost,
                         None if base is None else float(base) / 10000, None if diff is None else float(diff) / 10000,
                         pct, flag))
    got = spark_rows(batch.anomalies_excluding_past_spikes(spark, sf001))
    assert_same_rows(got, want)
    # Leaving spikes out can only reveal more spikes, never hide one.
    assert sum(r[-1] for r in got) >= batch.flagged_anomalies(spark, sf001).count()
