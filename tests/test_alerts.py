"""Alert tables on hand-written series: summary, message fields, de-duplication."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from costlens.operators.alerts import alert_fields, alert_payloads, alert_summary, new_alerts
from costlens.operators.anomalies import detect_anomalies, flagged_anomalies, latest_anomalies
from costlens.operators.costs import daily_cost_by_service
from costlens.sources.schema import SENT_ALERTS_SCHEMA
from tests.rows import billing, item


def _spikes(spark, n):
    # n series, each with a baseline of 10 then a spike of 100.
    rows = []
    for i in range(n):
        rows.append(item(cost=10, service=f"S{i}", start="2026-01-01T10:00:00Z"))
        rows.append(item(cost=100, service=f"S{i}", start=f"2026-01-{2 + i:02d}T10:00:00Z"))
    return detect_anomalies(daily_cost_by_service(billing(spark, rows)))


def test_seven_anomalies_give_five_alerts(spark):
    scored = _spikes(spark, 7)
    assert flagged_anomalies(scored).count() == 7
    summary = alert_summary(latest_anomalies(scored)).collect()
    assert len(summary) == 1
    assert summary[0].status == "alert_triggered" and summary[0].anomalies_count == 5
    dates = [d.usage_date for d in summary[0].details]
    assert dates == sorted(dates, reverse=True)


def test_no_rows_gives_one_ok_row(spark):
    scored = _spikes(spark, 1).where(F.lit(False))
    summary = alert_summary(latest_anomalies(scored)).collect()
    assert [(r.status, r.anomalies_count, r.details) for r in summary] == [("ok", 0, [])]


def test_message_fields_and_payload(spark):
    scored = _spikes(spark, 1)
    flagged = flagged_anomalies(scored)
    f = alert_fields(flagged).collect()[0]
    assert f.date_text == "2026-01-02"
    assert f.project_text == "`p1`"
    assert f.cost_text == "**$100.00 USD**"
    assert f.baseline_text == "$10.00 USD"
    assert f.change_text == "**+900.0%**"
    sent_at = F.to_timestamp(F.lit("2026-07-01T08:00:00Z"))
    payload = json.loads(alert_payloads(flagged, sent_at).collect()[0].payload)
    embed = payload["embeds"][0]
    assert embed["color"] == 15158332
    assert [x["value"] for x in embed["fields"]] == [
        "2026-01-02", "`p1`", "S0", "**$100.00 USD**", "$10.00 USD", "**+900.0%**"
    ]
    assert all(x["inline"] is True for x in embed["fields"])
    assert embed["timestamp"].startswith("2026-07-01T08:00:00")


def test_new_alerts_match_null_keys_and_never_repeat(spark):
    rows = [item(cost=10, project=None), item(cost=100, project=None, start="2026-01-02T10:00:00Z")]
    flagged = flagged_anomalies(detect_anomalies(daily_cost_by_service(billing(spark, rows))))
    assert flagged.count() == 1
    when = dt.datetime(2026, 1, 3, 8, tzinfo=dt.timezone.utc)
    # A made-up log of failed posts for the same series-day.
    sent_rows = [
        (i, when, "#c", dt.date(2026, 1, 2), None, None, "Compute", "failed", 500) for i in range(3)
    ]
    sent = spark.createDataFrame(sent_rows, SENT_ALERTS_SCHEMA)
    assert new_alerts(flagged, sent).count() == 0
    assert new_alerts(flagged, sent.where(F.lit(False))).count() == 1
