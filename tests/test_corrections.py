"""Small hand-made cases with expected rows written by hand; all lines and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from costlens.functions.dates import utc_date, utc_iso_text
from costlens.operators.costs import unit_cost_by_sku
from costlens.operators.governance import untagged_spend_by_project
from costlens.sources.landing import parse_landing_lines
from costlens.sources.schema import LANDING_SCHEMA
from costlens.streaming.upsert import _merge_batch, read_merged
from tests.rows import SCHEMA, item

BAD = [
    '{"cost":1.0} trailing', '{"cost":1.0}{"cost":2.0}', '{"cost":1.0},{"cost":2.0}', "{'cost':1.0}", '{"cost":NaN}', '{"cost":"NaN"}', '{"cost":"1"}', "[]", "5",
    '{"usage_start_time":5}', '{"usage_start_time":"2026"}', '{"usage_start_time":"2026-01-01T00:00:00"}', '{"usage_start_time":"2026-02-30T00:00:00Z"}',
    '{"currency":5}', '{"currency":{"a":1}}', '{"service":{"id":5}}', '{"labels":[{"key":"a","value":1}]}', '{"cost":1.0',
]
GOOD = ['{}', '{"cost":null,"extra":{"id":5}}', ' {"cost":1,"usage_start_time":"2026-01-01T23:30:00-03:00","labels":[{"key":"a","value":null}]} ']


def _lines(spark, bodies, file="a.json", at=1, first=0):
    when = dt.datetime(2026, 5, at, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(first + i, file, i + 1, when, b) for i, b in enumerate(bodies)], LANDING_SCHEMA)


def test_only_one_well_typed_object_is_a_good_line(spark):
    rows = parse_landing_lines(_lines(spark, BAD + GOOD + [" "])).orderBy("line_id").collect()
    assert [r.line_status for r in rows] == ["bad"] * len(BAD) + ["good"] * len(GOOD) + ["blank"]
    assert rows[-2].usage_date == dt.date(2026, 1, 2) and rows[-2].cost == 1.0


@pytest.mark.parametrize("zone, instant", [("America/New_York", "2026-11-01T06:30:00Z"), ("Antarctica/Troll", "2025-10-26T01:30:00Z"), ("UTC", "1969-12-31T23:59:59Z")])
def test_utc_holds_where_the_session_clock_goes_back(spark, zone, instant):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        t = F.to_timestamp(F.lit(instant))
        day, text = spark.range(1).select(utc_date(t).cast("string"), utc_iso_text(t)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (day, text) == (instant[:10], instant.replace("Z", ".000000+00:00"))


def test_projects_without_costs_and_tiny_usage_are_kept(spark):
    billing = spark.createDataFrame([item(cost=None, project=("none", "N")), item(cost=2.0, usage=(0.0000004, "TB", "TB"), project=("p", "P"))], SCHEMA)
    spend = {r.project_id: (r.net_cost, r.untagged_net, r.untagged_pct) for r in untagged_spend_by_project(billing).collect()}
    assert spend == {"none": (None, 0.0, None), "p": (2.0, 2.0, 100.0)}
    unit = unit_cost_by_sku(billing).where("usage_unit = 'TB'").first()
    assert (unit.usage_amount, unit.unit_cost) == (0.0000004, 5000000.0)


def test_merge_survives_replays_and_remembers_bad_deliveries(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    table = os.path.join(root, "billing")
    line = lambda cost, day: json.dumps({"cost": cost, "usage_start_time": f"2026-01-0{day}T05:00:00Z"})

    def merge(batch, lines):
        _merge_batch(spark, lines, batch, table, os.path.join(root, "bad"), f"{table}-deliveries")
        return sorted((r.file_name, r.cost) for r in read_merged(spark, table).collect())

    first = _lines(spark, [line(1.0, 1), line(2.0, 2)]).unionByName(_lines(spark, [line(9.0, 1)], "b.json", first=50))
    want = [("a.json", 1.0), ("a.json", 2.0), ("b.json", 9.0)]
    assert merge(0, first) == want and merge(0, first) == want
    assert merge(1, _lines(spark, [line(3.0, 1)], at=3, first=10)) == [("a.json", 3.0), ("b.json", 9.0)]
    assert merge(2, _lines(spark, ["broken"], at=5, first=20)) == [("b.json", 9.0)]
    assert merge(3, _lines(spark, [line(4.0, 1)], at=4, first=30)) == [("b.json", 9.0)]
