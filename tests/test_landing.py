"""Landed-line parsing against a brute-force validator written with the json module."""

from __future__ import annotations

import datetime as dt
import json

from costlens.plans import batch
from costlens.sources.landing import parse_landing_lines
from costlens.sources.schema import BILLING_SCHEMA, LANDING_SCHEMA
from costlens.sources.tables import read_table
from pyspark.sql import types as T


def _fits(value, dtype) -> bool:
    if value is None:
        return True
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.TimestampType):
        if not isinstance(value, str):
            return False
        try:
            parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        except ValueError:
            return False
        return parsed.tzinfo is not None
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return False
        return all(_fits(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(_fits(x, dtype.elementType) for x in value)
    raise TypeError(dtype)


def _status(body: str) -> str:
    if body.strip() == "":
        return "blank"
    try:
        obj = json.loads(body)
    except ValueError:
        return "bad"
    return "good" if isinstance(obj, dict) and _fits(obj, BILLING_SCHEMA) else "bad"


def test_line_status_matches_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "landing_lines")
    want = {r.line_id: _status(r.body) for r in lines.select("line_id", "body").collect()}
    got = {r.line_id: r.line_status for r in parse_landing_lines(lines).select("line_id", "line_status").collect()}
    assert got == want
    assert set(want.values()) == {"good", "bad", "blank"}


def test_quarantine_copies_landing_columns(spark, sf001):
    lines = read_table(spark, sf001, "landing_lines")
    bad = batch.quarantine_bad_lines(spark, sf001)
    assert bad.columns == ["line_id", "file_name", "line_no", "arrived_at", "body"]
    joined = bad.join(lines, "line_id").where(
        (bad["body"] != lines["body"]) | (bad["file_name"] != lines["file_name"]) | (bad["line_no"] != lines["line_no"])
    )
    assert joined.count() == 0


def test_good_lines_keep_values(spark, sf001):
    lines = read_table(spark, sf001, "landing_lines")
    bodies = {r.line_id: json.loads(r.body) for r in lines.collect() if _status(r.body) == "good"}
    for r in parse_landing_lines(lines).where("line_status = 'good'").collect():
        obj = bodies[r.line_id]
        assert r.cost == obj.get("cost")
        assert r.currency == obj.get("currency")
        labels = obj.get("labels")
        assert (None if labels is None else [(l["key"], l["value"]) for l in labels]) == (
            None if r.labels is None else [(l.key, l.value) for l in r.labels]
        )
        start = obj.get("usage_start_time")
        if start is not None:
            instant = dt.datetime.fromisoformat(start.replace("Z", "+00:00"))
            assert r.usage_date == instant.astimezone(dt.timezone.utc).date()


def test_unknown_fields_are_ignored_and_declared_ones_checked(spark):
    # Bodies made up for the test: what each field holds decides, not the names of unknown ones.
    good = [
        '{"usage":{"amount":1.0,"unit":"s","id":7}}', '{"sku":{"id":"x","type":2}}', '{"project":{"id":"p","parent":{"id":3}}}',
        '{"labels":[{"key":"a","value":null,"more":{"key":1}}]}', '{"id":5,"name":[1]}', "{}", '{"credits":[null]}', '{"labels":[]}',
    ]
    bad = [
        '{"sku":{"id":7}}', '{"labels":[{"key":"a","value":"b"},{"key":"a","value":1}]}', '{"project":{"labels":[{"key":{}}]}}',
        '{"currency":5}', '{"service":"x"}', '{"credits":[{"type":true}]}', '{"usage":{"unit":["s"]}}', '{"labels":{"key":"a"}}', '{"cost":"1"}',
    ]
    lines = [(i, "f", i, None, body) for i, body in enumerate(good + bad)]
    parsed = parse_landing_lines(spark.createDataFrame(lines, LANDING_SCHEMA)).select("body", "line_status").collect()
    assert {r.body: r.line_status for r in parsed} == {b: "good" for b in good} | {b: "bad" for b in bad}


def test_a_quarantined_line_is_parsed_once(spark, sf001):
    plan = batch.quarantine_bad_lines(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and plan.count("parseJson(") == 1
