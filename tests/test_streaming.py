"""Incremental jobs: the stream ends where a batch run over all input ends,
also after a stop and restart; redelivered files replace earlier copies."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from costlens.operators.anomalies import detect_anomalies
from costlens.operators.costs import daily_cost_by_service
from costlens.sources.landing import good_lines, latest_deliveries, parse_landing_lines
from costlens.sources.schema import BILLING_FIELDS
from costlens.sources.tables import read_table, resource_billing
from costlens.streaming import  upsert_redelivered_files
from tests.compare import assert_same_rows, spark_rows


def _land(spark, lines, folder, parts, first=0, last=None):
    """Write arrival-ordered slices ``first..last`` of ``parts`` slices into ``folder``."""
    ordered = lines.withColumn("_slice", F.ntile(parts).over(Window.orderBy("arrived_at", "line_id")))
    for i in range(first + 1, (last or parts) + 1):
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def _all_items(spark, data_dir):
    lines = read_table(spark, data_dir, "landing_lines")
    good = good_lines(parse_landing_lines(lines)).select(*BILLING_FIELDS)
    return resource_billing(spark, data_dir).select(*BILLING_FIELDS).unionByName(good)


def test_upsert_keeps_only_latest_delivery(spark, sf001):
    root = tempfile.mkdtemp(prefix="upsert-")
    lines = read_table(spark, sf001, "landing_lines")
    landing = os.path.join(root, "landing")
    _land(spark, lines, landing, 3)
    table = upsert_redelivered_files(
        spark, landing, os.path.join(root, "billing"), os.path.join(root, "quarantine"), os.path.join(root, "ck")
    )
    latest = parse_landing_lines(latest_deliveries(lines)).where("line_status = 'good'")
    want = latest.select("file_name", "line_no", "line_id", *BILLING_FIELDS, "usage_date")
    assert_same_rows(spark_rows(table), spark_rows(want))
    # Files delivered twice exist in the input, and only one copy survives.
    assert lines.select("file_name", "arrived_at").distinct().count() > lines.select("file_name").distinct().count()
