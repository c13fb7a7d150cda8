"""The incremental jobs over a data folder: its billing_export is what was loaded
before, and the files of its landing_lines are what has landed since.

Each writes its tables under a fresh folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.sources.tables import read_table, resource_billing, workspace
from costlens.streaming import refresh, retract, silence, upsert


def _landing(data_dir: str) -> str:
    # As a pattern, since a stream takes the path of a single file only so.
    return os.path.join(data_dir, "landing_lines.parquet*")


def refresh_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the landed files and return the daily cost table."""
    paths = refresh.LedgerPaths(workspace(spark, "refresh_daily_costs"))
    refresh.build_start_state(spark, resource_billing(spark, data_dir), paths)
    return refresh.refresh_daily_costs(spark, _landing(data_dir), paths)


def stream_anomaly_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the landed files and return the anomaly scores, late lines included."""
    paths = refresh.LedgerPaths(workspace(spark, "stream_anomaly_rescoring"))
    refresh.build_start_state(spark, resource_billing(spark, data_dir), paths, rescore=True)
    refresh.run_landing_stream(spark, _landing(data_dir), paths, rescore=True)
    return refresh.read_scored(spark, paths)


def stream_new_alerts(spark: SparkSession, data_dir: str, sent_at: str = "2026-07-01T08:00:00Z") -> DataFrame:
    """Take in the landed files and return every alert posted, each series-day once."""
    paths = refresh.LedgerPaths(workspace(spark, "stream_new_alerts"))
    how = {"rescore": True, "alerts_sent": read_table(spark, data_dir, "sent_alerts"), "sent_at": F.to_timestamp(F.lit(sent_at))}
    refresh.build_start_state(spark, resource_billing(spark, data_dir), paths, **how)
    refresh.run_landing_stream(spark, _landing(data_dir), paths, **how)
    return refresh.read_outbox(spark, paths)


def upsert_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files and return the lines of each file's latest delivery."""
    root = workspace(spark, "upsert_redelivered_files")
    table, quarantine, progress = (os.path.join(root, x) for x in ("billing", "quarantine", "_checkpoint"))
    return upsert.upsert_redelivered_files(spark, _landing(data_dir), table, quarantine, progress)


def retractable_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the landed files and return the daily costs with each file's latest delivery only."""
    root = workspace(spark, "retractable_daily_costs")
    retract.build_retractable_state(resource_billing(spark, data_dir), root)
    return retract.retractable_daily_costs(spark, _landing(data_dir), root)


def stream_silent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landed files and return every series that stopped arriving for over a week."""
    return silence.silent_series(spark, _landing(data_dir), workspace(spark, "stream_silent_series"))
