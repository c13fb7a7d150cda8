"""Merge landed billing files into a day-partitioned line-item table so that a
redelivered file replaces its earlier delivery instead of adding to it.

A delivery is the lines sharing a file name and arrival time. A table of deliveries
remembers each one with the usage days it holds, also those of only bad lines. A
micro-batch reads and rewrites just the days that its files have ever touched:
rows of other files stay, and each file keeps the good lines of its latest
delivery. The new partitions are checkpointed to reliable storage before they
replace what they were read from. Stored lines that a batch carries again are
taken from the batch, so a replayed batch gives the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.sources.landing import bad_lines, parsed_once
from costlens.sources.schema import BILLING_FIELDS, LANDING_SCHEMA
from costlens.sources.tables import path_exists, replace_days

MERGED_COLUMNS = ["file_name", "line_no", "line_id", *BILLING_FIELDS, "usage_date"]
# Stored rows also keep their delivery's arrival time.
STORED_COLUMNS = ["file_name", "line_no", "line_id", "arrived_at", *BILLING_FIELDS, "usage_date"]


def _merge_batch(spark: SparkSession, lines: DataFrame, batch_id: int, table: str, quarantine: str, deliveries: str) -> None:
    with parsed_once(lines) as parsed:
        name = f"batch={batch_id:09d}"
        bad_lines(parsed).write.mode("overwrite").parquet(os.path.join(quarantine, name))
        parsed.select("file_name", "arrived_at", "usage_date").distinct().write.mode("overwrite").parquet(os.path.join(deliveries, name))
        good = parsed.where(F.col("line_status") == "good").select(*STORED_COLUMNS)
        files = lines.select("file_name").distinct()
        known = spark.read.parquet(deliveries).join(files, "file_name", "left_semi")
        latest = known.groupBy("file_name").agg(F.max("arrived_at").alias("_latest"))
        touched = [r[0] for r in known.select("usage_date").distinct().collect()]  # calendar days
        merged = good
        if path_exists(spark, table):
            day = F.col("usage_date")
            current = _stored(spark, table).where(day.isin([d for d in touched if d]) | (day.isNull() if None in touched else F.lit(False)))
            again = current.join(good.select("line_id"), "line_id", "left_anti").select(*STORED_COLUMNS)
            merged = again.unionByName(good)
        merged = merged.join(latest, "file_name", "left").where(F.col("_latest").isNull() | (F.col("arrived_at") == F.col("_latest")))
        replace_days(merged.select(*STORED_COLUMNS).checkpoint(eager=True), table, touched)


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*STORED_COLUMNS)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged line-item table."""
    return spark.read.parquet(table).select(*MERGED_COLUMNS)


def upsert_redelivered_files(
    spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str, max_files_per_trigger: int = 100
) -> DataFrame:
    """Merge every landed file not yet merged, oldest first, and return the table.

    The table holds one row per good line of the latest delivery of each file,
    partitioned by ``usage_date``; bad lines of merged deliveries go to
    ``quarantine``. ``checkpoint`` keeps the stream's progress between runs, and
    ``<table>-deliveries`` the deliveries seen.
    """
    if not spark.sparkContext.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(root)
    stream = (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(spark, batch, batch_id, table, quarantine, f"{table}-deliveries")

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_merged(spark, table)
