"""Report a project and service once when its billing lines stop arriving.

A batch first reduces its lines to one row for each series and delivery time, on every
task before the shuffle. What is remembered between batches is one row a series: when its
last line arrived, its latest usage date, and whether its silence was reported. Batches
write it to two folders in turn and read the one before, so a replayed batch starts from
the same memory and reports the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.operators.anomalies import SERIES
from costlens.sources.landing import parse_landing_lines
from costlens.sources.schema import LANDING_SCHEMA

_MEMORY = "project_id string, service_description string, arrived_at timestamp, last_usage_date date, reported boolean"


def _watch(spark: SparkSession, lines: DataFrame, batch: int, root: str, days: int) -> None:
    memory = lambda n: os.path.join(root, f"memory-{n % 2}")
    arrivals = parse_landing_lines(lines).where("line_status = 'good'").select(
        F.col("project.id").alias("project_id"), F.col("service.description").alias("service_description"),
        "arrived_at", F.col("usage_date").alias("last_usage_date"), F.lit(False).alias("reported"),
    )
    if batch:
        arrivals = arrivals.unionByName(spark.read.schema(_MEMORY).parquet(memory(batch - 1)))
    arrivals = arrivals.groupBy(*SERIES, "arrived_at").agg(F.max("last_usage_date").alias("last_usage_date"), F.max("reported").alias("reported"))
    # Any line shows that time went on, also a bad one or one of another series.
    now = lines.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    order = Window.partitionBy(*SERIES).orderBy("arrived_at")
    following = F.lead(F.unix_micros("arrived_at")).over(order)
    silent = F.coalesce("following", F.lit(now)) - F.unix_micros("arrived_at") > days * 86_400_000_000
    found = (
        arrivals.withColumns({"following": following, "last_usage_date": F.max("last_usage_date").over(order)})
        .withColumn("silent", F.coalesce(silent, F.lit(False))).persist()
    )
    try:
        reports = found.where("silent and not reported").select(*SERIES, F.col("arrived_at").alias("last_arrived_at"), "last_usage_date")
        reports.write.mode("overwrite").parquet(os.path.join(root, "silences", f"batch={batch}"))
        last = found.where("following is null").select(*SERIES, "arrived_at", "last_usage_date", F.expr("silent or reported").alias("reported"))
        last.write.mode("overwrite").parquet(memory(batch))
    finally:
        found.unpersist()


def silent_series(spark: SparkSession, landing: str, root: str, days: int = 7, max_files_per_trigger: int = 100) -> DataFrame:
    """Take in every landed file not yet taken in, in order of arrival, and return all
    silences reported so far.

    A series is a project id and service. It falls silent when none of its good lines
    arrives within ``days`` after one, and any landed line arrives later than that. Each
    batch reports the silences that it shows, and none twice. A series that returns can
    fall silent again. ``last_usage_date`` is the latest UTC date in its lines until then.
    """
    stream = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda lines, batch: _watch(spark, lines, batch, root, days))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    reported = spark.read.schema("project_id string, service_description string, last_arrived_at timestamp, last_usage_date date")
    return reported.parquet(os.path.join(root, "silences", "batch=*"))
