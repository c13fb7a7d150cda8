"""Keep daily costs right while billing files land, where a redelivered file replaces its
earlier delivery.

Sums can be taken back as well as added. Storage under one root folder:

* ``deliveries/batch=<N>/``  what each delivery of a file adds to each daily cost: lines,
  costs, gross cost and credits. A delivery without good lines has one empty row;
* ``changes/usage_date=<d>/batch=<N>/``  signed sums: what a batch adds to a daily cost, less
  what it withdraws. The start state is batch -1;
* ``daily/usage_date=<d>/``  the daily costs, which are the sums of all changes of a day;
* ``quarantine/batch=<N>/``  bad lines.

A batch looks up its files' earlier deliveries, writes the difference between what counted
before and what counts now, and rebuilds only the days in which something differs. It reads
no line again. A replayed batch overwrites its own folders, so it counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.billing import credit_total
from costlens.functions.dates import utc_date
from costlens.functions.money import AMOUNT4, MONEY_SUM, money, to_double
from costlens.sources.landing import bad_lines, parsed_once
from costlens.sources.schema import LANDING_SCHEMA
from costlens.sources.tables import replace_days
from costlens.streaming.refresh import DAILY_COLUMNS

_KEYS = ["usage_date", "service_description", "project_id", "project_name", "currency"]
_KEY_TYPES = "usage_date date, service_description string, project_id string, project_name string, currency string"
_SUMS = {"lines": "bigint", "costs": "bigint", "gross": MONEY_SUM, "credits": MONEY_SUM}
_SUM_TYPES = ", ".join(f"{name} {kind}" for name, kind in _SUMS.items())


def _added_up(items: DataFrame, *by: str) -> DataFrame:
    """Sums of line items by daily cost, and by ``by``."""
    keys = [
        utc_date("usage_start_time").alias("usage_date"), F.col("service.description").alias("service_description"),
        F.col("project.id").alias("project_id"), F.col("project.name").alias("project_name"), "currency",
    ]
    sums = [F.count("*"), F.count("cost"), F.coalesce(F.sum(money("cost")), F.lit(0)), F.sum(credit_total("credits"))]
    return items.groupBy(*by, *keys).agg(*[s.cast(kind).alias(name) for s, (name, kind) in zip(sums, _SUMS.items())])


def _write_changes(changes: DataFrame, root: str, batch: int) -> None:
    rows = changes.withColumn("batch", F.lit(batch)).repartition("usage_date")
    write = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    write.partitionBy("usage_date", "batch").parquet(os.path.join(root, "changes"))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily costs from all changes; a group whose last line was withdrawn has no row."""
    changes = spark.read.schema(f"{_KEY_TYPES}, {_SUM_TYPES}, batch long").parquet(os.path.join(root, "changes"))
    sums = changes.groupBy(*_KEYS).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in _SUMS.items()]).where("lines > 0")
    rounded = lambda c: to_double(F.round(c, 4).cast(AMOUNT4))
    gross = F.when(F.col("costs") > 0, F.col("gross"))
    return sums.select(
        *_KEYS, rounded(gross).alias("total_gross_cost"), rounded(F.col("credits")).alias("total_credits"), rounded(gross + F.col("credits")).alias("net_cost")
    ).select(*DAILY_COLUMNS)


def build_retractable_state(billing: DataFrame, root: str) -> None:
    """Store the daily costs of line items that no file delivery will replace."""
    _write_changes(_added_up(billing), root, -1)
    _daily(billing.sparkSession, root).repartition("usage_date").write.partitionBy("usage_date").parquet(os.path.join(root, "daily"))


def _take_in(spark: SparkSession, lines: DataFrame, batch: int, root: str) -> None:
    deliveries, name = os.path.join(root, "deliveries"), f"batch={batch}"
    with parsed_once(lines) as parsed:
        bad_lines(parsed).write.mode("overwrite").parquet(os.path.join(root, "quarantine", name))
        new = _added_up(parsed.where("line_status = 'good'"), "file_name", "arrived_at")
        seen = parsed.select("file_name", "arrived_at").distinct()
        new.unionByName(seen, allowMissingColumns=True).write.mode("overwrite").parquet(os.path.join(deliveries, name))
        files = seen.select("file_name").distinct()
        stored = spark.read.schema(f"file_name string, arrived_at timestamp, {_KEY_TYPES}, {_SUM_TYPES}, batch long").parquet(deliveries)
        known = stored.where(F.col("batch") <= batch).join(files, "file_name", "left_semi")
        earlier = F.col("batch") < batch
        counts = known.groupBy("file_name").agg(F.max("arrived_at").alias("now"), F.max(F.when(earlier, F.col("arrived_at"))).alias("before"))
        counted = lambda when: F.coalesce(F.col("arrived_at") == F.col(when), F.lit(False))
        sign = counted("now").cast("int") - (earlier & counted("before")).cast("int")
        signed = known.join(counts, "file_name").withColumn("sign", sign).where("sign <> 0 and lines > 0")
        changes = signed.groupBy(*_KEYS).agg(*[F.sum(F.col(c) * F.col("sign")).cast(kind).alias(c) for c, kind in _SUMS.items()])
        changes = changes.where(" or ".join(f"{c} <> 0" for c in _SUMS)).persist()
        try:
            _write_changes(changes, root, batch)
            touched = [r[0] for r in changes.select("usage_date").distinct().collect()]  # calendar days
        finally:
            changes.unpersist()
    if touched:
        day = F.col("usage_date")
        here = day.isin([d for d in touched if d]) | (day.isNull() if None in touched else F.lit(False))
        replace_days(_daily(spark, root).where(here), os.path.join(root, "daily"), touched)


def retractable_daily_costs(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Take in every landed file not yet taken in, oldest first, and return the daily costs.

    They equal the daily cost view over the start state (:func:`build_retractable_state`)
    and the good lines of each file's latest delivery, however the stream is cut into batches.
    """
    stream = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda lines, batch: _take_in(spark, lines, batch, root))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(f"{_KEY_TYPES}, total_gross_cost double, total_credits double, net_cost double").parquet(os.path.join(root, "daily")).select(*DAILY_COLUMNS)
