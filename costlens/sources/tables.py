"""Readers for the tables of a data folder.

A data folder holds one Parquet table per name, ``<folder>/<name>.parquet``.
The billing export stores every export table of every account in one table with
a ``source_table`` column. Selecting a family of export tables is a
``startswith`` filter on that column, which Spark pushes into the Parquet scan
(and which prunes directories when the table is partitioned by it).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.sources.jsonl import cluster_by_day
from costlens.sources.schema import RESOURCE_PREFIX


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def billing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every billing line item of every export table, repeats included."""
    return read_table(spark, data_dir, "billing_export")


def billing_family(billing: DataFrame, prefix: str) -> DataFrame:
    """All export tables whose name starts with ``prefix`` read as one table.

    The match is case-sensitive plain text. Repeated rows stay repeated, as a
    union of the member tables would keep them.
    """
    return billing.where(F.col("source_table").startswith(prefix))


def resource_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items of the resource-level export family, the input of the cost views."""
    return billing_family(billing_export(spark, data_dir), RESOURCE_PREFIX)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output under the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a folder that every executor
    can reach; jobs that write tables or keep streaming state put them there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder shared by the cluster and read it back.

    Later steps then read files that survive the loss of an executor, and the
    work behind ``df`` runs once.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A version of :func:`stored` whose folders are removed at the end of the block.

    What the block returns must be stored by then, since it can't read them any more.
    """
    written = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        spark, path = df.sparkSession, workspace(df.sparkSession, name)
        written.append((spark, path))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        for spark, path in written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def replace_days(rows: DataFrame, table: str, days: Iterable[date | None]) -> None:
    """Replace the ``usage_date`` partitions of ``days`` in a stored table by ``rows``.

    Days without rows are replaced by an empty partition, so withdrawn rows don't
    stay. ``rows`` is evaluated twice and must not read the partitions it replaces.
    A large day is written by several tasks.
    """
    cluster_by_day(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("usage_date").parquet(table)
    filled = {r[0] for r in rows.select("usage_date").distinct().collect()}
    for day in set(days) - filled:
        folder = os.path.join(table, f"usage_date={'__HIVE_DEFAULT_PARTITION__' if day is None else day.isoformat()}")
        if path_exists(rows.sparkSession, folder):
            rows.drop("usage_date").limit(0).write.mode("overwrite").parquet(folder)
