"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.sources.tables import workspace


def _stored(df: DataFrame) -> DataFrame:
    # Cuts the plan, which would double with every round, in files that outlive an executor.
    path = workspace(df.sparkSession, "linked")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node of its group, for all nodes of the links
    ``a`` to ``b``.

    In each round a node takes the smallest label among its neighbours, then the label that
    this one's node has, until nothing changes.
    """
    links = _stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _stored(links.select(F.col("a").alias("node"), F.least("a", "b").alias("first")).groupBy("node").agg(F.min("first").alias("first")))
    while True:
        near = links.join(labels.toDF("b", "first"), "b").groupBy(F.col("a").alias("node")).agg(F.min("first").alias("near"))
        new = labels.join(near, "node").select("node", "first", F.least("first", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("first").alias("then"))
        new = _stored(new.join(jump, "next").select("node", F.col("then").alias("now"), "first"))
        labels = new.select("node", F.col("now").alias("first"))
        if new.where("now <> first").isEmpty():
            return labels
