"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.sources.tables import scratch, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``,
    which has the columns ``a`` and ``b``.

    In each round every node joins the neighbour, or stays itself, whichever has
    the smallest hash of that round, and links between joined nodes are drawn anew.
    Hashes change with the round, so long chains shrink as fast as other shapes.
    """
    with scratch() as kept:
        return stored(_components(links, kept), "components")


def _components(links: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    edges = stored(links.select("a", "b").where("a <> b"), "components-links")
    labels, turn = None, 0
    while not edges.isEmpty():
        rank = lambda c, turn=turn: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("id"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            F.col("a").alias("node"), F.least("best", rank("a"))["id"].alias("parent")
        )
        joined = stored(joined, "components-round")
        to = lambda end: joined.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_to"))
        if labels is None:
            labels = joined
        else:
            labels = labels.join(joined.toDF("parent", "next"), "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))
            labels = stored(labels, "components-labels")
        edges = edges.join(to("a"), "a").join(to("b"), "b").where("a_to <> b_to").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")
        ).distinct()
        edges, turn = stored(edges, "components-links"), turn + 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("parent").agg(F.min("node").alias("component"))
    return labels.join(smallest, "parent").select("node", "component")
