"""Label values that are probably misspellings of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.operators.linked import linked_groups


def label_spelling_groups(billing: DataFrame, min_length: int = 4) -> DataFrame:
    """Values of a resource label key that differ only in case, outer white space or one
    character, directly or through others, and the value to keep.

    Returns ``label_key`` (in lower case), each exact ``label_value`` of a group of two or
    more, ``kept_value`` (the one on most line items, ties to the first) and ``line_items``.
    One character inserted, removed or replaced counts only if both values have
    ``min_length`` characters and the same digits, so ``team1`` and ``team2`` stay apart.

    No two values are compared. Values that differ in one replaced character are equal with
    that place left open, so they meet in one group and are all linked to its first. A value
    with a character too many equals another one once that character is taken out.
    """
    label = lambda l: F.struct(F.lower(l["key"]).alias("key"), l["value"].alias("value"))
    named = F.filter("labels", lambda l: l["key"].isNotNull() & l["value"].rlike(r"(?U)\S"))
    counts = billing.select(F.explode(F.array_distinct(F.transform(named, label))).alias("l")).groupBy("l.key", "l.value").agg(F.count("*").alias("line_items"))
    text = F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""))
    counts = counts.withColumn("node", F.struct("key", text.alias("text")))

    nodes = counts.select("node").distinct().where(F.length("node.text") >= min_length)
    digits = F.regexp_replace("node.text", r"(?U)\D", "")
    places = F.sequence(F.lit(1), F.length("node.text"))
    without = F.concat(F.expr("left(node.text, place - 1)"), F.expr("substr(node.text, place + 1)"))
    cut = nodes.select("node", digits.alias("digits"), F.explode(places).alias("place")).withColumn("rest", without)
    same_rest = Window.partitionBy("node.key", "digits", "place", F.xxhash64("rest"), "rest")
    replaced = cut.select(F.col("node").alias("a"), F.min("node").over(same_rest).alias("b")).where("a <> b")
    shorter = nodes.select(F.col("node").alias("b"), digits.alias("digits"))
    removed = cut.select(F.col("node").alias("a"), F.struct(F.col("node.key").alias("key"), F.col("rest").alias("text")).alias("b"), "digits").join(shorter, ["b", "digits"])
    groups = linked_groups(replaced.unionByName(removed.select("a", "b")).distinct())

    grouped = counts.join(groups, "node", "left").withColumn("group", F.coalesce("first", "node"))
    whole = Window.partitionBy("group")
    kept = F.min(F.struct((-F.col("line_items")).alias("less"), "value")).over(whole)["value"]
    grouped = grouped.withColumns({"kept_value": kept, "values": F.count("*").over(whole)}).where("values > 1")
    return grouped.select(F.col("key").alias("label_key"), F.col("value").alias("label_value"), "kept_value", "line_items")
