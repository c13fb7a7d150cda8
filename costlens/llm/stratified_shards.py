"""Sharding by proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source. A row's
fractional rank is its place in its source between 0 and 1, so sorting all rows
by it deals every source out evenly, and any cut of that order matches the mixture.

No window ever holds a whole source: ranks are taken in cells of about
``rows_per_cell`` rows and shifted by the running totals of the cells before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interleave(
    df: DataFrame, key: str = "doc_id", stratum: str = "source", shards: int = 40,
    seed: int = 7, rows_per_cell: int = 20_000,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1, sizes at most one apart) and ``slot``
    (gapless from 0 in each shard). Input columns of these names are replaced.

    NULL is a stratum of its own, and a NULL key is a value like any other. Rows
    with equal keys are ordered by their other columns; equal rows are
    interchangeable. An empty table gives an empty result.
    """
    df = df.drop("shard", "slot")
    n = df.count()
    cells = max(1, -(-n // rows_per_cell))
    plain = [F.col(f"`{f.name}`") for f in df.schema if "map<" not in f.dataType.simpleString()]
    rows = df.select(
        F.struct("*").alias("row"),
        F.when(F.col(stratum).isNull(), "").otherwise(F.concat(F.lit("="), F.col(stratum).cast("string"))).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("shuffled"),
        F.xxhash64(*plain).alias("tie"),
    ).withColumn("cell", F.pmod("shuffled", F.lit(cells)))

    before = Window.partitionBy("stratum").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        rows.groupBy("stratum", "cell").agg(F.count("*").alias("size"))
        .withColumn("skip", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("total", F.sum("size").over(Window.partitionBy("stratum")))
    )
    in_cell = Window.partitionBy("stratum", "cell").orderBy("shuffled", "tie")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell)).join(sizes, ["stratum", "cell"])
    ranked = ranked.withColumn("fraction", (F.col("skip") + F.col("rank") - 0.5) / F.col("total"))
    ranked = ranked.withColumn("band", F.floor(F.col("fraction") * cells)).drop("skip", "total", "size", "cell", "rank")

    # One row for each cell: few enough for a running total in one task.
    bands = ranked.groupBy("band").agg(F.count("*").alias("size"))
    up_to = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("band", F.coalesce(F.sum("size").over(up_to), F.lit(0)).alias("skip"))
    in_band = Window.partitionBy("band").orderBy("fraction", "stratum", "shuffled", "tie")
    placed = ranked.withColumn("n", F.row_number().over(in_band)).join(bands, "band")
    place = F.col("skip") + F.col("n") - 1
    shard = _div(place * shards, n)
    return placed.select("row", place.alias("place"), shard.alias("shard")).select(
        "row.*", F.col("shard").cast("int"), (F.col("place") - _div(F.col("shard") * n + shards - 1, shards)).alias("slot")
    )


def _div(a: Column, b: int) -> Column:
    """Whole-number division; 0 for an empty table's divisor."""
    return F.floor((a - F.pmod(a, F.lit(max(1, b)))) / max(1, b))


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Assign every document to a shard. Its size is the text's UTF-8 bytes plus 16."""
    text = F.coalesce("text", F.lit(""))
    slim = documents.select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(slim, shards=shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
