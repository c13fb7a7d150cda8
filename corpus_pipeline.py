"""From raw documents to packed training sequences.

Documents of no clear language go first, then those that fail the quality rules; of
each group of near duplicates one stays, and what is left is packed. Every stage is
stored before the next one reads it.
"""

from __future__ import annotations

import os
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import curve_packing, language_id, quality_divergence, shingle_join
from costlens.llm.word_tokens import tokenizer_folder
from costlens.sources.tables import read_table, scratch, stored


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose best two languages are nearly as likely, or that have no letters."""
    whole = docs.select("text", F.struct("*").alias("document"))  # apart from the columns that the operator adds
    return language_id.identify(whole, language_id.learn_dictionaries(docs)).where("accepted").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    whole = docs.select("text", "lang", F.struct("*").alias("document"))
    return quality_divergence.judge_quality(whole, ["document"]).where("kept").select("document.*")


def _without(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``row`` is not in ``others``.

    Every task gets the numbers to leave out as bitmaps, about a bit for each row, so
    whole documents are not moved to meet them. That needs numbers without large gaps.
    """
    place = F.bitmap_bit_position("row")
    bits = others.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (place % 8).cast("int")) == 1
    return (
        rows.withColumn("bucket", F.bitmap_bucket_number("row")).join(F.broadcast(bits), "bucket", "left")
        .where(~F.coalesce(found, F.lit(False))).select(*rows.columns)
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id.

    Rows count by themselves, so repeated rows are near duplicates too, and a doc_id
    may be NULL or stand for several texts. Rows without words are in no group.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "pipeline-rows")
    groups = shingle_join.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    moved = stored(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")), "pipeline-groups")
    members = moved.unionByName(moved.select(F.col("group").alias("row"), "group").distinct())
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = members.join(rows.select("row", "document.doc_id"), "row").groupBy("group").agg(F.min(order).alias("first")).select("first.row")
    return _without(rows, members.join(first, "row", "left_anti")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens, alike ones together."""
    return curve_packing.pack_documents(docs, os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_clear_language),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces.

    The documents of a stage are removed once the next one has stored its own.
    """
    docs, before = read_table(spark, sf_dir, "documents"), ExitStack()
    for name, stage in STAGES[:-1]:
        here = ExitStack()
        docs = here.enter_context(scratch())(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
        before.close()
        before = here
    with before:
        return stored(STAGES[-1][1](spark, docs, sf_dir), f"pipeline-{STAGES[-1][0]}")
