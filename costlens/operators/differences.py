"""Comparing two copies of the billing table without reading equal parts in full.

Each copy is summarised by account, day and project: its rows, and sums of their hashes,
which don't depend on the order of rows. Accounts whose sums agree are done with; in the
others, days are compared, then projects. Only where those differ are whole rows compared.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.dates import utc_date
from costlens.sources.jsonl import json_line

BRANCHES = ["billing_account_id", "usage_date", "project_id"]
_SUMS = ["row_count", "low", "high"]


def _branches() -> list[Column]:
    return [F.col("billing_account_id"), utc_date("usage_start_time").alias("usage_date"), F.col("project.id").alias("project_id")]


def summarize_export(billing: DataFrame) -> DataFrame:
    """One row for each account, day and project, to be stored beside a copy of the table.

    Rows are hashed as text, which tells a NULL from an empty or absent value. The halves
    of the hashes are added up apart, so the sums can't overflow.
    """
    hashed = billing.select(*_branches(), F.xxhash64(json_line(billing.columns)).alias("hash"))
    half = lambda bits: F.sum(bits.cast("decimal(20,0)"))
    return hashed.groupBy(*BRANCHES).agg(
        F.count("*").cast("decimal(20,0)").alias("row_count"),
        half(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), half(F.shiftrightunsigned("hash", 32)).alias("high"),
    )


def _same(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    return reduce(and_, [a[k].eqNullSafe(b[k]) for k in keys])


def differing_branches(original: DataFrame, copy: DataFrame) -> DataFrame:
    """The accounts, days and projects whose summaries differ, found from the accounts down."""
    negative = copy.select(*BRANCHES, *[(-F.col(c)).alias(c) for c in _SUMS])
    both, found = original.select(*BRANCHES, *_SUMS).unionByName(negative), None
    for depth in range(1, len(BRANCHES) + 1):
        inside = both if found is None else both.join(found, _same(both, found, BRANCHES[: depth - 1]), "left_semi")
        sums = inside.groupBy(*BRANCHES[:depth]).agg(*[F.sum(c).alias(c) for c in _SUMS])
        found = sums.where(reduce(or_, [F.col(c) != 0 for c in _SUMS])).select(*BRANCHES[:depth])
    return found


def export_differences(original: DataFrame, copy: DataFrame, original_summary: DataFrame, copy_summary: DataFrame) -> DataFrame:
    """Rows that one copy has and the other lacks, by account, day and project.

    The summaries are those of :func:`summarize_export`, as stored. Rows are compared whole
    and count as often as they occur; their order doesn't matter. Only the days in which
    summaries differ are read, as a range of usage times that the scan can use, and equal
    tables give no row.
    """
    branches = differing_branches(original_summary, copy_summary).persist()
    try:
        first, last, undated = branches.agg(F.min("usage_date"), F.max("usage_date"), F.count_if(F.col("usage_date").isNull())).first()
        start, day = F.col("usage_start_time"), lambda d, later=0: F.to_timestamp(F.concat(F.date_add(F.lit(d), later).cast("string"), F.lit("T00:00:00Z")))
        dated = (start >= day(first)) & (start < day(last, 1)) if first else F.lit(False)
        wanted = dated | start.isNull() if undated else dated

        def rows(billing: DataFrame, sign: int) -> DataFrame:
            read = billing.where(wanted).select(*_branches(), json_line(billing.columns).alias("line"), F.lit(sign).alias("sign"))
            return read.join(branches, _same(read, branches, BRANCHES), "left_semi")

        more = rows(original, 1).unionByName(rows(copy, -1)).groupBy(*BRANCHES, "line").agg(F.sum("sign").alias("more")).where("more <> 0")
        count = lambda name, sign: F.sum(F.greatest(F.col("more") * sign, F.lit(0))).alias(name)
        return more.groupBy(*BRANCHES).agg(count("missing_rows", 1), count("extra_rows", -1))
    finally:
        branches.unpersist()
