"""Label governance: untagged spend, infrastructure-as-code coverage, label-key
inventory, conflicting labels and project/resource environment mismatches.

All of these fold each row's label array with higher-order functions (no
explode of labels against costs) and end in one partially aggregated group-by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.billing import credit_total, first_label_value, matching_label_values
from costlens.functions.money import money, round_div, to_double
from costlens.operators.line_items import DEFAULT_RULES, AllocationRule


def _rule(rules: Sequence[AllocationRule], dimension: str) -> AllocationRule:
    return next(r for r in rules if r.dimension == dimension)


def untagged_spend_by_project(billing: DataFrame, rules: Sequence[AllocationRule] = DEFAULT_RULES) -> DataFrame:
    """Per project: net cost, the part whose environment or cost centre is
    unallocated, and that part's percentage."""
    env, cc = _rule(rules, "environment"), _rule(rules, "cost_center")
    untagged = (first_label_value("labels", env.keys, env.default) == env.default) | (
        first_label_value("labels", cc.keys, cc.default) == cc.default
    )
    # A row without a cost has no net cost, but its project is still listed.
    rows = billing.select(
        F.col("project.id").alias("project_id"),
        (money("cost") + credit_total("credits")).alias("_net"),
        untagged.alias("_untagged"),
    )
    net = F.round(F.sum("_net"), 4)
    untagged_net = F.round(F.coalesce(F.sum(F.when(F.col("_untagged"), F.col("_net"))), F.lit(0)), 4)
    return rows.groupBy("project_id").agg(
        to_double(net).alias("net_cost"),
        to_double(untagged_net).alias("untagged_net"),
        to_double(round_div(100 * untagged_net, net, 2)).alias("untagged_pct"),
    )


def iac_coverage_by_project(billing: DataFrame, rules: Sequence[AllocationRule] = DEFAULT_RULES) -> DataFrame:
    """Per project: gross cost, the part managed by an infrastructure-as-code
    tool (``managed_by`` not the default) and its percentage."""
    mb = _rule(rules, "managed_by")
    rows = billing.select(
        F.col("project.id").alias("project_id"),
        money("cost").alias("_gross"),
        (first_label_value("labels", mb.keys, mb.default) != mb.default).alias("_managed"),
    )
    gross = F.round(F.sum("_gross"), 4)
    managed = F.round(F.coalesce(F.sum(F.when(F.col("_managed"), F.col("_gross"))), F.lit(0)), 4)
    return rows.groupBy("project_id").agg(
        to_double(gross).alias("gross_cost"),
        to_double(managed).alias("managed_gross"),
        to_double(round_div(100 * managed, gross, 2)).alias("managed_pct"),
    )


def label_entries(billing: DataFrame) -> DataFrame:
    """One row per resource label entry: ``label_key``, ``value`` and
    ``first_of_key`` (true on the first entry of its key within the line item).

    Only the two label strings leave the row; its cost does not travel.
    """
    tagged = F.transform(
        "labels",
        lambda l, i: F.struct(
            l.getField("key").alias("label_key"),
            l.getField("value").alias("value"),
            (~F.exists(F.slice("labels", 1, i), lambda e: e.getField("key").eqNullSafe(l.getField("key")))).alias(
                "first_of_key"
            ),
        ),
    )
    return billing.select(F.inline(tagged))


def label_key_inventory(billing: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per resource label key in use, with how it is used and whether
    the allocation rules read it (or only a different-case spelling of it).

    One aggregate over label entries (the single distinct count is planned as
    a two-level aggregation keyed first by key and value); the rule keys, a
    small configuration table, are joined to the per-key result.
    """
    per_key = label_entries(billing).groupBy("label_key").agg(
        F.count(F.when(F.col("first_of_key"), 1)).alias("line_items"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("value").alias("distinct_values"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_values"),
    )
    keys = rules.select("label_key").distinct()
    exact = keys.select(F.col("label_key").alias("_exact"))
    lowered = keys.select(F.col("label_key").alias("_lower"))
    out = per_key.join(exact, per_key["label_key"] == exact["_exact"], "left").join(
        lowered, F.lower(per_key["label_key"]) == lowered["_lower"], "left"
    )
    allocated = out["_exact"].isNotNull()
    return out.select(
        "label_key",
        "line_items",
        "entries",
        "distinct_values",
        "null_values",
        "empty_values",
        allocated.alias("allocated"),
        (~allocated & out["_lower"].isNotNull()).alias("case_variant"),
    )


def approx_distinct_label_values(billing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per resource label key: exact entry count and an approximate count of
    distinct non-NULL values (HyperLogLog++ with relative standard deviation
    ``rsd``), which needs a fixed-size sketch per key however many values a
    free-text label takes."""
    return label_entries(billing).groupBy("label_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct_values"),
    )


def conflicting_labels(billing: DataFrame, rules: Sequence[AllocationRule] = DEFAULT_RULES,
                       dimensions: Sequence[str] = ("environment", "cost_center")) -> DataFrame:
    """Per project and dimension: line items whose matching labels hold two or
    more distinct values (NULL counting as one), so the first silently wins."""
    dims = [_rule(rules, d) for d in dimensions]
    per_dim = F.array(
        *[
            F.struct(
                F.lit(r.dimension).alias("dimension"),
                (
                    F.size(F.array_distinct(F.transform(matching_label_values("labels", r.keys), lambda l: l.getField("value"))))
                    >= 2
                ).alias("conflict"),
            )
            for r in dims
        ]
    )
    rows = billing.select(
        F.col("project.id").alias("project_id"),
        money("cost").alias("_gross"),
        F.inline(per_dim),
    ).where(F.col("conflict"))
    return rows.groupBy("project_id", "dimension").agg(
        F.count(F.lit(1)).alias("line_items"),
        to_double(F.round(F.sum("_gross"), 4)).alias("gross_cost"),
    )


def project_label_mismatch(billing: DataFrame, rules: Sequence[AllocationRule] = DEFAULT_RULES,
                           project_key: str = "environment") -> DataFrame:
    """Per project: cost whose resource environment disagrees with the
    project's own ``environment`` label (or the project has none)."""
    env = _rule(rules, "environment")
    resource_env = first_label_value("labels", env.keys, env.default)
    project_env = first_label_value("project.labels", [project_key], None)
    mismatch = project_env.isNull() | (project_env != resource_env)
    rows = billing.where(F.col("project").isNotNull()).select(
        F.col("project.id").alias("project_id"), money("cost").alias("_gross"), mismatch.alias("_mismatch")
    )
    return rows.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count(F.when(F.col("_mismatch"), 1)).alias("mismatched_items"),
        to_double(
            F.round(F.coalesce(F.sum(F.when(F.col("_mismatch"), F.col("_gross"))), F.lit(0)), 4)
        ).alias("mismatched_gross"),
    )
