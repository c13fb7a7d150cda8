"""Per-line-item projections: flattening and label allocation.

Everything here is a narrow projection (no shuffle) that runs inside the scan's
stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.billing import credit_total, first_label_value
from costlens.functions.dates import utc_date


@dataclass(frozen=True)
class AllocationRule:
    """Which resource-label keys feed an allocation dimension, and its default."""

    dimension: str
    keys: tuple[str, ...]
    default: str


# The allocation dimensions of the governance view: label keys in priority-free
# order (the first matching label in the array wins) and the default value.
DEFAULT_RULES: tuple[AllocationRule, ...] = (
    AllocationRule("environment", ("env", "environment"), "unallocated"),
    AllocationRule("cost_center", ("cost_center", "cc"), "unallocated"),
    AllocationRule("managed_by", ("managed_by",), "manual"),
)


def usage_date(ts: Column | str = "usage_start_time") -> Column:
    """UTC date of the usage start; a charge is never split across days."""
    return utc_date(ts)


def flatten_line_items(billing: DataFrame) -> DataFrame:
    """One flat row per line item.

    Columns: ``usage_date, service_id, service_description, sku_id,
    sku_description, project_id, project_name, currency, gross_cost,
    total_credits``. ``gross_cost`` is the cost unchanged and ``total_credits``
    the exact sum of the row's credit amounts (0 when there are none). Credits
    are folded, never exploded, so each cost appears once.
    """
    return billing.select(
        usage_date().alias("usage_date"),
        F.col("service.id").alias("service_id"),
        F.col("service.description").alias("service_description"),
        F.col("sku.id").alias("sku_id"),
        F.col("sku.description").alias("sku_description"),
        F.col("project.id").alias("project_id"),
        F.col("project.name").alias("project_name"),
        F.col("currency"),
        F.col("cost").alias("gross_cost"),
        credit_total("credits").cast("double").alias("total_credits"),
    )


def rules_from_table(rules: DataFrame) -> tuple[AllocationRule, ...]:
    """Allocation rules from a rules table (``dimension, label_key, default_value``).

    Dimensions come in the order of their first rule. The rules become column
    expressions, so they are read to the driver like any job setting: one row
    for each dimension, with its label keys.
    """
    rows = (
        rules.groupBy("dimension")
        .agg(
            F.sort_array(F.collect_set("label_key")).alias("keys"),
            F.min("default_value").alias("default_value"),
            F.min("rule_id").alias("first_rule"),
        )
        .orderBy("first_rule", "dimension")
        .collect()
    )
    return tuple(AllocationRule(r["dimension"], tuple(r["keys"]), r["default_value"]) for r in rows)


def allocation_columns(rules: Sequence[AllocationRule] = DEFAULT_RULES, labels: str = "labels") -> Mapping[str, Column]:
    """One column per allocation dimension, resolved from the resource labels."""
    return {r.dimension: first_label_value(labels, r.keys, r.default) for r in rules}


def allocate_labels(billing: DataFrame, rules: Sequence[AllocationRule] = DEFAULT_RULES) -> DataFrame:
    """Add one column per allocation dimension (by default ``environment``,
    ``cost_center`` and ``managed_by``) resolved from the resource labels.

    Only resource labels are read; the project's own labels are ignored.
    """
    return billing.withColumns(dict(allocation_columns(rules)))


def line_item_allocation(billing: DataFrame, rules: Sequence[AllocationRule] = DEFAULT_RULES) -> DataFrame:
    """Each line item tagged with its allocation dimensions, date, project, service and cost."""
    alloc = allocation_columns(rules)
    return billing.select(
        usage_date().alias("usage_date"),
        F.col("project.id").alias("project_id"),
        F.col("service.description").alias("service_description"),
        *[c.alias(name) for name, c in alloc.items()],
        F.col("cost"),
    )
