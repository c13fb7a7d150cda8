"""Schemas, table readers and writers, and landed-line parsing."""

from costlens.sources.schema import (
    BILLING_SCHEMA,
    BILLING_FIELDS,
    LANDING_SCHEMA,
    SENT_ALERTS_SCHEMA,
    RESOURCE_PREFIX,
    STANDARD_PREFIX,
)
from costlens.sources.tables import read_table, billing_export, resource_billing, billing_family, workspace
from costlens.sources.landing import parse_landing_lines, good_lines, bad_lines, latest_deliveries

__all__ = [
    "BILLING_SCHEMA",
    "BILLING_FIELDS",
    "LANDING_SCHEMA",
    "SENT_ALERTS_SCHEMA",
    "RESOURCE_PREFIX",
    "STANDARD_PREFIX",
    "read_table",
    "billing_export",
    "resource_billing",
    "billing_family",
    "workspace",
    "parse_landing_lines",
    "good_lines",
    "bad_lines",
    "latest_deliveries",
]
