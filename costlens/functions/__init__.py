"""Column expressions shared by the operators."""

from costlens.functions.money import (
    MONEY,
    MONEY_SUM,
    AMOUNT4,
    money,
    to_double,
    round_div,
)
from costlens.functions.dates import utc_date, month_start, week_start, utc_iso_text
from costlens.functions.billing import credit_total, first_label_value, matching_label_values
from costlens.functions.text import fixed_decimals
from costlens.functions.binding import let

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "AMOUNT4",
    "money",
    "to_double",
    "round_div",
    "utc_date",
    "month_start",
    "week_start",
    "utc_iso_text",
    "credit_total",
    "first_label_value",
    "matching_label_values",
    "fixed_decimals",
    "let",
]
