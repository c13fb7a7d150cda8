"""Sequential per-series scoring for :func:`anomalies_excluding_past_spikes`.

Runs inside a grouped pandas function, on one series at a time. Money is held
as integers in units of 0.0001, so means and ratios are exact fractions and
rounding is half away from zero, as in the window-based scoring.
"""

from __future__ import annotations

from collections import deque
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd

_UNIT = 10_000


def _to_units(x) -> int | None:
    if x is None or (isinstance(x, float) and x != x):
        return None
    return int(Decimal(repr(float(x))).scaleb(4).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _round_fraction(q: Fraction, places: int = 0) -> Fraction:
    """Round a fraction to ``places`` decimals, halves away from zero."""
    scale = 10**places
    v = q * scale
    n, d = abs(v.numerator), v.denominator
    r = (2 * n + d) // (2 * d)
    return Fraction(r if v >= 0 else -r, scale)


def score_excluding_flagged(pdf: pd.DataFrame, rows: int, min_ratio: float, min_amount: float) -> pd.DataFrame:
    order = pdf.sort_values(["usage_date", "project_name", "currency"], na_position="first", kind="mergesort")
    ratio = Fraction(Decimal(str(min_ratio)))
    amount = Fraction(Decimal(str(min_amount))) * _UNIT
    candidates: deque[int | None] = deque(maxlen=rows)
    base_out, diff_out, pct_out, flag_out = [], [], [], []
    for net in order["net_cost"].tolist():
        n = _to_units(net)
        values = [v for v in candidates if v is not None]
        if values:
            mean = Fraction(sum(values), len(values))
            base = _round_fraction(mean)
        else:
            mean = base = None
        diff = _round_fraction(n - mean) if (mean is not None and n is not None) else None
        pct = None
        if diff is not None and base is not None and base != 0:
            pct = _round_fraction(diff * 100 / base, 2)
        flagged = bool(
            base is not None
            and diff is not None
            and base != 0
            and diff / base >= ratio
            and diff >= amount
        )
        base_out.append(None if base is None else float(base) / _UNIT)
        diff_out.append(None if diff is None else float(diff) / _UNIT)
        pct_out.append(None if pct is None else float(pct))
        flag_out.append(flagged)
        if not flagged:
            candidates.append(n)
    out = order[["usage_date", "project_id", "project_name", "service_description", "net_cost"]].copy()
    out["avg_cost_past_7_days"] = pd.Series(base_out, index=order.index, dtype="float64")
    out["cost_difference"] = pd.Series(diff_out, index=order.index, dtype="float64")
    out["percentage_increase"] = pd.Series(pct_out, index=order.index, dtype="float64")
    out["is_anomaly"] = pd.Series(flag_out, index=order.index, dtype="bool")
    return out
