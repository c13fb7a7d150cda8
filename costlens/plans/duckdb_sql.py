"""DuckDB SQL that states independently what some jobs return.

Each ``duckdb/<job>.sql`` file reads the tables of a data folder registered as
views under their table names. Amounts are handled as exact decimals, and means
and ratios in integer units of 0.0001, so they compare exactly with the Spark
jobs. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


import re

_REF = re.compile(r"\{\{(\w+)\}\}")


def _raw() -> dict[str, str]:
    out = {}
    for entry in sorted(resources.files("costlens.plans").joinpath("duckdb").iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    # A file may read another job's result as ``{{job}}``, which becomes a
    # parenthesised subquery.
    if name in seen:
        raise ValueError(f"SQL files reference each other in a cycle: {seen + (name,)}")

    def sub(m: re.Match) -> str:
        return "(" + _expand(m.group(1), raw, seen + (name,)) + ")"

    return _REF.sub(sub, raw[name])


def all_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL. Files whose name starts with ``_`` are shared
    subqueries for the others, not jobs."""
    raw = _raw()
    return {name: _expand(name, raw) for name in raw if not name.startswith("_")}
