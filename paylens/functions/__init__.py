"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from paylens.functions.columns import (
    hierarchy_leaf,
    hierarchy_root,
    normalize_name,
    parse_amount,
    parse_date,
    parse_year,
    strip_ws,
)

__all__ = [
    "hierarchy_leaf",
    "hierarchy_root",
    "normalize_name",
    "parse_amount",
    "parse_date",
    "parse_year",
    "strip_ws",
]
