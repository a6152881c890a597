"""Data-quality rules: a reject reason plus a predicate that is true on bad rows.

Every predicate is coalesced to a boolean, so a NULL outcome never drops a
row from both the clean and the rejected side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cleaning import nan_to_null


DROP, FLAG = "drop", "flag"


@dataclass(frozen=True)
class Rule:
    """``violated`` is true on rows that fail the rule; ``action`` tells whether such rows go or stay with a flag."""

    reason: str
    violated: Column
    action: str = DROP


def is_missing(c: Column, is_float: bool = False) -> Column:
    return F.isnan(c) | c.isNull() if is_float else c.isNull()


def any_null(cols: dict[str, bool]) -> Column:
    """True when any column is NULL (or NaN for floating columns)."""
    conds = [is_missing(F.col(name), is_float) for name, is_float in cols.items()]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def out_of_range(c: Column, lo, hi, is_float: bool = False) -> Column:
    """True when the value lies outside [lo, hi] (inclusive); NULL and NaN pass."""
    v = nan_to_null(c) if is_float else c
    return F.coalesce(~v.between(lo, hi), F.lit(False))


def bad_prefix_format(c: Column, pattern: str, full_match: bool = False) -> Column:
    """True unless the text starts with ``pattern`` (or matches it whole).

    ``\\d`` matches any Unicode decimal digit; NULL fails.
    """
    anchored = f"(?U)^(?:{pattern})" + ("$" if full_match else "")
    return ~F.coalesce(c.cast("string").rlike(anchored), F.lit(False))


def not_allowed(c: Column, allowed) -> Column:
    """True unless the value is exactly one of ``allowed``; NULL fails."""
    return ~F.coalesce(c.isin(*allowed), F.lit(False))
