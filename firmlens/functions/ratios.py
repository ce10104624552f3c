"""Guarded arithmetic for accounting ratios.

ANSI mode raises on division by zero, so every ratio is guarded by a
condition on the denominator and yields null when the guard fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlens.functions.util import col_of


def safe_ratio(num, den, guard: str = "positive") -> Column:
    """``num / den`` when the denominator passes ``guard``, else null.

    ``guard="positive"`` requires ``den > 0`` (scaling by assets, where a
    negative balance is an error); ``guard="nonzero"`` only excludes zero, so
    negative denominators divide.  Nulls propagate.
    """
    n, d = col_of(num), col_of(den)
    if guard == "positive":
        ok = d > 0
    elif guard == "nonzero":
        ok = d != 0
    else:
        raise ValueError(f"unknown guard {guard!r}")
    return F.when(ok, n / d)


def fill_missing(value, default) -> Column:
    """Replace null with a default value."""
    return F.coalesce(col_of(value), F.lit(default))


def abs_error(actual, predicted) -> Column:
    """Absolute forecast error."""
    return F.abs(col_of(actual) - col_of(predicted))


def squared_error(actual, predicted) -> Column:
    """Squared forecast error."""
    e = col_of(actual) - col_of(predicted)
    return e * e
