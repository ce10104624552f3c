"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(value) -> Column:
    """Accept a column name or a Column."""
    return F.col(value) if isinstance(value, str) else value


def null_if_nan(value) -> Column:
    """Treat a floating NaN as missing, as the source systems do."""
    c = col_of(value)
    return F.nanvl(c, F.lit(None).cast("double"))
