"""Key formatting: zero-padded ids and trimmed text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlens.functions.util import col_of


def zero_pad(value, width: int = 10) -> Column:
    """Format a non-negative integer as zero-padded text of ``width`` digits.

    Null in, null out; a value needing more than ``width`` digits (or a
    negative one) gives null rather than being truncated, so it never matches.
    """
    c = col_of(value)
    text = c.cast("bigint").cast("string")
    ok = c.isNotNull() & (c >= 0) & (F.length(text) <= width)
    return F.when(ok, F.lpad(text, width, "0"))


def trim_key(value) -> Column:
    """Strip trailing blanks from a fixed-width text key."""
    return F.rtrim(col_of(value))


def digit_key(value) -> Column:
    """Trailing-blank-trimmed text key when it is non-empty and all digits,
    else null (so placeholders such as ``N/A`` never join)."""
    t = trim_key(value)
    return F.when(t.rlike(r"^[0-9]+$"), t)
