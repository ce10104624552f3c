"""Column selection by name pattern.

Analysis scripts often pick variables by a pattern (every column whose name
mentions ``roa``, plus a few named ones).  The choice is made on the schema
alone, so the projection still reaches the Parquet scan as a plain column
list.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def matching_columns(df: DataFrame, pattern: str, extra: list[str] | None = None) -> list[str]:
    """Names of ``extra`` (in the given order) followed by the columns whose
    name matches ``pattern`` case-insensitively (in schema order); a column
    chosen twice appears once."""
    rx = re.compile(pattern, re.IGNORECASE)
    chosen: list[str] = []
    for name in [*(extra or []), *[c for c in df.columns if rx.search(c)]]:
        if name not in df.columns:
            raise ValueError(f"no column {name!r}")
        if name not in chosen:
            chosen.append(name)
    return chosen


def select_matching(df: DataFrame, pattern: str, extra: list[str] | None = None) -> DataFrame:
    """Project ``df`` on :func:`matching_columns`."""
    return df.select(*matching_columns(df, pattern, extra))
