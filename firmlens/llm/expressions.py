"""Helpers for column expressions over arrays and texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often and
    wherever ``then`` uses it, inside lambda functions included."""
    return F.transform(F.array(value), then)[0]


def without(text: Column, characters: str) -> Column:
    """``text`` without any of some characters."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text
