"""Figures over all intervals that hold a point, without pairing them.

Points and interval bounds are whole numbers from 0 on.  An interval is cut
into cells that are aligned blocks of 1, 2, 4, ... numbers, at most two of each
size.  A point lies in one block of each size, and every interval that holds
it has exactly one cell among them.  So intervals are summed up by cell first,
and a point then meets a few cells instead of all its intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = 24  # blocks of up to 2**23 numbers


def interval_cells(first: Column, after: Column) -> Column:
    """Cells, as structs (size, block), of the numbers from ``first`` up to,
    but not including, ``after``; none if there are no such numbers."""
    found = []
    for size in range(SIZES):
        low = F.shiftright(first + F.lit((1 << size) - 1), size)
        high = F.shiftright(after, size)
        some = low < high
        found.append(F.when(some & (low % 2 == 1), F.struct(F.lit(size).alias("size"), low.alias("block"))))
        found.append(F.when(some & (high % 2 == 1), F.struct(F.lit(size).alias("size"), (high - 1).alias("block"))))
    return F.filter(F.array(*found), lambda c: c.isNotNull())


def point_cells(at: Column, largest: Column) -> Column:
    """The block of each size that holds the number ``at``, up to those that
    numbers no larger than ``largest`` need."""
    sizes = F.sequence(F.lit(0), F.floor(F.log2(largest.cast("double") + 1)).cast("int"))
    return F.transform(sizes, lambda s: F.struct(s.alias("size"), F.call_function("shiftright", at, s).alias("block")))


def aggregate_over_intervals(points: DataFrame, intervals: DataFrame, keys: list[str], at: str, largest: str,
                             first: str, after: str, figures: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add figures over the intervals of the same key that hold a point.

    ``points`` has the number ``at`` and the key's ``largest`` bound;
    ``intervals`` run from ``first`` to before ``after``.  ``figures`` maps
    each new column to how it is combined (``sum``, ``min`` or ``max``) and
    the interval's own value.  Points in no interval get nulls.  A key with
    many intervals is summed up in parts before any of it is shuffled.  Cells
    are never broadcast, as there are several for each point and interval.
    """
    cells = intervals.select(*keys, F.explode(interval_cells(F.col(first), F.col(after))).alias("__cell"),
                             *[value.alias(name) for name, (_, value) in figures.items()])
    combined = [F.expr(f"{how}(`{name}`)").alias(name) for name, (how, _) in figures.items()]
    cells = cells.groupBy(*keys, "__cell").agg(*combined)
    asked = points.select(*keys, at, F.explode(point_cells(F.col(at), F.col(largest))).alias("__cell")).distinct()
    found = asked.join(cells.hint("merge"), [*keys, "__cell"]).groupBy(*keys, at).agg(*combined)
    return points.join(found.hint("merge"), [*keys, at], "left")
