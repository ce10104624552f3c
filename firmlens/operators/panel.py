"""Panel neighbours: previous and next periods of an entity.

A panel holds an entity (firm, security) by period (fiscal year, period end)
with gaps, so "the next row" is not always "the next year".  The operators
here find each row's neighbouring periods with a window over the *distinct*
periods of an entity: repeated rows of one period collapse first, so a window
partition holds one row per period of an entity, bounded by the calendar,
however many copies a period has.  Neighbour values come back through
equi-joins on (entity, period).

Row-level semantics match an ordered ``lag``/``lead`` over the rows: a row
whose own period is repeated has a neighbour in the same period, so it never
counts as adjacent to another period; when a neighbouring period is repeated,
one of its rows (the smallest by the stated order) supplies the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.operators.groups import rejoin


def _as_list(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def period_neighbours(
    df: DataFrame,
    entity,
    period: str,
    cols: list[str],
    tiebreak: list[Column] | None = None,
) -> DataFrame:
    """One row per (entity, period) with the neighbours of that period.

    Output columns: entity keys, ``period``, ``__n`` (rows in the period),
    ``cols`` of the period's representative row, and for the previous and
    next periods ``{period}_m1``, ``{period}_p1``, ``{c}_m1``, ``{c}_p1``.
    Rows with a null period are ignored.  Representatives are chosen by
    ``tiebreak`` then by the carried columns.
    """
    entity = _as_list(entity)
    tiebreak = tiebreak or []
    packed = F.struct(*[t.alias(f"__t{i}") for i, t in enumerate(tiebreak)],
                      *[F.col(c).alias(c) for c in cols])
    per = (df.where(F.col(period).isNotNull())
           .groupBy(*entity, period)
           .agg(F.count(F.lit(1)).alias("__n"), F.min(packed).alias("__rep"))
           .select(*entity, period, "__n", *[F.col(f"__rep.{c}").alias(c) for c in cols]))
    w = Window.partitionBy(*entity).orderBy(period)
    out = per
    for name in [period, *cols]:
        out = (out.withColumn(f"{name}_m1", F.lag(name).over(w))
               .withColumn(f"{name}_p1", F.lead(name).over(w)))
    return out


def require_adjacent(
    df: DataFrame,
    entity,
    period: str,
    cols: list[str],
    step: int = 1,
    tiebreak: list[Column] | None = None,
) -> DataFrame:
    """Rows whose previous and next periods are exactly ``step`` away.

    Adds ``{c}_m1`` and ``{c}_p1`` for each of ``cols``.  A row whose period
    occurs more than once has a same-period neighbour and is dropped.
    """
    entity = _as_list(entity)
    nb = period_neighbours(df, entity, period, cols, tiebreak)
    keep = ((F.col("__n") == 1)
            & (F.col(f"{period}_m1") == F.col(period) - step)
            & (F.col(f"{period}_p1") == F.col(period) + step))
    info = nb.where(keep).select(*entity, period,
                                 *[F.col(f"{c}_m1") for c in cols],
                                 *[F.col(f"{c}_p1") for c in cols])
    return df.join(info, on=[*entity, period], how="inner")


def guarded_lead(
    df: DataFrame,
    entity,
    date: str,
    cols: list[str],
    tiebreak: list[Column] | None = None,
    suffix: str = "_p1",
) -> DataFrame:
    """Next period's values when the next period falls in the next calendar
    year, else null; every row is kept.

    Adds ``{date}{suffix}`` (the next period, null for the last),
    ``check{suffix}`` (next period in the next calendar year; null without a
    next period) and ``{c}{suffix}`` for ``cols``.  A row whose period is
    repeated has a same-period next row, so its check is false.
    """
    entity = _as_list(entity)
    nb = period_neighbours(df, entity, date, cols, tiebreak)
    nxt = F.col(f"{date}_p1")
    check = F.when(F.col("__n") > 1, F.lit(False)).otherwise(F.year(nxt) == F.year(F.col(date)) + 1)
    next_date = F.when(F.col("__n") > 1, F.col(date)).otherwise(nxt)
    info = nb.select(
        *entity, date,
        next_date.alias(f"__{date}{suffix}"),
        check.alias(f"__check{suffix}"),
        *[F.when(check, F.col(f"{c}_p1")).alias(f"__{c}{suffix}") for c in cols],
    )
    out = df.join(info, on=[*entity, date], how="left")
    renames = {f"__{date}{suffix}": f"{date}{suffix}", f"__check{suffix}": f"check{suffix}",
               **{f"__{c}{suffix}": f"{c}{suffix}" for c in cols}}
    return out.withColumnsRenamed(renames)


def panel_neighbours(df: DataFrame, entity, period: str, cols: list[str],
                     order: list[str] | None = None) -> DataFrame:
    """Values of the row directly before and after each row of an entity,
    whatever the gap between them: ``{c}_m1`` and ``{c}_p1`` for ``period``
    and ``cols``, null at the entity's ends.

    Rows are ordered by ``period``, ``order`` and ``cols``, nulls first, so
    rows of a repeated period are neighbours like any others.  Neighbours are
    sought inside a period first, then among the first and last rows of the
    periods, so no window holds all rows of an entity.  ``df`` is read twice.
    """
    entity = _as_list(entity)
    kept = list(dict.fromkeys([period, *cols]))
    row = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order or [])], *[F.col(c) for c in kept])
    values = F.struct(*[F.col(c) for c in kept])
    ends = df.groupBy(*entity, period).agg(F.min(row).alias("__first"), F.max(row).alias("__last"))
    periods = Window.partitionBy(*entity).orderBy(period)
    ends = ends.select(*entity, period, F.lag("__last").over(periods).alias("__before"),
                       F.lead("__first").over(periods).alias("__after"))
    inside = Window.partitionBy(*entity, period).orderBy(row)
    rows = df.withColumns({"__m1": F.lag(values).over(inside), "__p1": F.lead(values).over(inside)})
    rows = rejoin(rows, ends, [*entity, period], "left", True)
    near = {}
    for side, far, suffix in (("__m1", "__before", "_m1"), ("__p1", "__after", "_p1")):
        for c in kept:
            near[c + suffix] = F.when(F.col(side).isNotNull(), F.col(f"{side}.{c}")).otherwise(F.col(f"{far}.{c}"))
    return rows.withColumns(near).drop("__m1", "__p1", "__before", "__after")
