"""Temporal and range joins expressed as equi-joins.

Spark has no native validity, overlap or as-of join, and a join whose only
condition is a range runs as a nested loop.  Each operator here keeps an
equality key (the entity, plus a cell of time where the range is unbounded in
the data) so Catalyst plans a hash or sort-merge join, and the
range test runs as a residual filter on candidate pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side the helpers will broadcast without the caller asking.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the frame has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the frame
    is returned unhinted and Spark plans a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _and(conds):
    return reduce(lambda a, b: a & b, conds)


def validity_join(
    left: DataFrame,
    links: DataFrame,
    keys,
    at: str,
    start: str,
    end: str,
    closed: str = "both",
    open_when_null: bool = True,
    end_open_flag: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join rows to link rows of the same key that are valid on date ``at``.

    ``closed="both"`` tests ``start <= at <= end``; ``closed="left"`` tests
    ``start <= at < end``.  With ``open_when_null`` a null bound is open;
    otherwise a null bound fails.  ``end_open_flag``, when given, is the only
    way a null end counts as open (for sources that tag still-active links).
    Overlapping links repeat the row, as a plain join would.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    joined = left.join(links, on=keys, how=how)
    a, s, e = F.col(at), F.col(start), F.col(end)
    lo_ok = s <= a
    hi_ok = (a <= e) if closed == "both" else (a < e)
    if open_when_null:
        lo_ok = s.isNull() | lo_ok
    if end_open_flag is not None:
        hi_ok = hi_ok | (e.isNull() & end_open_flag)
    elif open_when_null:
        hi_ok = e.isNull() | hi_ok
    return joined.where(lo_ok & hi_ok)


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys,
    left_span: tuple[Column, Column],
    right_span: tuple[Column, Column],
    condition: Column,
    widths: list[int] | None = None,
) -> DataFrame:
    """Pair rows of equal key whose date spans overlap, each pair once.

    Each left span is laid on a grid of cells at least as wide as it is long,
    so it touches one or two of them.  Right spans are laid on every grid that
    left spans use.  Overlapping spans share the cell that holds the later of
    the two starts, and a pair is kept only there.  ``left`` should be the
    side with more rows.

    ``widths`` are the grids' cell widths in days, in ascending order; a span
    longer than the last one touches more cells.  Without it, they are the
    powers of two that the left spans' lengths need, found by one pass.
    ``condition`` is the exact matching rule, evaluated on the pairs; a span
    may be reversed (end before start) and then covers the days from end to
    start.  Spans are column expressions over the respective frames; the two
    sides must not share column names other than ``keys``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)

    def days(span: tuple[Column, Column]) -> tuple[Column, Column]:
        return F.unix_date(F.least(*span)), F.unix_date(F.greatest(*span))

    def cells(first: Column, last: Column, width: int) -> Column:
        at = F.sequence(F.floor(first / width), F.floor(last / width))
        return F.transform(at, lambda c: F.struct(F.lit(width).alias("width"), c.alias("cell")))

    l_first, l_last = days(left_span)
    r_first, r_last = days(right_span)
    if widths is None:
        power = F.ceil(F.log2((l_last - l_first + 1).cast("double"))).cast("int")
        found = left.select(power.alias("p")).distinct().where("p IS NOT NULL").collect()  # at most one for each power
        widths = sorted(1 << r["p"] for r in found) or [1]
    own = cells(l_first, l_last, widths[-1])
    for width in reversed(widths[:-1]):
        own = F.when(l_last - l_first < width, cells(l_first, l_last, width)).otherwise(own)
    every = F.flatten(F.array(*[cells(r_first, r_last, w) for w in widths]))
    lx = left.withColumns({"__l_first": l_first, "__at": F.explode(own)})
    rx = right.withColumns({"__r_first": r_first, "__at": F.explode(every)})
    lx, rx = (x.withColumns({"__width": F.col("__at.width"), "__cell": F.col("__at.cell")}).drop("__at") for x in (lx, rx))
    pairs = lx.join(rx, on=[*keys, "__width", "__cell"], how="inner")
    later = F.floor(F.greatest("__l_first", "__r_first") / F.col("__width"))
    return pairs.where((F.col("__cell") == later) & condition).drop("__width", "__cell", "__l_first", "__r_first")


def latest_before(events: DataFrame, observations: DataFrame, key: str, event_date: str, obs_date: str,
                  values: list[str]) -> DataFrame:
    """For every distinct (key, event date), the latest day strictly before it
    with observations, and what was observed then.

    Returns ``key``, ``event_date``, ``obs_date`` and one row for each distinct
    combination of ``values`` on that day.  Both sides are first reduced to
    one row per key and day, then merged in order of time, and the last
    observed day is carried forward: a key is read once, and its rows in one
    task are at most two for each calendar day, however many rows it has.
    Rows without a key or date take no part.
    """
    seen = F.struct(F.col(obs_date).alias("on"), F.collect_set(F.struct(*values)).alias("rows"))
    observed = observations.groupBy(key, obs_date).agg(seen.alias("seen")).select(
        key, F.col(obs_date).alias("day"), F.lit(1).alias("order"), "seen")
    asked = events.select(key, F.col(event_date).alias("day")).distinct().select(
        key, "day", F.lit(0).alias("order"), F.lit(None).cast(observed.schema["seen"].dataType).alias("seen"))
    timeline = Window.partitionBy(key).orderBy("day", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = asked.union(observed).where(F.col(key).isNotNull() & F.col("day").isNotNull())
    carried = merged.withColumn("seen", F.last("seen", ignorenulls=True).over(timeline)).where(F.col("order") == 0)
    return carried.select(key, F.col("day").alias(event_date), F.col("seen.on").alias(obs_date),
                          F.explode("seen.rows").alias("__v")).select(key, event_date, obs_date, "__v.*")


def period_offset_join(
    df: DataFrame,
    entity,
    period: str,
    offset: int,
    cols: dict[str, str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join each row to every row of the same entity whose period is
    ``period + offset``, bringing ``cols`` (source -> new name) along.

    Neighbour rows come from ``source`` (default ``df`` itself), so several
    offsets can be joined against the same original table.
    """
    entity = [entity] if isinstance(entity, str) else list(entity)
    src = df if source is None else source
    other = src.select(*entity, (F.col(period) - offset).alias(period),
                       *[F.col(c).alias(dst) for c, dst in cols.items()])
    return df.join(other, on=[*entity, period], how=how)


def next_year_join(
    left: DataFrame,
    right: DataFrame,
    entity,
    date: str,
    cols: dict[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join each row to every ``right`` row of the same entity dated in the
    next calendar year; ``cols`` maps right columns to new names."""
    entity = [entity] if isinstance(entity, str) else list(entity)
    nxt = right.select(*entity, (F.year(F.col(date)) - 1).alias("__year"),
                       *[F.col(src).alias(dst) for src, dst in cols.items()])
    return (left.withColumn("__year", F.year(F.col(date)))
            .join(nxt, on=[*entity, "__year"], how=how).drop("__year"))


def expand_ranges(ranges: DataFrame, lo: str, hi: str, name: str = "code") -> DataFrame:
    """One row per integer in each inclusive range ``[lo, hi]``; reversed or
    null ranges give no rows."""
    ok = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    return ok.withColumn(name, F.explode(F.sequence(F.col(lo), F.col(hi))))


def range_lookup_join(
    df: DataFrame,
    ranges: DataFrame,
    code: str,
    lo: str,
    hi: str,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Label an integer code from a table of inclusive ranges.

    The ranges are expanded to one row per code and joined on equality, so no
    nested-loop join is planned.  The expanded table is broadcast only after
    its row count is checked against ``max_broadcast_rows``; larger tables
    take a shuffle join.  Overlapping ranges give one row per match.
    """
    expanded = expand_ranges(ranges, lo, hi, "__code").drop(lo, hi)
    expanded = broadcast_if_small(expanded, max_broadcast_rows)
    joined = df.join(expanded, df[code] == expanded["__code"], how)
    return joined.drop("__code")
