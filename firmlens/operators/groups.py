"""Group-wise resolution: keep extremes, singletons, first rows; audit keys.

Every operator here is built from aggregations with map-side partial
combining plus an equi-join back to the rows, never from a window over the
raw rows.  A key holding a large share of the data is therefore reduced to one
small aggregate row per task before the shuffle, and the join back is split
by adaptive skew-join handling.  Unknown columns pass through untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def rejoin(df: DataFrame, stats: DataFrame, keys: list[str], how: str, null_keys_match: bool) -> DataFrame:
    """Join ``df`` to a keyed aggregate, treating null keys as equal if asked."""
    if not null_keys_match:
        out = df.join(stats, on=keys, how=how)
        extra = [c for c in out.columns if c not in df.columns]
        return out.select(*df.columns, *extra)
    s = stats.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                     *[c for c in stats.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(s[f"__k_{k}"]) for k in keys])
    out = df.join(s, on=cond, how=how)
    return out.drop(*[f"__k_{k}" for k in keys]) if how not in ("left_semi", "left_anti") else out


def keep_group_max(df: DataFrame, keys, col: str, null_keys_match: bool = True) -> DataFrame:
    """Rows whose ``col`` equals the maximum of their group, ties kept.

    Rows with a null ``col`` never survive (the maximum ignores nulls).
    """
    keys = _as_list(keys)
    m = df.groupBy(*keys).agg(F.max(col).alias("__extreme"))
    out = rejoin(df, m, keys, "inner", null_keys_match)
    return out.where(F.col(col) == F.col("__extreme")).drop("__extreme")


def keep_group_min(df: DataFrame, keys, col: str, null_keys_match: bool = True) -> DataFrame:
    """Rows whose ``col`` equals the minimum of their group, ties kept."""
    keys = _as_list(keys)
    m = df.groupBy(*keys).agg(F.min(col).alias("__extreme"))
    out = rejoin(df, m, keys, "inner", null_keys_match)
    return out.where(F.col(col) == F.col("__extreme")).drop("__extreme")


def attach_group_stat(df: DataFrame, keys, stat: Column, name: str, null_keys_match: bool = True) -> DataFrame:
    """Put a group aggregate (for example ``F.max("sich")``) on every row."""
    keys = _as_list(keys)
    return rejoin(df, df.groupBy(*keys).agg(stat.alias(name)), keys, "left", null_keys_match)


def group_counts(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key (``count_by``); null keys form their own group."""
    return df.groupBy(*_as_list(keys)).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Keys occurring more than once, with their row counts."""
    return group_counts(df, keys, name).where(F.col(name) > 1)


def keep_singletons(df: DataFrame, keys, null_keys_match: bool = True) -> DataFrame:
    """Rows whose key occurs exactly once (a null key is one group)."""
    keys = _as_list(keys)
    single = group_counts(df, keys, "__n").where(F.col("__n") == 1).drop("__n")
    return rejoin(df, single, keys, "left_semi", null_keys_match)


def drop_ambiguous(df: DataFrame, keys) -> DataFrame:
    """Remove every row of a key that occurs more than once.

    Unlike ``keep_singletons``, rows with any null key column always survive:
    a missing key is not evidence of a collision.
    """
    keys = _as_list(keys)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    dups = duplicate_keys(df.where(not_null), keys, "__n").drop("__n")
    return df.join(dups, on=keys, how="left_anti").select(*df.columns)


def first_per_key(df: DataFrame, keys, order: list[Column] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order`` then by all other columns.

    Implemented as ``min(struct(order..., rest...))`` per key, an aggregate with
    partial combining, so a hot key costs one small buffer per task.  Columns
    of ``order`` may be expressions such as ``F.col("d").desc()``-style
    negations; pass plain ascending expressions (negate numbers or use
    ``first_per_key_desc`` for a latest-first pick).
    """
    keys = _as_list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = order or []
    sort_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*sort_fields, *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("__row"))
    return agg.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def last_per_key(df: DataFrame, keys, order: list[Column] | None = None) -> DataFrame:
    """One row per key: the largest by ``order`` then by all other columns."""
    keys = _as_list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = order or []
    sort_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*sort_fields, *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("__row"))
    return agg.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def unique_at_min(df: DataFrame, keys, col: str) -> DataFrame:
    """Per key keep the rows at the minimum ``col``, then drop keys that still
    have more than one row.  Losers get no second choice.

    Two aggregations: counts per ``(key, col)`` collapse repeats, then
    ``min(struct(col, count))`` yields the minimum and how many rows hold it.
    """
    keys = _as_list(keys)
    per_value = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__c"))
    best = (per_value.groupBy(*keys)
            .agg(F.min(F.struct(F.col(col).alias("v"), F.col("__c").alias("c"))).alias("__b"))
            .where(F.col("__b.c") == 1)
            .select(*keys, F.col("__b.v").alias(col)))
    return df.join(best, on=[*keys, col], how="left_semi").select(*df.columns)


def shared_keys(df: DataFrame, key: str, other: str) -> DataFrame:
    """Distinct ``(other, key)`` pairs whose ``key`` has two or more distinct
    partners; a null ``key`` forms its own group."""
    pairs = df.select(other, key).distinct()
    multi = group_counts(pairs, [key], "__n").where(F.col("__n") > 1).drop("__n")
    return rejoin(pairs, multi, [key], "left_semi", True)


def key_cardinality(df: DataFrame, keys) -> DataFrame:
    """Number of distinct non-null values of the key columns."""
    keys = _as_list(keys)
    return df.agg(F.count_distinct(*[F.col(k) for k in keys]).alias("n_distinct"))
