"""Summaries: counts, frequency tables, moments and quantiles.

Moments come from one distributed aggregation.  Exact quantiles are found
without gathering a group's values in one place or on the driver: an
approximate quantile sketch (mergeable, so partially aggregated per task)
brackets each wanted order statistic, one counting pass finds how many
values fall below each bracket, and only the distinct values inside the
brackets are ranked.  Each bracket holds a small, accuracy-bounded share of
the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.util import null_if_nan

APPROX_ACCURACY = 10_000


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_by(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key combination."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Frequency, percent and cumulative figures per value, in value order.

    Missing values are excluded.  The running sums run over the aggregated
    table, which has one row per distinct value of ``col``; use it for
    low-cardinality columns such as years.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("frequency"))
    w_all = Window.partitionBy()
    w_cum = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("frequency").over(w_all)
    return (counts
            .withColumn("percent", F.col("frequency") * 100.0 / total)
            .withColumn("cum_frequency", F.sum("frequency").over(w_cum))
            .withColumn("cum_percent", F.col("cum_frequency") * 100.0 / total)
            .select(col, "frequency", "percent", "cum_frequency", "cum_percent")
            .orderBy(col))


def to_long(df: DataFrame, cols: list[str], ids: list[str] | None = None,
            variable: str = "variable", value: str = "value") -> DataFrame:
    """Turn columns into ``(variable, value)`` rows, values as double."""
    ids = ids or []
    casted = df.select(*ids, *[null_if_nan(F.col(c).cast("double")).alias(c) for c in cols])
    return casted.unpivot(ids, cols, variable, value)


def summary_moments(df: DataFrame, cols: list[str], variable: str = "variable") -> DataFrame:
    """n, mean, sample sd, min and max per column, one row per variable.

    One global aggregation (partial per task) computes every figure; the
    single result row is then stacked into one row per variable, so a
    variable with no values still reports ``n = 0``.  Null and NaN values
    are excluded per variable; sd is null for fewer than two values.  Dates
    should be converted to numbers by the caller.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = null_if_nan(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    one = df.agg(*aggs)
    parts = ", ".join(f"'{c}', n{i}, mean{i}, sd{i}, min{i}, max{i}" for i, c in enumerate(cols))
    return one.selectExpr(f"stack({len(cols)}, {parts}) as ({variable}, n, mean, sd, min, max)")


def summary_means(df: DataFrame, cols: list[str], ids: list[str] | None = None) -> DataFrame:
    """n (non-null count) and mean per variable, grouped by ``ids``."""
    ids = ids or []
    long = to_long(df, cols, ids=ids, variable="measure")
    return long.groupBy(*ids, "measure").agg(F.count("value").alias("n"), F.avg("value").alias("mean"))


def approx_quantiles(df: DataFrame, group_cols, value: str, probs: list[float],
                     names: list[str], accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles per group for very large inputs.

    Each result is an actual value whose rank is within ``n / accuracy`` of
    the exact rank.  The sketch merges across tasks, so a hot group costs
    one bounded buffer per task.
    """
    group_cols = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    v = null_if_nan(F.col(value))
    q = F.percentile_approx(v, probs, accuracy)
    agg = (df.where(v.isNotNull()).groupBy(*group_cols)
           .agg(F.count(v).alias("n"), q.alias("__q")))
    return agg.select(*group_cols, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def attrition_report(first: tuple[str, DataFrame], steps: list[tuple[str, Callable[[DataFrame], DataFrame]]],
                     with_lost: bool = True) -> DataFrame:
    """Rows kept (and lost) at each stage of a build.

    ``first`` names the input; each step turns the stage before it into the
    next one.  A stage is written once, counted from the written files and
    read by the next step, so no stage is computed twice.  Written files give
    the same counts when tasks are repeated after a lost executor, which
    counters inside a running job don't.
    """
    from firmlens.sources.catalog import stage_table

    name, df = first
    counts = [(name, df.count())]
    for name, step in steps:
        df = stage_table(step(df), name)
        counts.append((name, df.count()))
    rows = [(i, name, n, counts[i - 2][1] - n if i > 1 else None) for i, (name, n) in enumerate(counts, 1)]
    found = df.sparkSession.createDataFrame(rows, "stage_no int, stage string, rows bigint, lost bigint")
    return found if with_lost else found.drop("lost")


def moments_columns(value: Column, prefix: str = "") -> list[Column]:
    """Aggregates for count, mean, sample sd, min and max of a value."""
    return [F.count(value).alias(f"n{prefix}"), F.avg(value).alias(f"mean{prefix}"),
            F.stddev_samp(value).alias(f"sd{prefix}"), F.min(value).alias(f"min{prefix}"),
            F.max(value).alias(f"max{prefix}")]


def _bracket_picks(vals: DataFrame, group_cols: list[str], brackets: DataFrame, targets: DataFrame,
                   broadcast_rows: int) -> DataFrame:
    """Values at wanted ranks, found inside per-group value brackets.

    ``brackets`` has the group columns and ``__br``, an array of
    ``struct(k, lo, hi)`` (one per wanted quantile); ``targets`` has the group
    columns, ``__k`` and ``__r`` (0-based rank).  Each value row is tagged with
    its group's brackets by one join (broadcast when the bracket table is
    proven small), counted below each bracket in a partial aggregation, and
    only the values inside a bracket are ranked.  Returns
    ``(group..., __k, __r, __v)`` for the ranks that fell inside.
    """
    from firmlens.operators.joins import broadcast_if_small

    tagged = vals.join(broadcast_if_small(brackets, broadcast_rows), group_cols)
    below = (tagged.select(*group_cols, F.explode(F.transform(
                 "__br", lambda s: F.struct(s["k"].alias("__k"),
                                            (F.col("__v") < s["lo"]).cast("long").alias("__lt")))).alias("s"))
             .groupBy(*group_cols, F.col("s.__k").alias("__k")).agg(F.sum("s.__lt").alias("__below")))
    inside = (tagged.select(*group_cols, "__v", F.explode(F.filter(
                  "__br", lambda s: (F.col("__v") >= s["lo"]) & (F.col("__v") <= s["hi"]))).alias("s"))
              .groupBy(*group_cols, F.col("s.k").alias("__k"), "__v").agg(F.count(F.lit(1)).alias("__c")))
    w = (Window.partitionBy(*group_cols, "__k").orderBy("__v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = inside.withColumn("__cum", F.sum("__c").over(w)).join(below, [*group_cols, "__k"])
    first = F.col("__below") + F.col("__cum") - F.col("__c")
    last = F.col("__below") + F.col("__cum")
    return (cum.join(targets, [*group_cols, "__k"])
            .where((F.col("__r") >= first) & (F.col("__r") < last))
            .select(*group_cols, "__k", "__r", "__v"))


def _fill_missed_ranks(vals: DataFrame, group_cols: list[str], targets: DataFrame, picks: DataFrame,
                       broadcast_rows: int, rank_at_once: int = 100_000) -> DataFrame:
    """``picks`` completed with every target rank it lacks.

    Each missing rank has an open range of values that must hold it, at first
    the whole group.  A sketch cuts the range at some of its values; counting
    the values at and between the cuts tells where the rank lies, which is
    either a cut, and then found, or a range with about a hundredth of the
    values.  Ranges of up to ``rank_at_once`` values are ranked at once, so no
    task ever ranks a large group.
    """
    from firmlens.operators.joins import broadcast_if_small
    from firmlens.sources.catalog import stage_table

    g = [*group_cols, "__k", "__r"]
    unset = F.lit(None).cast("double")
    left = stage_table(targets.join(picks, g, "left_anti").select(*g, unset.alias("__lo"), unset.alias("__hi"), F.lit(0).cast("bigint").alias("__before")), "missed_ranks")
    while left.limit(1).count():
        inside = (F.col("__lo").isNull() | (F.col("__v") > F.col("__lo"))) & (F.col("__hi").isNull() | (F.col("__v") < F.col("__hi")))
        held = vals.join(broadcast_if_small(left, broadcast_rows), group_cols).where(inside)
        cuts = stage_table(held.groupBy(*g).agg(
            F.count("*").alias("__n"), F.array_distinct(F.percentile_approx("__v", [i / 128 for i in range(1, 128)], 2000)).alias("__cuts")), "rank_cuts")
        # Even places are the ranges around the cuts, odd ones the cuts themselves.
        smaller = F.size(F.filter("__cuts", lambda c: c < F.col("__v")))
        place = F.when(F.col("__n") <= rank_at_once, None).otherwise(2 * smaller + F.array_contains("__cuts", F.col("__v")).cast("int"))
        value = F.when(F.col("__n") <= rank_at_once, F.col("__v"))
        counted = held.join(broadcast_if_small(cuts, broadcast_rows), g).groupBy(*g, "__before", "__lo", "__hi", place.alias("__place"), value.alias("__v")).agg(F.count("*").alias("__c"))
        upto = F.sum("__c").over(Window.partitionBy(*g).orderBy("__place", "__v")) + F.col("__before")
        hit = counted.withColumn("__upto", upto).where((F.col("__r") < F.col("__upto")) & (F.col("__r") >= F.col("__upto") - F.col("__c"))).join(cuts, g)
        cut = F.floor(F.col("__place") / 2).cast("int")
        found = F.coalesce("__v", F.when(F.col("__place") % 2 == 1, F.get("__cuts", cut)))
        hit = stage_table(hit.select(*g, found.alias("__v"), F.coalesce(F.get("__cuts", cut - 1), "__lo").alias("__lo"),
                                     F.coalesce(F.get("__cuts", cut), "__hi").alias("__hi"), (F.col("__upto") - F.col("__c")).alias("__before")), "narrowed_ranks")
        picks = picks.unionByName(hit.where("__v IS NOT NULL").select(*g, "__v"))
        left = hit.where("__v IS NULL").drop("__v")
    return picks


def _rank_plan(n: Column, p: float, rule: str) -> tuple[Column, Column, Column]:
    """0-based lower and upper order statistics a quantile rule combines, and
    the weight of the upper one.

    ``linear`` interpolates at position ``p * (n - 1)``.
    ``averaged_empirical`` averages the order statistics around ``n * p``
    when it is whole, else takes the next one up.
    """
    if rule == "linear":
        h = (n - 1) * F.lit(float(p))
        return F.floor(h), F.ceil(h), h - F.floor(h)
    if rule == "averaged_empirical":
        np_ = n * F.lit(float(p))
        whole = np_ == F.floor(np_)
        lo = F.when(whole, F.greatest(np_ - 1, F.lit(0.0))).otherwise(F.floor(np_))
        hi = F.when(whole, F.least(np_, n - 1)).otherwise(F.floor(np_))
        return lo.cast("long"), hi.cast("long"), F.when(whole & (lo != hi), F.lit(0.5)).otherwise(F.lit(0.0))
    raise ValueError(f"unknown quantile rule {rule!r}")


def grouped_exact_quantiles(df: DataFrame, group_cols, value: str, probs: list[float], names: list[str],
                            accuracy: int = APPROX_ACCURACY, broadcast_rows: int = 200_000,
                            rule: str = "linear") -> DataFrame:
    """Exact quantiles per group, for any number of groups.  ``rule`` is
    ``linear`` (interpolation between the order statistics at position
    ``p * (n - 1)``) or ``averaged_empirical`` (see :func:`_rank_plan`).

    Nothing passes through the driver and no group's values are gathered in
    one task.  A first pass builds per-group counts, extremes and a mergeable
    quantile sketch (partially aggregated, so a group holding a third of all
    rows costs one bounded buffer per task).  The sketch's rank error is at
    most ``n / accuracy``; its values at ``p -/+ d`` for widths ``d`` of 3, 30
    and 300 over ``accuracy`` bracket each wanted order statistic, and each
    group uses the narrowest width that leaves a margin of several ranks (a
    group too small for any width is bracketed by its extremes).  A second
    pass counts the values below each bracket and ranks only the values
    inside it.  Ranks a bracket still misses are searched again in ever
    narrower ranges, so the result is exact.  Null and NaN values are ignored;
    groups without values are left out.  Result: group columns, ``n`` and one column per name.
    """
    from firmlens.sources.catalog import stage_table

    g = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    v = null_if_nan(F.col(value).cast("double"))
    vals = df.select(*g, v.alias("__v")).where(F.col("__v").isNotNull())
    eps = 1.0 / accuracy
    deltas = [d * eps for d in (3, 30, 300) if d * eps < 0.5]
    edges = [x for p in probs for d in deltas for x in (max(0.0, p - d), min(1.0, p + d))]
    sketch = stage_table(vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.min("__v").alias("__min"), F.max("__v").alias("__max"),
        F.percentile_approx("__v", edges, accuracy).alias("__b")), "quantile_sketch")

    plans = [_rank_plan(F.col("n"), p, rule) for p in probs]
    targets = sketch.select(*g, F.explode(F.array(*[
        F.struct(F.lit(k).alias("__k"), F.array_distinct(F.array(lo.cast("long"), hi.cast("long"))).alias("__rs"))
        for k, (lo, hi, _) in enumerate(plans)])).alias("t")).select(*g, "t.__k", F.explode("t.__rs").alias("__r"))
    def edge(k: int, side: int, extreme: str):
        # The narrowest width whose margin beyond the sketch error is at
        # least four ranks; the group's extreme when none is.
        out = F.col(extreme)
        for i in reversed(range(len(deltas))):
            ok = (F.lit(deltas[i] - eps) * F.col("n")) >= F.lit(4.0)
            out = F.when(ok, F.col("__b")[2 * (k * len(deltas) + i) + side]).otherwise(out)
        return out

    brackets = sketch.select(*g, F.array(*[
        F.struct(F.lit(k).alias("k"), edge(k, 0, "__min").alias("lo"), edge(k, 1, "__max").alias("hi"))
        for k in range(len(probs))]).alias("__br"))
    picks = stage_table(_bracket_picks(vals, g, brackets, targets, broadcast_rows), "quantile_picks")

    picks = _fill_missed_ranks(vals, g, targets, picks, broadcast_rows)

    at = picks.join(sketch.select(*g, "n"), g)
    cols = []
    for k, ((lo, hi, w), name) in enumerate(zip(plans, names)):
        lo_v = F.max(F.when((F.col("__k") == k) & (F.col("__r") == lo), F.col("__v")))
        hi_v = F.max(F.when((F.col("__k") == k) & (F.col("__r") == hi), F.col("__v")))
        frac = F.max(F.when(F.col("__k") == k, w))
        cols.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    out = at.groupBy(*g, "n").agg(*cols)
    return sketch.select(*g, "n").join(out, [*g, "n"], "left").select(*g, "n", *names)


def quantile_summary(
    df: DataFrame,
    cols: list[str],
    probs: list[float],
    names: list[str],
    rule: str = "linear",
    accuracy: int = APPROX_ACCURACY,
    group_cols: list[str] | None = None,
    with_min_max: bool = True,
) -> DataFrame:
    """Per variable (and group): n, mean, sd, min, max and exact quantiles.

    The variables are turned into ``(variable, value)`` rows and the
    quantiles come from :func:`grouped_exact_quantiles` grouped by the group
    columns and the variable, so nothing is gathered on the driver however
    many variables or groups there are.  Moments come from one aggregation.
    Null and NaN values are ignored; without groups, a variable without values
    has n = 0.
    Rows are ordered by group, then by the order of ``cols``.
    """
    group_cols = list(group_cols or [])
    long = to_long(df, cols, ids=group_cols)
    keys = [*group_cols, "variable"]
    vals = long.where(F.col("value").isNotNull())
    moments = vals.groupBy(*keys).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = grouped_exact_quantiles(vals, keys, "value", probs, names, accuracy=accuracy, rule=rule)
    out = moments.join(qs.drop("n"), keys, "left")
    if not group_cols:
        variables = df.sparkSession.createDataFrame([(c,) for c in cols], "variable string")
        out = variables.join(out, "variable", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    extra = ["min", "max"] if with_min_max else []
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("variable"))
    return out.select(*keys, "n", "mean", "sd", *extra, *names).orderBy(*group_cols, order)
