"""Operators on small frames built here, including odd rows: nulls, repeats,
ties, reversed intervals and month-end edges."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlens.functions.dates import age_within_months, date_from_parts, month_start, within_calendar_months
from firmlens.functions.industry import INDUSTRY12_RANGES, industry12
from firmlens.functions.keys import digit_key, zero_pad
from firmlens.functions.ratios import safe_ratio
from firmlens.operators.groups import (
    drop_ambiguous,
    first_per_key,
    keep_group_max,
    keep_singletons,
    shared_keys,
    unique_at_min,
)
from firmlens.operators.columns import select_matching
from firmlens.operators.intervals import aggregate_over_intervals
from firmlens.operators.joins import latest_before, overlap_join, range_lookup_join, validity_join
from firmlens.operators.panel import guarded_lead, require_adjacent
from firmlens.operators.stats import frequency_table, grouped_exact_quantiles, quantile_summary, summary_moments
from firmlens.plans.forecasts import one_to_one_links

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_keep_group_max_keeps_ties_and_repeats(spark):
    df = spark.createDataFrame(
        [("a", 1, D(2010, 12, 31)), ("a", 1, D(2010, 12, 31)), ("a", 1, D(2010, 6, 30)),
         ("b", 1, D(2011, 1, 31)), ("c", None, D(2012, 1, 31)), ("c", None, D(2011, 1, 31))],
        "k string, y int, d date")
    got = rows(keep_group_max(df, ["k", "y"], "d"))
    assert got == [("a", 1, D(2010, 12, 31)), ("a", 1, D(2010, 12, 31)),
                   ("b", 1, D(2011, 1, 31)), ("c", None, D(2012, 1, 31))]


def test_drop_ambiguous_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, 2000, "x"), (1, 2000, "x"), (2, 2000, "y"), (None, 2000, "z"),
                                (None, 2000, "w")], "p long, y int, v string")
    assert rows(drop_ambiguous(df, ["p", "y"]), "v") == [("w",), ("y",), ("z",)]
    # keep_singletons treats a null key as one group, so both null rows go.
    assert rows(keep_singletons(df, ["p", "y"]), "v") == [("y",)]


def test_unique_at_min_example_from_settlement(spark):
    # Two passes: per security, then per ticker; losers get no second choice.
    df = spark.createDataFrame([(1, "A", 0), (1, "B", 0), (2, "C", 0), (3, "C", 1), (4, "D", 2)],
                               "permno long, ticker string, score int")
    assert rows(one_to_one_links(df)) == [(2, "C", 0)]
    assert rows(unique_at_min(df, "permno", "score")) == [(2, "C", 0), (3, "C", 1), (4, "D", 2)]


def test_first_per_key_is_deterministic_under_repartition(spark):
    data = [(k % 7, k, float(k % 3)) for k in range(200)]
    df = spark.createDataFrame(data, "k int, v int, w double")
    a = rows(first_per_key(df, ["k"], order=[F.col("w")]))
    b = rows(first_per_key(df.repartition(13), ["k"], order=[F.col("w")]))
    assert a == b
    expect = sorted(min(((w, v) for kk, v, w in data if kk == k)) for k in range(7))
    assert sorted((w, v) for _, v, w in a) == expect


def test_shared_keys_null_group(spark):
    df = spark.createDataFrame([("T1", "c1"), ("T2", "c1"), ("T3", "c2"), ("T4", None), ("T5", None),
                                ("T1", "c1")], "ticker string, cusip string")
    assert rows(shared_keys(df, "cusip", "ticker")) == [("T1", "c1"), ("T2", "c1"), ("T4", None), ("T5", None)]


def test_validity_join_bounds(spark):
    left = spark.createDataFrame([("g", D(2014, 1, 31)), ("g", D(2013, 12, 31)), ("h", D(2000, 1, 1))],
                                 "gvkey string, at_date date")
    links = spark.createDataFrame([("g", 1, None, D(2013, 12, 31)), ("g", 2, D(2014, 1, 31), None),
                                   ("h", 3, D(2001, 1, 1), D(2002, 1, 1))],
                                  "gvkey string, permno int, s date, e date")
    closed = validity_join(left, links, "gvkey", "at_date", "s", "e")
    assert rows(closed, "at_date", "permno") == [(D(2013, 12, 31), 1), (D(2014, 1, 31), 2)]
    half = validity_join(left, links, "gvkey", "at_date", "s", "e", closed="left", open_when_null=False)
    assert rows(half, "at_date", "permno") == []


def test_overlap_join_matches_brute_force(spark):
    rnd = random.Random(7)
    base = D(2000, 1, 1)
    lefts, rights = [], []
    for i in range(60):
        s = base + dt.timedelta(days=rnd.randint(0, 1500))
        lefts.append((i % 5, i, s, s + dt.timedelta(days=rnd.randint(0, 400))))
    for j in range(40):
        s = base + dt.timedelta(days=rnd.randint(0, 1500))
        e = s + dt.timedelta(days=rnd.randint(-200, 600))  # some periods reversed
        rights.append((j % 5, j, s, e))
    L = spark.createDataFrame(lefts, "k int, i int, lo date, hi date")
    R = spark.createDataFrame(rights, "k int, j int, s date, e date")
    lo, hi, s, e = F.col("lo"), F.col("hi"), F.col("s"), F.col("e")
    rule = ((s <= lo) & (lo <= e)) | ((s <= hi) & (hi <= e)) | ((s >= lo) & (e <= hi))
    found = [rows(overlap_join(L, R, "k", (lo, hi), (s, e), rule, widths), "i", "j") for widths in (None, [400], [30, 100])]

    def match(a, b):
        _, _, llo, lhi = a
        _, _, rs, re_ = b
        return (rs <= llo <= re_) or (rs <= lhi <= re_) or (rs >= llo and re_ <= lhi)

    expect = sorted((a[1], b[1]) for a in lefts for b in rights if a[0] == b[0] and match(a, b))
    assert found == [expect] * 3


def test_age_tolerance_edges(spark):
    pairs = [(D(2020, 3, 14), D(2020, 1, 15), False), (D(2020, 3, 1), D(2020, 1, 31), True),
             (D(2020, 2, 14), D(2020, 1, 15), True), (D(2020, 3, 15), D(2020, 1, 15), False)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a date, b date")
    got = [r[0] for r in df.select(age_within_months("a", "b", 2)).collect()]
    assert got == [p[2] for p in pairs]


def test_calendar_tolerance_edges(spark):
    pairs = [(D(2020, 3, 31), D(2020, 2, 1), True), (D(2020, 3, 31), D(2020, 1, 31), False),
             (D(2020, 3, 1), D(2020, 1, 31), False), (D(2020, 2, 1), D(2020, 1, 31), True)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a date, b date")
    got = [r[0] for r in df.select(within_calendar_months("a", "b", 1)).collect()]
    assert got == [p[2] for p in pairs]


def test_latest_before_matches_brute_force(spark):
    rnd = random.Random(8)
    day = lambda: D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
    events = [(rnd.choice("abc"), day()) for _ in range(80)] + [("a", None), (None, D(2020, 2, 1))]
    seen = [(rnd.choice("ab"), day(), rnd.choice([1.0, 2.0, None])) for _ in range(60)] + [("a", None, 1.0), (None, D(2020, 1, 1), 1.0)]
    expect = set()
    for key, at in events:
        before = [on for k, on, _ in seen if key and at and k == key and on and on < at]
        expect |= {(key, at, on, v) for k, on, v in seen if before and k == key and on == max(before)}
    got = latest_before(spark.createDataFrame(events, "k string, at date"), spark.createDataFrame(seen, "k string, on date, v double"),
                        "k", "at", "on", ["v"]).collect()
    assert len(got) == len(expect) and {tuple(r) for r in got} == expect


def test_figures_over_intervals_match_brute_force(spark):
    rnd = random.Random(9)
    spans = [(rnd.choice("ab"), a := rnd.randint(0, 300), a + rnd.randint(0, 200), float(rnd.randint(-9, 9))) for _ in range(300)]
    points = [(k, at, 600) for k in "abc" for at in range(0, 520, 7)]
    got = aggregate_over_intervals(
        spark.createDataFrame(points, "k string, at int, most int"), spark.createDataFrame(spans, "k string, a int, b int, v double"),
        ["k"], "at", "most", "a", "b", {"n": ("sum", F.lit(1)), "total": ("sum", F.col("v")), "low": ("min", F.col("v")), "high": ("max", F.col("v"))})
    for r in got.collect():
        own = [v for k, a, b, v in spans if k == r["k"] and a <= r["at"] < b]
        assert (r["n"], r["total"], r["low"], r["high"]) == ((len(own), sum(own), min(own), max(own)) if own else (None,) * 4)
    assert got.count() == len(points)


def test_month_start_and_parts(spark):
    df = spark.createDataFrame([(D(2019, 3, 31), 2019, 13), (D(2012, 2, 29), 2012, 2)], "d date, y int, m int")
    r = df.select(month_start("d", -11).alias("lo"), month_start("d").alias("hi"),
                  date_from_parts("y", "m").alias("p")).collect()
    assert (r[0]["lo"], r[0]["hi"], r[0]["p"]) == (D(2018, 4, 1), D(2019, 3, 1), None)
    assert (r[1]["lo"], r[1]["p"]) == (D(2011, 3, 1), D(2012, 2, 1))


def test_zero_pad_and_digit_key(spark):
    df = spark.createDataFrame([(123, "0000000123  "), (12345678901, "N/A"), (None, None), (-5, "")],
                               "c long, k string")
    got = df.select(zero_pad("c", 10).alias("z"), digit_key("k").alias("d")).collect()
    assert [tuple(r) for r in got] == [("0000000123", "0000000123"), (None, None), (None, None), (None, None)]


def test_safe_ratio_guards(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (1.0, -2.0), (None, 1.0)], "n double, d double")
    pos = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    nz = [r[0] for r in df.select(safe_ratio("n", "d", "nonzero")).collect()]
    assert pos == [0.5, None, None, None]
    assert nz == [0.5, None, -0.5, None]


def test_industry12_ranges_cover_documented_codes(spark):
    n_ranges = sum(len(v) for v in INDUSTRY12_RANGES.values())
    n_codes = sum(hi - lo + 1 for v in INDUSTRY12_RANGES.values() for lo, hi in v)
    assert (n_ranges, n_codes) == (49, 5450)
    df = spark.createDataFrame([(100,), (999,), (3714,), (3693,), (7372,), (9999,), (None,)], "sic int")
    assert [r[0] for r in df.select(industry12("sic")).collect()] == \
        ["NODUR", "NODUR", "DURBL", "HLTH", "BUSEQ", "OTHER", None]


def test_range_lookup_join_equals_between(spark):
    ranges = spark.createDataFrame([(100, 199, "A"), (150, 160, "B"), (300, 200, "bad"), (500, 500, "C")],
                                   "lo int, hi int, label string")
    codes = spark.createDataFrame([(x,) for x in [99, 100, 155, 199, 250, 500, None]], "code int")
    got = rows(range_lookup_join(codes, ranges, "code", "lo", "hi"), "code", "label")
    assert got == [(100, "A"), (155, "A"), (155, "B"), (199, "A"), (500, "C")]


def test_require_adjacent_and_guarded_lead(spark):
    df = spark.createDataFrame(
        [("g", 2010, 1.0), ("g", 2011, 2.0), ("g", 2012, 3.0), ("g", 2014, 4.0), ("g", 2015, 5.0),
         ("h", 2001, 1.0), ("h", 2002, 2.0), ("h", 2002, 2.5), ("h", 2003, 3.0), ("h", 2004, 4.0)],
        "e string, y int, v double")
    adj = rows(require_adjacent(df, "e", "y", ["v"]), "e", "y", "v_m1", "v_p1")
    # 2002 of h is repeated, so neither 2002 row nor its neighbours' use of
    # it as a same-year neighbour counts; 2003 sees one 2002 row.
    assert adj[0] == ("g", 2011, 1.0, 3.0)
    assert [a[:2] for a in adj] == [("g", 2011), ("h", 2003)]
    dates = spark.createDataFrame([(1, D(2010, 12, 31), 1.0), (1, D(2011, 12, 31), 2.0), (1, D(2013, 6, 30), 3.0)],
                                  "p int, d date, fe double")
    got = rows(guarded_lead(dates, "p", "d", ["fe"]), "d", "d_p1", "check_p1", "fe_p1")
    assert got == [(D(2010, 12, 31), D(2011, 12, 31), True, 2.0), (D(2011, 12, 31), D(2013, 6, 30), False, None),
                   (D(2013, 6, 30), None, None, None)]


@pytest.mark.parametrize("rule,probs,expect", [
    ("linear", [0.25, 0.5, 0.75], [1.75, 2.5, 3.25]),
    ("averaged_empirical", [0.25, 0.5, 0.75], [1.5, 2.5, 3.5]),
])
def test_quantile_rules_small(spark, rule, probs, expect):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    out = quantile_summary(df, ["x"], probs, ["a", "b", "c"], rule=rule).collect()[0]
    assert [out["a"], out["b"], out["c"]] == expect
    assert out["n"] == 4


def test_quantile_exact_beyond_sketch_accuracy(spark):
    # More rows than the sketch keeps exactly, with heavy ties: the bracketing
    # search must still land on the exact order statistics.
    rnd = np.random.default_rng(3)
    vals = np.concatenate([rnd.normal(size=3000), np.zeros(1500), rnd.integers(0, 5, 500).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    out = quantile_summary(df, ["x"], [0.25, 0.5, 0.75], ["q1", "q2", "q3"], accuracy=100).collect()[0]
    assert np.allclose([out["q1"], out["q2"], out["q3"]], np.quantile(vals, [0.25, 0.5, 0.75]), rtol=0, atol=0)
    emp = quantile_summary(df, ["x"], [0.25, 0.5, 0.75], ["q1", "q2", "q3"], rule="averaged_empirical",
                           accuracy=100).collect()[0]
    assert np.allclose([emp["q1"], emp["q2"], emp["q3"]],
                       np.quantile(vals, [0.25, 0.5, 0.75], method="averaged_inverted_cdf"), rtol=0, atol=0)


def test_summary_moments_empty_and_frequency(spark):
    df = spark.createDataFrame([(1.0, 2000), (3.0, 2001), (None, 2001), (float("nan"), None)], "x double, y int")
    m = {r["variable"]: r for r in summary_moments(df.where("y > 3000"), ["x", "y"]).collect()}
    assert m["x"]["n"] == 0 and m["x"]["mean"] is None
    m = {r["variable"]: r for r in summary_moments(df, ["x"]).collect()}
    assert m["x"]["n"] == 2 and m["x"]["mean"] == 2.0 and abs(m["x"]["sd"] - np.sqrt(2)) < 1e-12
    f = [tuple(r) for r in frequency_table(df, "y").collect()]
    assert f == [(2000, 1, 100 / 3, 1, 100 / 3), (2001, 2, 200 / 3, 3, 100.0)]


def test_grouped_exact_quantiles_hot_group_ties_and_nulls(spark):
    # Group 1 is hot (most rows, many ties); group 2 has one value; group 3
    # has only missing values and is left out; group 4 mixes NaN and nulls.
    rng = random.Random(7)
    rows = [(1, float(rng.randint(-300, 300)) / 100.0) for _ in range(20_000)]
    rows += [(1, None)] * 50 + [(2, 0.5)] + [(3, None), (3, float("nan"))]
    rows += [(4, float(x)) for x in (3.0, 1.0, 2.0, 2.0)] + [(4, None), (4, float("nan"))]
    rows += [(5, rng.gauss(0.0, 1.0)) for _ in range(1_500)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(6)
    probs = [0.1, 0.25, 0.5, 0.75, 0.99]
    names = ["p10", "q1", "median", "q3", "p99"]
    got = {r["g"]: r for r in grouped_exact_quantiles(df, "g", "v", probs, names, accuracy=50).collect()}
    assert set(got) == {1, 2, 4, 5}
    for g, r in got.items():
        vals = np.array([v for k, v in rows if k == g and v is not None and v == v])
        assert r["n"] == len(vals)
        for p, name in zip(probs, names):
            assert r[name] == pytest.approx(float(np.quantile(vals, p, method="linear")), rel=1e-12, abs=1e-12)


def test_select_matching_case_insensitive_and_once(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4.0, "a")], "fyear int, ROA double, roa_p1 double, cfo double, name string")
    out = select_matching(df, "roa", extra=["fyear", "roa_p1"])
    assert out.columns == ["fyear", "roa_p1", "ROA"]
    with pytest.raises(ValueError):
        select_matching(df, "roa", extra=["missing"])


def test_missed_ranks_are_searched_again(spark):
    # Brackets deliberately too narrow for some ranks: the second pass must
    # find exactly the ranks the first one missed.
    from firmlens.operators.stats import _bracket_picks, _fill_missed_ranks

    rows = [(1, float(v)) for v in [5, 1, 3, 3, 9, 7, 2]] + [(2, float(v)) for v in [10, 20, 30]]
    vals = spark.createDataFrame(rows, "g int, __v double")
    targets = spark.createDataFrame([(1, 0, 0), (1, 0, 3), (1, 1, 6), (2, 0, 1)], "g int, __k int, __r long")
    brackets = spark.createDataFrame(
        [(1, [(0, 3.0, 3.0), (1, 0.0, 1.0)]), (2, [(0, 20.0, 20.0)])],
        "g int, __br array<struct<k:int, lo:double, hi:double>>")
    first = _bracket_picks(vals, ["g"], brackets, targets, 100)
    assert sorted(tuple(r) for r in first.collect()) == [(1, 0, 3, 3.0), (2, 0, 1, 20.0)]
    picks = _fill_missed_ranks(vals, ["g"], targets, first, 100)
    got = sorted(tuple(r) for r in picks.collect())
    ordered = {g: sorted(v for k, v in rows if k == g) for g in (1, 2)}
    expect = sorted((g, k, r, ordered[g][r]) for g, k, r in [(1, 0, 0), (1, 0, 3), (1, 1, 6), (2, 0, 1)])
    assert got == expect


def test_missed_ranks_of_a_large_group_are_narrowed_down(spark):
    # No rank is known at first, and only 50 values may be ranked in one task.
    from firmlens.operators.stats import _fill_missed_ranks

    rnd = random.Random(10)
    values = sorted([rnd.lognormvariate(0, 9) for _ in range(20_000)] + [7.0] * 8_000 + [-0.5] * 30)
    vals = spark.createDataFrame([(1, v) for v in values] + [(2, 1.5)], "g int, __v double")
    ranks = [0, 5, 29, 30, 9_000, 14_030, 20_000, len(values) - 1]
    targets = spark.createDataFrame([(1, k, r) for k, r in enumerate(ranks)] + [(2, 0, 0)], "g int, __k int, __r long")
    nothing = targets.withColumn("__v", F.lit(0.0)).where("false")
    picks = _fill_missed_ranks(vals, ["g"], targets, nothing, 100, rank_at_once=50)
    assert sorted(tuple(r) for r in picks.collect()) == [(1, k, r, values[r]) for k, r in enumerate(ranks)] + [(2, 0, 0, 1.5)]
