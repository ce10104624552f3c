"""Return, disagreement and panel-comparison studies on small rows made up for
the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from firmlens.plans.consensus import consensus_timeline
from firmlens.plans.disagreement import disagreement_panel, disagreement_study
from firmlens.plans.fundamentals import reconcile_panels

DAILY = "permno long, date date, ret double"
END = dt.date(1999, 12, 31)


def test_last_forecasts_before_the_announcement_count(spark):
    day = lambda d: dt.date(2000, 2, d)
    results = [("A", END, day(9), 5.0, 4.5), ("A", END, day(9), 5.0, 4.5), ("B", END, day(9), 1.0, None), ("C", END, None, 1.0, 1.0)]
    annual = spark.createDataFrame(results, "ticker string, datadate date, anndats date, actual double, consensus double")
    made = [
        (1, day(1), 1.0), (1, day(2), 2.0), (1, day(2), 2.0),  # revised, then repeated
        (2, day(1), 4.0), (2, day(1), 6.0),  # two values on one day
        (3, day(9), 90.0), (4, day(1), None), (5, day(1), float("nan")),
    ]
    estimates = [("A", a, "EPS", "ANN", END, d, v) for a, d, v in made] + [("A", 6, "SAL", "ANN", END, day(1), 70.0), ("A", 6, "EPS", "QTR", END, day(1), 70.0)]
    estimates = spark.createDataFrame(estimates, "ticker string, analyst_id long, measure string, fiscalp string, fpedats date, estdats date, value double")
    got = sorted(tuple(r) for r in disagreement_panel(annual, estimates).collect())
    assert got == [("A", END, day(9), 5.0, 4.5, 2, 4.0, 2.0, 1.0), ("B", END, day(9), 1.0, None, 0, None, None, None)]


def test_equal_spreads_share_a_quintile(spark):
    spreads = [(0.1, 1.0), (0.1 + 1e-9, 3.0), (0.3, 5.0), (0.4, 6.0), (0.5, 7.0), (None, 9.0), (0.5, None)]
    panel = spark.createDataFrame([(END, 2, s, e) for s, e in spreads], "datadate date, n_analysts long, sd_est double, abs_error double")
    got = sorted((r["year"], r["quintile"], r["n"], r["mean_error"]) for r in disagreement_study(panel).collect())
    assert got == [(1999, 1, 2, 2.0), (1999, 3, 1, 5.0), (1999, 4, 1, 6.0), (1999, 5, 1, 7.0)]


def test_panels_are_compared_by_security_and_year(spark):
    schema, other = "permno long, fyear int, gvkey string, datadate date", dt.date(1999, 6, 30)
    a = spark.createDataFrame([(1, 1999, "f", END), (2, 1999, "f", END), (3, 1999, None, None), (4, 1999, "g", END), (None, 1999, "h", END)], schema)
    b = spark.createDataFrame([(1, 1999, "f", END), (2, 1999, "f", other), (3, 1999, None, None), (4, 1998, "g", END)], schema)
    status = {(r["permno"], r["fyear"]): r["status"] for r in reconcile_panels(a, b).collect()}
    assert status == {(1, 1999): "same", (2, 1999): "differs", (3, 1999): "same", (4, 1999): "only_a", (4, 1998): "only_b"}
    swapped = {(r["permno"], r["fyear"]): r["status"] for r in reconcile_panels(b, a).collect()}
    names = {"only_a": "only_b", "only_b": "only_a"}
    assert swapped == {k: names.get(s, s) for k, s in status.items()}


def test_consensus_day_by_day_without_broadcasts(spark):
    day = lambda d: dt.date(2000, 2, d)
    made = [(1, day(1), 1.0), (2, day(2), 4.0), (2, day(2), 6.0), (2, day(2), 6.0), (1, day(4), 3.0), (3, day(4), None)]
    estimates = spark.createDataFrame([("A", a, "EPS", "ANN", END, on, v) for a, on, v in made],
                                      "ticker string, analyst_id long, measure string, fiscalp string, fpedats date, estdats date, value double")
    got = consensus_timeline(estimates)
    rows = sorted(tuple(r)[2:] for r in got.collect())
    assert rows == [(day(1), 1, 1, 1.0, 1.0, 1.0), (day(2), 1, 2, pytest.approx(11 / 3), 1.0, 6.0), (day(4), 1, 2, pytest.approx(13 / 3), 3.0, 6.0)]
    # Every table grows with the forecasts, however small its files are.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
