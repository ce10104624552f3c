"""Operators behind the return, link and risk studies, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np

from firmlens.operators.panel import panel_neighbours
from firmlens.plans.daily import column_profile, security_date_slice
from firmlens.plans.events import enforcement_release_firms, restatement_risk_scores
from firmlens.plans.fundamentals import merged_link_periods
from firmlens.sources.catalog import recent_reports


def test_neighbours_across_gaps_and_repeated_periods(spark):
    rows = [("f", 2000, 1, 1.0), ("f", 2003, 1, 2.0), ("f", 2003, 2, None), ("f", 2004, 1, 4.0), ("g", 2001, 1, 5.0)]
    got = panel_neighbours(spark.createDataFrame(rows, "firm string, year int, sec int, x double"), "firm", "year", ["x"], order=["sec"])
    found = {(r["firm"], r["year"], r["sec"]): (r["year_m1"], r["x_m1"], r["year_p1"], r["x_p1"]) for r in got.collect()}
    assert found == {
        ("f", 2000, 1): (None, None, 2003, 2.0), ("f", 2003, 1): (2000, 1.0, 2003, None),
        ("f", 2003, 2): (2003, 2.0, 2004, 4.0), ("f", 2004, 1): (2003, None, None, None), ("g", 2001, 1): (None,) * 4}


def test_links_merge_when_they_touch(spark):
    day = dt.date
    spans = [(None, day(2000, 1, 5)), (day(2000, 1, 6), day(2000, 2, 1)), (day(2000, 2, 3), day(2000, 3, 1)),
             (day(2000, 2, 4), day(2000, 2, 5)), (day(2001, 1, 1), None), (day(2002, 1, 1), day(2002, 1, 2)), (day(2003, 1, 2), day(2003, 1, 1))]
    df = spark.createDataFrame([("f", 7, "P", 1, *s) for s in spans], "gvkey string, lpermno long, linkprim string, usedflag int, linkdt date, linkenddt date")
    assert sorted((tuple(r)[2:] for r in merged_link_periods(df).collect()), key=str) == sorted(
        [(None, day(2000, 2, 1), 2), (day(2000, 2, 3), day(2000, 3, 1), 2), (day(2001, 1, 1), None, 2)], key=str)


def test_profile_of_an_empty_table_has_every_column(spark):
    df = spark.createDataFrame([], "Bid double, ret double, other double")
    assert [tuple(r) for r in column_profile(df, "^bid", ("ret",)).orderBy("position").collect()] == [
        (1, "Bid", 0, 0, 0, None, None, None), (2, "ret", 0, 0, 0, None, None, None)]


def test_risk_scores_satisfy_the_likelihood_equations(spark):
    r = np.random.default_rng(2)
    rows, bad = [], []
    for i in range(1500):
        at, ib, cash = 100.0, float(r.normal(5, 10)), float(r.normal(8, 10))
        day = dt.date(1999 + i % 14, 12, 31)
        rows.append((str(i), i, day, day.year, at, ib, cash, None if i % 3 else 4.0))
        if r.random() < 1 / (1 + np.exp(2 - (ib - cash) / 10)):
            bad.append((str(i), day))
    panel = spark.createDataFrame(rows, "gvkey string, permno long, datadate date, fyear int, at double, ib double, oancf double, xrd double")
    restated = spark.createDataFrame(bad, "gvkey string, datadate date")
    got = restatement_risk_scores(panel, restated).toPandas().merge(panel.toPandas()[["gvkey", "at", "ib", "oancf", "xrd"]], on="gvkey")
    fitted = got[got["sample"] == "in"]
    left = fitted["restated"] - fitted["probability"]
    for x in (1.0, fitted["oancf"] / 100, (fitted["ib"] - fitted["oancf"]) / 100, fitted["xrd"].fillna(0) / 100):
        assert abs((left * x).mean()) < 1e-5
    assert recent_reports("restatement risk, holdout year")[-1][1]["auc"] > 0.6
    assert restatement_risk_scores(panel, restated.where("false")).where("probability IS NOT NULL").count() == 0


def test_days_can_be_written_in_several_ways(spark, sf001):
    daily = spark.read.parquet(f"{sf001}/daily_returns.parquet")
    slices = [security_date_slice(daily, 77, *days) for days in (("03jan2018", "05jan2018"), ("2018-01-03", "2018-01-05"), (dt.date(2018, 1, 3), dt.date(2018, 1, 5)))]
    plans = [s._jdf.queryExecution().optimizedPlan().toString() for s in slices]
    assert all(">= 2018-01-03" in p and "<= 2018-01-05" in p for p in plans)  # constants, which the scan can use


def test_a_firm_row_without_a_firm_id_hides_no_candidate(spark):
    releases = spark.createDataFrame([(1, 5, "Some Firm", 2000)], "p_aaer long, cik long, coname string, yeara int")
    firms = spark.createDataFrame([(None, "0000000005", "x"), ("g", None, "SOME  firm ")], "gvkey string, cik string, conm string")
    assert [tuple(r)[4:] for r in enforcement_release_firms(releases, firms).collect()] == [("name", 1, "g")]
