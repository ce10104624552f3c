"""Edge values of summaries, bins and layouts, with expected results worked
out by hand or by NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from firmlens.operators.regression import betainc
from firmlens.operators.stats import quantile_summary
from firmlens.plans import daily, fundamentals, study
from firmlens.sources.catalog import layout_partitions, recent_reports, report
from firmlens.sources.statfiles import export_stat_shards, ingest_stat_files
from firmlens.sources.tables import read_source


def test_scatter_bins_hold_both_ends(spark):
    rows = [(0.5, -0.5, 0.5, 0.499, None), (0.51, 0.0, 0.0, 0.0, 0.0)]
    names = ["target_p1", "predicted1", "predicted2", "predicted3", "analyst_p1"]
    got = study.forecast_scatter_bins(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)))
    assert {tuple(r) for r in got.collect()} == {("predicted1", 1, 20, 1), ("predicted2", 20, 20, 1), ("predicted3", 20, 20, 1)}


def test_variable_without_values_counts_zero(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    got = {r["variable"]: r for r in quantile_summary(df, ["a", "b"], [0.5], ["median"]).collect()}
    assert (got["a"]["n"], got["a"]["median"], got["b"]["n"], got["b"]["median"]) == (2, 2.0, 0, None)
    empty = quantile_summary(df.where("a > 9"), ["a", "b"], [0.5], ["median"]).collect()
    assert [(r["variable"], r["n"]) for r in empty] == [("a", 0), ("b", 0)]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_equal_returns_have_no_deviation(spark, broadcast_rows):
    panel = spark.createDataFrame([(7, dt.date(2001, 12, 31))], "permno bigint, datadate date")
    days = [(7, dt.date(2001, 3, d), 0.1) for d in range(1, 8)]
    returns = spark.createDataFrame(days, "permno bigint, date date, ret double")
    row = daily.fiscal_window_moments(panel, returns, broadcast_rows).first()
    assert (row["n"], row["sd_ret"]) == (7, 0.0)


def test_enriched_panel_has_one_row_per_firm_year(spark, sf001):
    tables = [read_source(spark, sf001, n) for n in ("firm_annual_raw", "firm_annual", "permno_links")]
    raw, annual, links = tables
    panel = fundamentals.fundamentals_panel_enriched(*tables)
    first = panel.orderBy("gvkey", "fyear").first()
    # A second security of that firm, linked like the first.
    twin = links.where(f"gvkey = '{first['gvkey']}' AND lpermno = {first['permno']}").selectExpr(
        *[f"lpermno + 900000 AS {c}" if c == "lpermno" else c for c in links.columns])
    got = fundamentals.fundamentals_panel_enriched(raw, annual, links.union(twin)).toPandas()
    assert len(got) == panel.count() > 0
    assert not got.duplicated(["gvkey", "fyear"]).any() and not got.duplicated(["permno", "datadate"]).any()


def test_layout_of_a_join_runs_no_job(spark):
    left = spark.range(1000).selectExpr("id % 7 AS k", "id").groupBy("k").count()
    joined = left.join(spark.range(7).withColumnRenamed("id", "k"), "k")
    spark.sparkContext.setJobGroup("layout", "")
    try:
        assert layout_partitions(joined) >= int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("layout")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_reports_can_be_read():
    report("rows kept", n=3)
    assert recent_reports("rows kept")[-1] == ("rows kept", {"n": 3})


def test_stat_files_refuse_a_store_they_cannot_open(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="viewfs"):
        export_stat_shards(df, "viewfs://store/out")
    with pytest.raises(ValueError, match="viewfs"):
        ingest_stat_files(spark, "viewfs://store/out", "a int")


def test_incomplete_beta_against_numeric_integration():
    for a, b, x in [(0.5, 0.5, 0.3), (2.0, 3.0, 0.6), (50.0, 0.5, 0.97), (500.0, 1.5, 0.999)]:
        # t = s^4 and t = 1 - s^4 tame the ends of the integrand.
        s = (np.arange(200_000) + 0.5) / 200_000
        low = lambda end: np.sum((s * end) ** (4 * a - 1) * 4 * (1 - (s * end) ** 4) ** (b - 1)) * end / len(s)
        high = lambda end: np.sum((s * end) ** (4 * b - 1) * 4 * (1 - (s * end) ** 4) ** (a - 1)) * end / len(s)
        below, above = low(min(x, 0.5) ** 0.25), high(min(1 - x, 0.5) ** 0.25)
        whole = low(0.5**0.25) + high(0.5**0.25)
        want = below / whole if x <= 0.5 else 1 - above / whole
        assert betainc(a, b, x) == pytest.approx(want, abs=1e-6)


def _least_squares(rows, target: str, predictors: list[str]) -> list[float]:
    rows = rows[[target, *predictors]].dropna()
    x = np.column_stack([np.ones(len(rows)), rows[predictors]])
    return np.linalg.lstsq(x, rows[target], rcond=None)[0].tolist()


def test_persistence_and_holdout_coefficients_match_numpy(spark, sf001):
    features = study.accrual_features_frame(spark, sf001)
    got = [r["estimate"] for r in study.accrual_persistence(features).collect()]
    assert got == pytest.approx(_least_squares(features.toPandas(), "roa_p1", ["cfo", "accruals"]), rel=1e-6)

    sample = study.surprise_features_frame(spark, sf001)
    train = sample.where(f"fyear <= {study.TRAIN_LAST_YEAR}").toPandas()
    found = study.holdout_regressions(sample).toPandas()
    for target in ("roa_p1", "afe_p1"):
        want = _least_squares(train, target, study.HOLDOUT_PREDICTORS)
        assert found[found["target"] == target]["estimate"].tolist() == pytest.approx(want, rel=1e-5, abs=1e-9)


def test_approximate_quartiles_lie_near_their_ranks(spark, sf001):
    returns = read_source(spark, sf001, "daily_returns").select("permno", "ret").toPandas().dropna()
    values = {k: np.sort(v) for k, v in returns.groupby("permno")["ret"]}
    for r in daily.daily_return_quartiles_approx_job(spark, sf001).collect():
        own = values.get(r["permno"])
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            if own is not None and len(own):
                low, high = np.searchsorted(own, r[name]), np.searchsorted(own, r[name], "right")
                assert low - max(1, 0.01 * len(own)) <= p * len(own) <= high + max(1, 0.01 * len(own))
