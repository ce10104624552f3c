"""Least squares against NumPy, and the study's fits on real sample rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlens.operators.regression import betainc, f_upper_p, ols_fit, ols_fit_many, t_two_sided_p
from firmlens.plans import study


def numpy_ols(y, X):
    Xc = np.column_stack([np.ones(len(y)), X])
    beta, *_ = np.linalg.lstsq(Xc, y, rcond=None)
    resid = y - Xc @ beta
    n, p = Xc.shape
    sigma2 = resid @ resid / (n - p)
    cov = sigma2 * np.linalg.inv(Xc.T @ Xc)
    return beta, np.sqrt(np.diag(cov)), resid


def test_distribution_tails_known_values():
    # Two-sided t p-values and F upper tails at textbook points.
    assert abs(t_two_sided_p(2.228138851986, 10) - 0.05) < 1e-9
    assert abs(t_two_sided_p(1.959963984540, 1e7) - 0.05) < 1e-6
    assert abs(f_upper_p(4.964602743, 1, 10) - 0.05) < 1e-8
    assert abs(f_upper_p(4.102821015, 2, 10) - 0.05) < 1e-8
    assert abs(betainc(2.0, 3.0, 0.4) - 0.5248) < 1e-12


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n = 400
    X = rng.normal(size=(n, 3))
    y = 0.3 + X @ np.array([1.5, -0.7, 0.05]) + rng.normal(scale=0.5, size=n)
    rows = [(float(y[i]), *map(float, X[i])) for i in range(n)]
    rows.append((None, 1.0, 2.0, 3.0))          # incomplete rows are skipped
    rows.append((1.0, float("nan"), 2.0, 3.0))
    df = spark.createDataFrame(rows, "y double, a double, b double, c double")
    m = ols_fit(df, "y", ["a", "b", "c"])
    beta, se, resid = numpy_ols(y, X)
    assert m.n == n
    est = [m.estimates[t] for t in ["intercept", "a", "b", "c"]]
    ses = [m.std_errors[t] for t in ["intercept", "a", "b", "c"]]
    assert np.allclose(est, beta, rtol=1e-9, atol=1e-12)
    assert np.allclose(ses, se, rtol=1e-8)
    assert math.isclose(m.ss_error, float(resid @ resid), rel_tol=1e-8)
    stats = m.fit_stat_row()
    r2 = 1 - resid @ resid / np.sum((y - y.mean()) ** 2)
    assert math.isclose(stats[7], r2, rel_tol=1e-9)
    assert math.isclose(stats[9], math.sqrt(resid @ resid / (n - 4)), rel_tol=1e-9)


def test_shared_pass_fits_equal_numpy_per_model(spark):
    # Models with different predictors see different complete rows: each
    # must match NumPy on exactly its own rows.
    rng = np.random.default_rng(23)
    n = 300
    X = rng.normal(size=(n, 3))
    y = 1.0 + X @ np.array([0.4, -1.2, 2.0]) + rng.normal(scale=0.3, size=n)
    c_missing = rng.random(n) < 0.2
    rows = [(float(y[i]), float(X[i, 0]), float(X[i, 1]), None if c_missing[i] else float(X[i, 2]))
            for i in range(n)]
    rows.append((None, 0.0, 0.0, 0.0))
    df = spark.createDataFrame(rows, "y double, a double, b double, c double")
    specs = [("y", ["a", "b"]), ("y", ["a", "b", "c"]), ("y", ["c"]), ("a", ["b"])]
    fits = ols_fit_many(df, specs)
    for (target, xs), m in zip(specs, fits):
        cols = {"y": 0, "a": 1, "b": 2, "c": 3}
        keep = [r for r in rows if all(r[cols[c]] is not None for c in [target, *xs])]
        yy = np.array([r[cols[target]] for r in keep], dtype=float)
        XX = np.array([[r[cols[c]] for c in xs] for r in keep], dtype=float)
        beta, se, _ = numpy_ols(yy, XX)
        assert m.n == len(keep)
        assert np.allclose([m.estimates[t] for t in ["intercept", *xs]], beta, rtol=1e-9, atol=1e-12)
        assert np.allclose([m.std_errors[t] for t in ["intercept", *xs]], se, rtol=1e-8)
        single = ols_fit(df, target, xs)
        assert np.allclose([single.estimates[t] for t in ["intercept", *xs]], beta, rtol=1e-9, atol=1e-12)


def test_redundant_term_gets_nulls(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=50)
    y = 2 * a + rng.normal(size=50)
    df = spark.createDataFrame([(float(y[i]), float(a[i]), float(2 * a[i]), 1.0) for i in range(50)],
                               "y double, a double, a2 double, k double")
    m = ols_fit(df, "y", ["a", "a2", "k"])
    rows = {r[0]: r for r in m.coefficient_rows()}
    assert rows["a2"][1:] == (None, None, None, None)
    assert rows["k"][1:] == (None, None, None, None)
    assert rows["a"][1] is not None and m.df_error == 48


@pytest.fixture(scope="module")
def forecast_study(spark, sf001):
    return study.forecast_study_frame(spark, sf001)


def test_study_coefficients_match_numpy(forecast_study):
    train = forecast_study.training().toPandas()
    for k, xs in study.FORECAST_MODELS.items():
        beta, se, _ = numpy_ols(train["roa_ibes_p1"].to_numpy(), train[xs].to_numpy())
        m = forecast_study.models[k]
        assert np.allclose([m.estimates[t] for t in ["intercept", *xs]], beta, rtol=1e-7, atol=1e-10)
        assert np.allclose([m.std_errors[t] for t in ["intercept", *xs]], se, rtol=1e-6)


def test_study_predictions_and_accuracy(forecast_study):
    pred = forecast_study.predictions().toPandas()
    sample = forecast_study.sample.toPandas()
    assert len(pred) == len(sample)
    acc = {(r["sample"], r["measure"]): r for r in forecast_study.accuracy().collect()}
    for s in ("in", "out"):
        part = pred[pred["sample"] == s]
        if part.empty:
            assert not any(key[0] == s for key in acc)
            continue
        for col in ["abfe1", "msfe2", "abfe_anal", "msfe_anal"]:
            assert math.isclose(acc[(s, col)]["mean"], part[col].mean(), rel_tol=1e-9)
            assert acc[(s, col)]["n"] == part[col].notna().sum()


def test_residual_quartiles_match_numpy(forecast_study):
    train = forecast_study.training().toPandas()
    got = {r["model"]: r for r in forecast_study.residual_quartiles().collect()}
    for k, xs in study.FORECAST_MODELS.items():
        _, _, resid = numpy_ols(train["roa_ibes_p1"].to_numpy(), train[xs].to_numpy())
        q = np.quantile(resid, [0, 0.25, 0.5, 0.75, 1])
        r = got[k]
        assert np.allclose([r["min"], r["q1"], r["median"], r["q3"], r["max"]], q, rtol=1e-7, atol=1e-12)


def test_holdout_score_uses_fixed_constants(spark, sf001):
    sample = study.surprise_features_frame(spark, sf001)
    hold = sample.where(F.col("fyear") == 2016).toPandas()
    got = {r["measure"]: r for r in study.holdout_scores(sample).collect()}
    pred = (-0.01570 - 0.00547 * hold["afe"] + 0.67164 * hold["cfo"] + 0.31465 * hold["accruals"]
            - 0.27558 * hold["rd"])
    assert got["abfe"]["n"] == len(hold)
    if len(hold):
        assert math.isclose(got["abfe"]["mean"], (hold["roa_p1"] - pred).abs().mean(), rel_tol=1e-9)
        assert math.isclose(got["msfe_anal"]["mean"], (hold["afe_p1"] ** 2).mean(), rel_tol=1e-9)


def test_persistence_by_industry_matches_numpy_per_group(spark, sf001):
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    feats = study.accrual_features(fundamentals_panel_frame(spark, sf001), carry=["ffic12"])
    got = {(r["ffic12"], r["term"]): r for r in study.accrual_persistence_by_industry(feats).collect()}
    pdf = feats.select("ffic12", "roa_p1", "cfo", "accruals").toPandas().dropna()
    assert {k[0] for k in got} == set(pdf["ffic12"])
    for industry, part in pdf.groupby("ffic12"):
        n = len(part)
        assert got[(industry, "intercept")]["n"] == n
        if n <= 3:
            continue
        beta, se, _ = numpy_ols(part["roa_p1"].to_numpy(), part[["cfo", "accruals"]].to_numpy())
        for t, b, s in zip(["intercept", "cfo", "accruals"], beta, se):
            assert got[(industry, t)]["estimate"] == pytest.approx(b, rel=1e-7, abs=1e-10)
            assert got[(industry, t)]["std_error"] == pytest.approx(s, rel=1e-6)


def test_nearly_collinear_predictors_match_numpy(spark):
    # The third predictor differs from the sum of the others by a ten-millionth.
    rng = np.random.default_rng(5)
    X = rng.normal(size=(500, 3))
    X[:, 2] = X[:, 0] + X[:, 1] + 1e-7 * X[:, 2]
    y = 50 + X @ np.array([1.0, 2.0, 3.0]) + 1e-6 * rng.normal(size=500)
    df = spark.createDataFrame([(float(v), *map(float, x)) for v, x in zip(y, X)], "y double, a double, b double, c double").repartition(7)
    m = ols_fit(df, "y", ["a", "b", "c"])
    beta = np.linalg.lstsq(np.column_stack([np.ones(500), X]), y, rcond=None)[0]
    assert np.allclose([m.estimates[t] for t in ["intercept", "a", "b", "c"]], beta, rtol=1e-6)
    exact = ols_fit(df.withColumn("d", F.col("a") - 2 * F.col("b")), "y", ["a", "b", "d"])
    assert exact.estimates["d"] is None and exact.kept == ["a", "b"]
