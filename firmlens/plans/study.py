"""Earnings persistence and forecasting study.

Accrual features (return on assets in three adjacent years, cash flow and
accruals) are joined with analyst data into model samples.  Least-squares
models predicting next year's return on assets are fitted on training years
and scored on every row; their errors are compared with the analysts'.

Fits are distributed aggregations, several models sharing the same two
passes; only coefficient tables and summaries reach the driver.  Model
samples are written once to the shared scratch folder and every later step
scans them with column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions.ratios import abs_error, fill_missing, safe_ratio, squared_error
from firmlens.operators.joins import next_year_join, period_offset_join
from firmlens.operators.panel import guarded_lead, require_adjacent
from firmlens.operators.regression import (
    OlsModel,
    coefficients_frame,
    complete_rows,
    fit_stats_frame,
    grouped_ols,
    linear_score,
    ols_fit,
    ols_fit_many,
)
from firmlens.operators.stats import count_by, frequency_table, quantile_summary, summary_means
from firmlens.sources.catalog import report, stage_table

TRAIN_LAST_YEAR = 2015
HOLDOUT_YEAR = 2016
FIRST_SAMPLE_YEAR = 1993

# Predictors of the three forecasting models, in term order.
FORECAST_MODELS = {
    1: ["afe", "cfo", "accruals", "rd"],
    2: ["afe", "cfo", "accruals", "rd", "analyst_p1"],
    3: ["analyst_p1"],
}
# Fixed scoring model for the holdout year: intercept and coefficients.
HOLDOUT_INTERCEPT = -0.01570
HOLDOUT_COEFFICIENTS = {"afe": -0.00547, "cfo": 0.67164, "accruals": 0.31465, "rd": -0.27558}
HOLDOUT_PREDICTORS = ["afe", "cfo", "accruals", "rd"]

ANALYST_SUMMARY_VARIABLES = ["roa", "roa_p1", "roa_ibes", "roa_ibes_p1", "cfo", "accruals", "rd",
                             "analyst", "analyst_p1", "afe"]
SURPRISE_SUMMARY_VARIABLES = ["roa_p1", "afe_p1", "afe", "cfo", "accruals", "rd"]


# -- features ----------------------------------------------------------------------

def accrual_features(panel: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Three-year return on assets, cash flow and accruals for firm-years
    whose neighbouring rows are exactly one fiscal year either side.
    Ratios need positive assets.  ``carry`` names further panel columns to
    keep (after the standard ones)."""
    carry = list(carry or [])
    base = panel.select("gvkey", "permno", "datadate", "fyear", "ib", "at", "xrd", "oancf", *carry)
    adj = require_adjacent(base, "gvkey", "fyear", ["ib", "at"],
                           tiebreak=[F.col("datadate"), F.col("permno")])
    return adj.select(
        "gvkey", "permno", "datadate", "fyear", "ib", "at", "xrd", "oancf", *carry,
        safe_ratio("ib_m1", "at_m1").alias("roa_m1"),
        safe_ratio("ib", "at").alias("roa"),
        safe_ratio("ib_p1", "at_p1").alias("roa_p1"),
        safe_ratio("oancf", "at").alias("cfo"),
        safe_ratio(F.col("ib") - F.col("oancf"), F.col("at")).alias("accruals"))


def accrual_features_selfjoin_full(panel: DataFrame) -> DataFrame:
    """Three-year features by joining each firm-year to every row one fiscal
    year before and after; any non-zero assets divide."""
    base = panel.select("gvkey", "permno", "datadate", "fyear", "ib", "at", "xrd", "oancf")
    with_prev = period_offset_join(base, "gvkey", "fyear", -1, {"ib": "ib_m1", "at": "at_m1"})
    both = period_offset_join(with_prev, "gvkey", "fyear", 1, {"ib": "ib_p1", "at": "at_p1"}, source=base)
    nz = "nonzero"
    return both.select(
        "gvkey", "permno", "datadate", "fyear", "ib", "at", "xrd", "oancf",
        safe_ratio("ib_m1", "at_m1", nz).alias("roa_m1"),
        safe_ratio("ib", "at", nz).alias("roa"),
        safe_ratio("ib_p1", "at_p1", nz).alias("roa_p1"),
        safe_ratio("oancf", "at", nz).alias("cfo"),
        safe_ratio(F.col("ib") - F.col("oancf"), F.col("at"), nz).alias("accruals"))


def accrual_features_selfjoin(panel: DataFrame) -> DataFrame:
    return accrual_features_selfjoin_full(panel).select(
        "gvkey", "permno", "datadate", "fyear", "roa_m1", "roa", "roa_p1", "cfo", "accruals")


def analyst_features(forecast_panel: DataFrame, accruals: DataFrame,
                     first_year: int = FIRST_SAMPLE_YEAR) -> DataFrame:
    """Model sample: accrual features with analyst-based return on assets
    now and next year (both on this year's assets), R&D intensity and the
    analysts' forecast error; complete rows from ``first_year``."""
    fc = forecast_panel.select("permno", "datadate", "anndats", "actual", "consensus", "ibesshrout")
    nxt = guarded_lead(fc, "permno", "datadate", ["actual", "consensus", "ibesshrout"],
                       tiebreak=[F.col("anndats")])
    j = nxt.join(accruals.drop("gvkey"), ["permno", "datadate"], "inner")
    feats = j.select(
        "permno", "fyear", "roa", "roa_p1", "cfo", "accruals",
        safe_ratio(F.col("actual") * F.col("ibesshrout"), F.col("at")).alias("roa_ibes"),
        safe_ratio(F.col("actual_p1") * F.col("ibesshrout_p1"), F.col("at")).alias("roa_ibes_p1"),
        safe_ratio(F.col("consensus") * F.col("ibesshrout"), F.col("at")).alias("analyst"),
        safe_ratio(F.col("consensus_p1") * F.col("ibesshrout_p1"), F.col("at")).alias("analyst_p1"),
        fill_missing(safe_ratio("xrd", "at"), 0.0).alias("rd"))
    feats = feats.withColumn("afe", F.col("analyst") - F.col("roa_ibes"))
    feats = complete_rows(feats, ["roa_p1", "analyst", "analyst_p1", "cfo", "accruals", "roa_ibes",
                                  "roa_ibes_p1"]).where(F.col("fyear") >= first_year)
    return feats.select("permno", "fyear", "roa", "roa_p1", "roa_ibes", "roa_ibes_p1", "cfo", "accruals",
                        "rd", "analyst", "analyst_p1", "afe")


def surprise_features(panel: DataFrame, scored: DataFrame, first_year: int = FIRST_SAMPLE_YEAR) -> DataFrame:
    """Second model sample: scaled earnings surprise now and in the next
    calendar year (on this year's assets) with self-joined accrual
    features; complete rows from ``first_year``."""
    acc = accrual_features_selfjoin_full(panel)
    sc = scored.select("permno", "datadate", "actual", "consensus", "ibesshrout")
    j = acc.join(sc, ["permno", "datadate"], "inner")
    j = j.withColumn("afe", safe_ratio((F.col("actual") - F.col("consensus")) * F.col("ibesshrout"),
                                       F.col("at"), "nonzero"))
    j = next_year_join(j, sc, "permno", "datadate",
                       {"actual": "actual_n", "consensus": "consensus_n", "ibesshrout": "ibesshrout_n"})
    j = j.select(
        "permno", "fyear", "datadate", "roa_p1", "afe",
        safe_ratio((F.col("actual_n") - F.col("consensus_n")) * F.col("ibesshrout_n"),
                   F.col("at"), "nonzero").alias("afe_p1"),
        "cfo", "accruals", fill_missing(safe_ratio("xrd", "at", "nonzero"), 0.0).alias("rd"))
    j = complete_rows(j, ["afe", "afe_p1", "roa_p1", "cfo", "accruals", "rd"]).where(F.col("fyear") >= first_year)
    return j


# -- sources to samples ---------------------------------------------------------------------

def accrual_features_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    return accrual_features(fundamentals_panel_frame(spark, base_dir, staged=True))


def accrual_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return accrual_features_frame(spark, base_dir).select(
        "gvkey", "permno", "datadate", "fyear", "ib", "at", "xrd", "oancf",
        "roa_m1", "roa", "roa_p1", "cfo", "accruals")


def accrual_features_selfjoin_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    return accrual_features_selfjoin(fundamentals_panel_frame(spark, base_dir, staged=True))


def analyst_features_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    from firmlens.plans.forecasts import forecast_panel_frame

    return stage_table(analyst_features(forecast_panel_frame(spark, base_dir, staged=True),
                                        accrual_features_frame(spark, base_dir)), "analyst_features")


def surprise_features_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    from firmlens.plans.forecasts import forecast_panel_scored_frame
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    return stage_table(surprise_features(fundamentals_panel_frame(spark, base_dir, staged=True),
                                         forecast_panel_scored_frame(spark, base_dir, staged=True)),
                       "surprise_features")


def analyst_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyst_features_frame(spark, base_dir)


def surprise_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return surprise_features_frame(spark, base_dir)


def sample_rows_per_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_by(analyst_features_frame(spark, base_dir), "fyear").orderBy("fyear")


# -- regressions ----------------------------------------------------------------------------

def accrual_persistence(accruals: DataFrame) -> DataFrame:
    """Persistence of cash flows and accruals into next year's return on assets."""
    m = ols_fit(accruals, "roa_p1", ["cfo", "accruals"])
    return coefficients_frame(accruals.sparkSession, [({}, m)], [],
                              [T.StructField("n", T.LongType())], lambda mm: (mm.n,))


def accrual_persistence_ols_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return accrual_persistence(accrual_features_frame(spark, base_dir))


def accrual_persistence_by_industry(accruals: DataFrame, industry: str = "ffic12") -> DataFrame:
    """Persistence of cash flows and accruals into next year's return on
    assets, fitted separately within each industry."""
    return grouped_ols(accruals, [industry], "roa_p1", ["cfo", "accruals"]).orderBy(industry)


def accrual_persistence_by_industry_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    panel = fundamentals_panel_frame(spark, base_dir, staged=True)
    return accrual_persistence_by_industry(accrual_features(panel, carry=["ffic12"]))


def fit_forecast_models(sample: DataFrame, train_last_year: int = TRAIN_LAST_YEAR) -> dict[int, OlsModel]:
    """The three models of next year's analyst-based return on assets, fitted
    on training years."""
    train = F.col("fyear") <= train_last_year
    keys = sorted(FORECAST_MODELS)
    fits = ols_fit_many(sample, [("roa_ibes_p1", FORECAST_MODELS[k]) for k in keys], where=train)
    return dict(zip(keys, fits))


class ForecastStudy:
    """The forecasting study over one model sample (a staged table)."""

    def __init__(self, sample: DataFrame, train_last_year: int = TRAIN_LAST_YEAR):
        self.sample = sample
        self.train_last_year = train_last_year
        self.models = fit_forecast_models(self.sample, train_last_year)

    @property
    def spark(self) -> SparkSession:
        return self.sample.sparkSession

    def training(self) -> DataFrame:
        return self.sample.where(F.col("fyear") <= self.train_last_year)

    def coefficients(self) -> DataFrame:
        pairs = [({"model": k}, m) for k, m in self.models.items()]
        return coefficients_frame(self.spark, pairs, [T.StructField("model", T.IntegerType())])

    def fit_stats(self) -> DataFrame:
        pairs = [({"model": k}, m) for k, m in self.models.items()]
        return fit_stats_frame(self.spark, pairs, [T.StructField("model", T.IntegerType())])

    def predictions(self) -> DataFrame:
        df = self.sample
        target = F.col("roa_ibes_p1")
        cols = [F.col("permno"), F.col("fyear"),
                F.when(F.col("fyear") <= self.train_last_year, "in").otherwise("out").alias("sample"),
                target.alias("target_p1")]
        preds = {k: m.prediction() for k, m in self.models.items()}
        cols += [preds[k].alias(f"predicted{k}") for k in sorted(preds)]
        cols += [abs_error(target, preds[k]).alias(f"abfe{k}") for k in sorted(preds)]
        cols += [squared_error(target, preds[k]).alias(f"msfe{k}") for k in sorted(preds)]
        cols += [abs_error(target, F.col("analyst_p1")).alias("abfe_anal"),
                 squared_error(target, F.col("analyst_p1")).alias("msfe_anal"),
                 F.col("analyst_p1")]
        return df.select(*cols)

    def accuracy(self) -> DataFrame:
        measures = ["abfe1", "msfe1", "abfe2", "msfe2", "abfe3", "msfe3", "abfe_anal", "msfe_anal"]
        out = summary_means(self.predictions(), measures, ids=["sample"])
        return out.select("sample", "measure", "n", "mean").orderBy("sample", "measure")

    def residual_quartiles(self) -> DataFrame:
        train = self.training()
        res = train.select(*[(F.col("roa_ibes_p1") - m.prediction()).alias(f"model{k}")
                             for k, m in self.models.items()])
        q = quantile_summary(res, [f"model{k}" for k in self.models], [0.25, 0.5, 0.75],
                             ["q1", "median", "q3"], rule="linear")
        return q.select(F.regexp_extract("variable", r"(\d+)$", 1).cast("int").alias("model"),
                        "min", "q1", "median", "q3", "max").orderBy("model")

    def training_summary(self) -> DataFrame:
        q = quantile_summary(self.training(), ANALYST_SUMMARY_VARIABLES, [0.25, 0.5, 0.75],
                             ["q1", "median", "q3"], rule="linear")
        return q.select("variable", "n", "mean", "sd", "min", "q1", "median", "q3", "max")


def forecast_study_frame(spark: SparkSession, base_dir: str) -> ForecastStudy:
    return ForecastStudy(analyst_features_frame(spark, base_dir))


def earnings_forecast_coefficients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_study_frame(spark, base_dir).coefficients()


def earnings_forecast_fit_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_study_frame(spark, base_dir).fit_stats()


def earnings_forecast_residuals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_study_frame(spark, base_dir).residual_quartiles()


def earnings_forecast_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_study_frame(spark, base_dir).predictions().drop("analyst_p1")


def earnings_forecast_study_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the three models and the analysts, in and out of sample;
    the training rows' descriptive statistics are logged."""
    study = forecast_study_frame(spark, base_dir)
    report("training sample summary", rows=[tuple(r) for r in study.training_summary().collect()])
    return study.accuracy()


def feature_summary_interpolated_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sample = analyst_features_frame(spark, base_dir).where(F.col("fyear") <= TRAIN_LAST_YEAR)
    q = quantile_summary(sample, ANALYST_SUMMARY_VARIABLES, [0.25, 0.5, 0.75], ["q1", "median", "q3"],
                         rule="linear")
    return q.select("variable", "n", "mean", "sd", "min", "q1", "median", "q3", "max")


def forecast_scatter_bins(predictions: DataFrame, lo: float = -0.5, hi: float = 0.5, bins: int = 20) -> DataFrame:
    """Counts of (prediction bin, target bin) per series for plotting.

    Bins are equal-width over ``[lo, hi]`` numbered from 1, the last one with
    its upper end; values outside or missing are dropped.
    """
    series = ["predicted1", "predicted2", "predicted3", "analyst_p1"]
    long = predictions.select(
        F.col("target_p1").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("x")) for s in series])).alias("p"))

    def bucket(c):
        inner = (F.floor((c - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)) + 1).cast("int")
        return F.when(c == hi, bins).otherwise(inner)

    b = long.select(F.col("p.series").alias("series"), bucket(F.col("p.x")).alias("x_bin"),
                    bucket(F.col("y")).alias("y_bin"))
    b = b.where(F.col("x_bin").between(1, bins) & F.col("y_bin").between(1, bins))
    return b.groupBy("series", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def forecast_scatter_bins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_scatter_bins(forecast_study_frame(spark, base_dir).predictions())


# -- the holdout study -------------------------------------------------------------------------

def holdout_regressions(sample: DataFrame, train_last_year: int = TRAIN_LAST_YEAR) -> DataFrame:
    """Regressions of next year's return on assets and next year's surprise
    on surprise, cash flow, accruals and R&D over training years."""
    train = F.col("fyear") <= train_last_year
    targets = ["roa_p1", "afe_p1"]
    fits = ols_fit_many(sample, [(t, HOLDOUT_PREDICTORS) for t in targets], where=train)
    pairs = [({"target": t}, m) for t, m in zip(targets, fits)]
    return coefficients_frame(sample.sparkSession, pairs, [T.StructField("target", T.StringType())],
                              [T.StructField("r2", T.DoubleType()), T.StructField("n", T.LongType())],
                              lambda m: (m.r2, m.n))


def holdout_regression_coefficients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdout_regressions(surprise_features_frame(spark, base_dir))


def holdout_scores(sample: DataFrame, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Mean errors of the fixed scoring model and of the analysts' surprise
    on the holdout year; ``n = 0`` and a null mean when it has no rows."""
    hold = sample.where(F.col("fyear") == year)
    pred = linear_score(HOLDOUT_COEFFICIENTS, HOLDOUT_INTERCEPT)
    errs = hold.select(abs_error("roa_p1", pred).alias("abfe"), F.abs("afe_p1").alias("abfe_anal"),
                       squared_error("roa_p1", pred).alias("msfe"),
                       (F.col("afe_p1") * F.col("afe_p1")).alias("msfe_anal"))
    measures = ["abfe", "abfe_anal", "msfe", "msfe_anal"]
    one = errs.agg(*[F.avg(m).alias(f"mean_{m}") for m in measures],
                   *[F.count(m).alias(f"n_{m}") for m in measures])
    stack = ", ".join(f"'{m}', mean_{m}, n_{m}" for m in measures)
    return one.selectExpr(f"stack({len(measures)}, {stack}) as (measure, mean, n)")


def holdout_score_study_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdout_scores(surprise_features_frame(spark, base_dir))


def fyear_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sample = surprise_features_frame(spark, base_dir).where(F.col("fyear") <= TRAIN_LAST_YEAR)
    return frequency_table(sample, "fyear")


def feature_summary_empirical_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sample = surprise_features_frame(spark, base_dir).where(F.col("fyear") <= TRAIN_LAST_YEAR)
    q = quantile_summary(sample, SURPRISE_SUMMARY_VARIABLES, [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
                         rule="averaged_empirical", with_min_max=False)
    return q.select("variable", "n", "mean", "sd", "p25", "p50", "p75")
