"""Disagreement between analysts and how wrong their forecasts turn out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.util import null_if_nan
from firmlens.operators.ranks import quantile_groups
from firmlens.plans.forecasts import annual_eps
from firmlens.sources.catalog import stage_table
from firmlens.sources.tables import read_source

QUINTILES = 5


def annual_estimates(estimates: DataFrame) -> DataFrame:
    """Distinct forecasts of annual earnings per share."""
    kept = estimates.where((F.col("measure") == "EPS") & (F.col("fiscalp") == "ANN") & null_if_nan("value").isNotNull())
    return kept.select("ticker", "fpedats", "analyst_id", "estdats", "value").distinct()


def last_forecasts(results: DataFrame, estimates: DataFrame) -> DataFrame:
    """What each analyst forecast on the latest day before an announcement:
    ticker, datadate, anndats, analyst_id and one row for each distinct value."""
    made = annual_estimates(estimates).withColumnRenamed("fpedats", "datadate")
    event = ["ticker", "datadate", "anndats"]
    before = results.select(*event).distinct().join(made.drop("value").distinct(), ["ticker", "datadate"]).where("estdats < anndats")
    latest = before.groupBy(*event, "analyst_id").agg(F.max("estdats").alias("estdats"))
    return latest.join(made, ["ticker", "datadate", "analyst_id", "estdats"]).select(*event, "analyst_id", "value")


def disagreement_panel(annual: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each distinct announced annual result with the number of analysts who
    had forecast it, and the mean and spread of their last forecasts.

    Only forecasts made before the announcement day count, of each analyst
    those of the latest day.  Results without forecasts stay.
    """
    results = annual.where(F.col("anndats").isNotNull()).select("ticker", "datadate", "anndats", "actual", "consensus").distinct()
    event = ["ticker", "datadate", "anndats"]
    figures = last_forecasts(results, estimates).groupBy(*event).agg(
        F.count_distinct("analyst_id").alias("n_analysts"), F.avg("value").alias("mean_est"), F.stddev_samp("value").alias("sd_est"))
    return results.join(figures, event, "left").select(
        *event, "actual", "consensus", F.coalesce("n_analysts", F.lit(0).cast("bigint")).alias("n_analysts"),
        "mean_est", "sd_est", F.abs(F.col("actual") - F.col("mean_est")).alias("abs_error"))


def disagreement_study(panel: DataFrame) -> DataFrame:
    """Mean forecast error per calendar year of the period end and quintile of
    the spread, which is compared to six decimals."""
    rows = panel.where("sd_est IS NOT NULL AND abs_error IS NOT NULL").select(
        F.year("datadate").alias("year"), F.round("sd_est", 6).alias("spread"), "n_analysts", "sd_est", "abs_error")
    return quantile_groups(rows, "year", "spread", QUINTILES, "quintile").groupBy("year", "quintile").agg(
        F.count("*").alias("n"), F.avg("n_analysts").alias("mean_analysts"), F.avg("sd_est").alias("mean_sd"), F.avg("abs_error").alias("mean_error"))


def disagreement_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return disagreement_panel(annual_eps(read_source(spark, base_dir, "eps_surprises")), read_source(spark, base_dir, "analyst_estimates"))


def disagreement_study_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return disagreement_study(stage_table(disagreement_panel_job(spark, base_dir), "disagreement-panel"))
