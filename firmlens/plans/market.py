"""Securities against the market, and industry returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.industry import industry12
from firmlens.functions.util import null_if_nan
from firmlens.operators.joins import broadcast_if_small
from firmlens.plans.returns import daily_means
from firmlens.sources.catalog import stage_table
from firmlens.sources.tables import read_source


def security_year_betas(daily: DataFrame) -> DataFrame:
    """How each security's daily returns follow the mean return of all other
    securities, per calendar year, and the spread that this leaves.

    The market a security faces is the day's sum less its own return, so no
    security is paired with the others.
    """
    own = stage_table(daily_means(daily).where("permno IS NOT NULL"), "daily-means")
    market = own.groupBy("date").agg(F.sum("r").alias("total"), F.count("*").alias("n"))  # a row for each trading day
    faced = own.join(broadcast_if_small(market), "date").where("n > 1").select(
        "permno", F.year("date").alias("year"), "r", ((F.col("total") - F.col("r")) / (F.col("n") - 1)).alias("m"))
    plain = F.round("m", 9)
    fitted = faced.groupBy("permno", "year").agg(
        F.count("*").alias("n"), F.regr_slope("r", "m").alias("slope"), F.regr_intercept("r", "m").alias("level"),
        F.regr_syy("r", "m").alias("yy"), F.regr_sxy("r", "m").alias("xy"), (F.max(plain) > F.min(plain)).alias("varies"))
    left = F.greatest(F.col("yy") - F.col("slope") * F.col("xy"), F.lit(0.0))
    return fitted.select(
        "permno", "year", "n", F.when(F.col("varies"), F.col("level")).alias("alpha"), F.when(F.col("varies"), F.col("slope")).alias("beta"),
        F.when(F.col("varies") & (F.col("n") >= 3), F.sqrt(left / F.greatest(F.col("n") - 2, F.lit(1)))).alias("idio_sd"))


def industry_monthly_returns(daily: DataFrame) -> DataFrame:
    """Monthly returns of twelve industries, with equal weights and weighted by
    the value of each security at the end of the month before."""
    month = F.trunc("date", "month").alias("month")
    earned = daily_means(daily).groupBy("permno", month).agg((F.product(1 + F.col("r")) - 1).alias("earned"))
    value = F.abs(null_if_nan("prc")) * null_if_nan("shrout")
    valued = daily.where(value.isNotNull() & F.col("date").isNotNull()).groupBy("permno", "date").agg(F.avg(value).alias("value"))
    weights = valued.groupBy("permno", month).agg(F.max_by("value", "date").alias("weight"))
    weights = weights.withColumn("month", F.add_months("month", 1))
    industry = daily.where("hsiccd IS NOT NULL").groupBy("permno").agg(industry12(F.max("hsiccd")).alias("ffic12"))
    rows = earned.join(weights, ["permno", "month"], "left").join(industry, "permno")
    held = F.when(F.col("weight").isNotNull(), F.col("earned"))
    found = rows.groupBy("month", "ffic12").agg(
        F.count("*").alias("n"), F.avg("earned").alias("ew_return"), F.count("weight").alias("n_weighted"),
        F.sum(held * F.col("weight")).alias("gained"), F.sum("weight").alias("invested"))
    return found.select("month", "ffic12", "n", "ew_return", "n_weighted",
                        F.when(F.col("invested") != 0, F.try_divide("gained", "invested")).alias("vw_return"))


def security_year_betas_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return security_year_betas(read_source(spark, base_dir, "daily_returns"))


def industry_monthly_returns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return industry_monthly_returns(read_source(spark, base_dir, "daily_returns"))
