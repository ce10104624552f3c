"""Single analysts' forecasts: the consensus day by day, and who comes closest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.operators.intervals import aggregate_over_intervals
from firmlens.operators.ranks import smaller_values
from firmlens.plans.disagreement import annual_estimates, last_forecasts
from firmlens.plans.forecasts import annual_eps
from firmlens.sources.catalog import stage_table
from firmlens.sources.tables import read_source

RESULT = ["ticker", "fpedats"]


def consensus_timeline(estimates: DataFrame) -> DataFrame:
    """How many analysts forecast an annual result, and their mean, lowest and
    highest forecast, on each day that brings a new one.

    An analyst's latest forecasts stay in force until they forecast again;
    different values of one day all count.  Days are numbered within a
    result, and each forecast becomes an interval of these numbers, so a day's
    figures don't need all forecasts of the result in one place.  Both tables
    grow with the forecasts, so they are joined by shuffle: their files are so
    small for their rows that Spark would broadcast them.
    """
    made = annual_estimates(estimates)
    stated = made.groupBy(*RESULT, "analyst_id", "estdats").agg(
        F.count("*").alias("values"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high"))
    own = Window.partitionBy(*RESULT, "analyst_id").orderBy("estdats")
    stated = stage_table(stated.withColumn("replaced", F.lead("estdats").over(own)), "stated-forecasts")

    days = stated.groupBy(*RESULT, "estdats").agg(F.count("*").alias("n_new"))  # a row for each calendar day at most
    result = Window.partitionBy(*RESULT)
    days = stage_table(days.withColumns({
        "day": F.row_number().over(result.orderBy("estdats")) - 1, "days": F.count("*").over(result).cast("int")}), "forecast-days")
    ends = days.select(*RESULT, F.col("estdats").alias("replaced"), F.col("day").alias("after"))
    numbered = days.select(*RESULT, "estdats", "day", "days")
    held = stated.join(numbered.hint("merge"), [*RESULT, "estdats"]).join(ends.hint("merge"), [*RESULT, "replaced"], "left")
    held = held.withColumn("after", F.coalesce("after", "days"))
    found = aggregate_over_intervals(days, held, RESULT, "day", "days", "day", "after", {
        "n_analysts": ("sum", F.lit(1)), "n_values": ("sum", F.col("values")), "total": ("sum", F.col("total")),
        "low_est": ("min", F.col("low")), "high_est": ("max", F.col("high"))})
    return found.select(*RESULT, "estdats", "n_new", "n_analysts", (F.col("total") / F.col("n_values")).alias("mean_est"), "low_est", "high_est")


def analyst_accuracy_ranking(annual: DataFrame, estimates: DataFrame, least_results: int = 10) -> DataFrame:
    """Analysts by their mean error in proportion to that of all analysts of
    the same result, the most accurate first.

    Results with one analyst, or that all foresaw exactly, say nothing about
    who is better.  Analysts with fewer than ``least_results`` aren't ranked.
    """
    event = ["ticker", "datadate", "anndats"]
    results = annual.where("anndats IS NOT NULL AND actual IS NOT NULL").select(*event, "actual").distinct()
    own = last_forecasts(results, estimates).groupBy(*event, "analyst_id").agg(F.avg("value").alias("forecast"))
    errors = stage_table(results.join(own, event).select(
        *event, "actual", "analyst_id", F.round(F.abs(F.col("actual") - F.col("forecast")), 6).alias("error")), "forecast-errors")
    usual = errors.groupBy(*event, "actual").agg(F.count("*").alias("n"), F.avg("error").alias("usual")).where("n >= 2 AND usual > 0")
    relative = errors.join(usual, [*event, "actual"]).groupBy("analyst_id").agg(
        F.count("*").alias("n_results"), F.avg(F.col("error") / F.col("usual")).alias("score"))
    scored = stage_table(relative.withColumns({
        "all": F.lit(1), "compared": F.when(F.col("n_results") >= least_results, F.round("score", 6))}), "analyst-scores")
    better = smaller_values(scored, "all", "compared").select("compared", (F.col("n_smaller") + 1).alias("rank"))
    return scored.join(better, "compared", "left").select("analyst_id", "n_results", "score", "rank")


def consensus_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return consensus_timeline(read_source(spark, base_dir, "analyst_estimates"))


def analyst_accuracy_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyst_accuracy_ranking(annual_eps(read_source(spark, base_dir, "eps_surprises")),
                                    read_source(spark, base_dir, "analyst_estimates"))
