"""Number of securities traded in any span of years, from stored summaries.

A summary holds the number of rows of one calendar year and a sketch of its
security ids.  Sketches of several years merge into that of the span, counting
a security once, so the daily file is read once and a question about any span
touches a few small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.sources.catalog import save_table
from firmlens.sources.tables import read_source

SUMMARY_TABLE = "securities_by_year"
SKETCH_BITS = 14  # 2**14 registers: counts are off by about 0.8 %


def _summary() -> list[Column]:
    return [F.count("*").alias("n_rows"), F.hll_sketch_agg("permno", F.lit(SKETCH_BITS)).alias("securities"),
            F.current_timestamp().alias("written")]


def save_year_summaries(daily: DataFrame, table: str = SUMMARY_TABLE) -> DataFrame:
    """Save one row per calendar year: rows, and a mergeable sketch of their
    security ids.  Returns the summaries in force."""
    years = daily.where("date IS NOT NULL").groupBy(F.year("date").alias("year")).agg(*_summary())
    save_table(years, table)
    return year_summaries(daily.sparkSession, table)


def replace_year_summary(daily: DataFrame, year: int, table: str = SUMMARY_TABLE) -> DataFrame:
    """Replace one year's summary after its rows have changed, reading only
    these; the new one is added and counts from then on."""
    own = daily.where(F.col("date").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    save_table(own.agg(*_summary()).select(F.lit(year).alias("year"), "n_rows", "securities", "written"), table, mode="append")
    return year_summaries(daily.sparkSession, table)


def year_summaries(spark: SparkSession, table: str = SUMMARY_TABLE) -> DataFrame:
    """The latest summary of each year that has rows."""
    latest = spark.table(table).groupBy("year").agg(F.max_by(F.struct("n_rows", "securities"), "written").alias("s"))
    return latest.select("year", "s.*").where("n_rows > 0")


def securities_by_year_span(summaries: DataFrame) -> DataFrame:
    """Rows and distinct securities of every span of years, both ends included."""
    first, last = (summaries.select(F.col("year").alias(c)) for c in ("first_year", "last_year"))
    spans = first.join(F.broadcast(last), F.col("first_year") <= F.col("last_year"))  # one row per pair of years
    inside = F.col("year").between(F.col("first_year"), F.col("last_year"))
    return spans.join(F.broadcast(summaries), inside).groupBy("first_year", "last_year").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("securities")).alias("n_securities"))


def securities_by_year_span_job(spark: SparkSession, base_dir: str, table: str = SUMMARY_TABLE) -> DataFrame:
    return securities_by_year_span(save_year_summaries(read_source(spark, base_dir, "daily_returns"), table))
