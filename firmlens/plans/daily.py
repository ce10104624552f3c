"""Daily security file: lookups, per-security moments, clustered copies.

The daily file is the largest input (one row per security and trading day,
with one heavily traded security holding a large share of the rows).  Every
per-security figure here is an aggregation with partial combining, so the
heavy security is reduced inside each task before any shuffle; lookups are
filters that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.dates import date_literal, stat_day_number
from firmlens.functions.util import null_if_nan
from firmlens.operators.columns import select_matching
from firmlens.operators.joins import broadcast_if_small
from firmlens.operators.stats import approx_quantiles, grouped_exact_quantiles, summary_moments
from firmlens.sources.catalog import describe_table, save_clustered, save_table, write_clustered_files
from firmlens.sources.tables import read_source

DAILY_COLUMNS = ["cusip", "permno", "permco", "issuno", "hexcd", "hsiccd", "date", "bidlo", "askhi", "prc",
                 "vol", "ret", "bid", "ask", "shrout", "cfacpr", "cfacshr", "openprc", "numtrd", "retx"]

# The lookup a table's layout is judged by: one security over three days.
DEFAULT_PERMNO = 77
DEFAULT_FIRST = "03jan2018"
DEFAULT_LAST = "05jan2018"


def _day(value: dt.date | str) -> Column:
    """A day given as a date, or as text like 2018-01-03 or 03jan2018."""
    if isinstance(value, str) and not value[:4].isdigit():
        return date_literal(value)
    return F.lit(value).cast("date")


def security_date_slice(daily: DataFrame, permno: int = DEFAULT_PERMNO, first=DEFAULT_FIRST,
                        last=DEFAULT_LAST) -> DataFrame:
    """Rows of one security over a closed date range: permno, date, ret.

    Both predicates are plain comparisons on stored columns, so they are
    pushed to the Parquet reader and skip row groups of a sorted copy.
    """
    rows = daily.where((F.col("permno") == F.lit(permno)) & (F.col("date") >= _day(first))
                       & (F.col("date") <= _day(last)))
    return rows.select("permno", "date", null_if_nan("ret").alias("ret"))


def security_date_summary(daily: DataFrame, permno: int = DEFAULT_PERMNO, first=DEFAULT_FIRST,
                          last=DEFAULT_LAST) -> DataFrame:
    """n, mean, sd, min and max of permno, date (as day number since
    1960-01-01) and ret over the slice."""
    sl = security_date_slice(daily, permno, first, last).withColumn("date", stat_day_number("date"))
    return summary_moments(sl, ["permno", "date", "ret"])


def security_return_moments(daily: DataFrame) -> DataFrame:
    """Per security: rows, non-null returns, mean, sd, min, max, first and
    last date."""
    ret = null_if_nan("ret")
    return daily.groupBy("permno").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(ret).alias("n"), F.avg(ret).alias("mean_ret"),
        F.stddev_samp(ret).alias("sd_ret"), F.min(ret).alias("min_ret"), F.max(ret).alias("max_ret"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def distinct_securities(daily: DataFrame) -> DataFrame:
    """Rows, distinct non-null securities and distinct dates."""
    return daily.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("permno").alias("n_permno"),
                     F.count_distinct("date").alias("n_dates"))


def daily_return_quartiles_approx(daily: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate return quartiles per security (rank error at most
    ``n / accuracy``), from a mergeable sketch."""
    return approx_quantiles(daily, "permno", "ret", [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy)


def recompute_returns(daily: DataFrame) -> DataFrame:
    """The daily file with the return recomputed (``ret * 1``)."""
    return daily.withColumn("ret", F.col("ret") * F.lit(1.0)).select(*DAILY_COLUMNS)


def clustered_daily_copy(spark: SparkSession, daily: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write a plain copy and a copy clustered by (permno, date); return both
    read back.

    The clustered copy is range-partitioned and sorted on (permno, date), so
    a heavy security spreads over several files by date and a lookup of one
    security and a few days reads only the row groups whose statistics
    overlap.
    """
    copy = recompute_returns(daily)
    plain_path = f"{out_dir}/plain"
    clustered_path = f"{out_dir}/clustered"
    copy.write.mode("overwrite").parquet(plain_path)
    write_clustered_files(copy, clustered_path, ["permno", "date"])
    return spark.read.parquet(plain_path), spark.read.parquet(clustered_path)


# Most firm-year window keys broadcast to every task of the daily scan.
WINDOW_KEYS_BROADCAST_ROWS = 2_000_000


def fiscal_window_moments(panel: DataFrame, daily: DataFrame,
                          broadcast_rows: int = WINDOW_KEYS_BROADCAST_ROWS) -> DataFrame:
    """Per distinct (permno, period end) of the panel: count, mean and sd of
    the security's daily returns in the twelve months ending at the period
    end; keys without returns are absent.

    Each firm-year window spans at most two calendar years, so daily rows
    meet window keys by an equi-join on (permno, year) followed by the exact
    window test, and moments are merged per firm-year.  When the key table is
    proven small (one row per firm-year and year, a firm-level size), it is
    broadcast: the daily file is then never shuffled, only per-task partial
    moments are.  Otherwise both sides are shuffled by security and year.
    """
    ret = null_if_nan("ret")
    keys = (panel.where(F.col("permno").isNotNull()).select("permno", "datadate").distinct()
            .withColumn("year", F.explode(F.array(F.year("datadate") - 1, F.year("datadate")))))
    in_window = (F.col("date") > F.add_months("datadate", -12)) & (F.col("date") <= F.col("datadate"))
    rows = daily.where(ret.isNotNull()).select("permno", "date", ret.alias("r"), F.year("date").alias("year"))
    joined = rows.join(broadcast_if_small(keys, broadcast_rows), ["permno", "year"], "inner").where(in_window)
    return joined.groupBy("permno", "datadate").agg(
        F.count("r").alias("n"), F.avg("r").alias("mean_ret"), F.stddev_samp("r").alias("sd_ret"))


def with_fiscal_window_moments(panel: DataFrame, daily: DataFrame, columns: list[str],
                               broadcast_rows: int = WINDOW_KEYS_BROADCAST_ROWS) -> DataFrame:
    """Panel rows with a security (``columns`` of them, repeats kept) plus
    n, mean_ret and sd_ret of their fiscal window; n = 0 without returns."""
    rows = panel.where(F.col("permno").isNotNull()).select(*columns)
    out = rows.join(fiscal_window_moments(panel, daily, broadcast_rows), ["permno", "datadate"], "left")
    return out.select(*columns, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      "mean_ret", "sd_ret")


def firm_year_return_moments(panel: DataFrame, daily: DataFrame) -> DataFrame:
    """Per panel firm-year with a security: count, mean and sd of its daily
    returns in the twelve months ending at the period end."""
    return with_fiscal_window_moments(panel, daily, ["gvkey", "permno", "datadate", "fyear"])


def firm_year_panel_with_returns(panel: DataFrame, daily: DataFrame) -> DataFrame:
    """The panel rows with a security, every panel column (fundamentals,
    link dates, industry) plus the fiscal-year return moments: the input a
    study relating accounting figures to return behaviour reads."""
    return with_fiscal_window_moments(panel, daily, panel.columns)


def security_return_quartiles_exact(daily: DataFrame) -> DataFrame:
    """Exact return quartiles per security (linear interpolation between
    order statistics at ``p * (n - 1)``), without gathering any security's
    returns in one task; the exact counterpart of the approximate quartiles."""
    return grouped_exact_quantiles(daily, "permno", "ret", [0.25, 0.5, 0.75], ["q1", "median", "q3"])


PROFILE_PATTERN, PROFILE_EXTRA = "^(bid|ask|ret)", ("ret", "prc", "vol")


def column_profile(df: DataFrame, pattern: str = PROFILE_PATTERN, extra: tuple[str, ...] = PROFILE_EXTRA) -> DataFrame:
    """Missing and distinct values, mean and range of the numeric columns in
    whose name ``pattern`` is found (case ignored), then of ``extra`` ones.

    NaN counts as missing.  Values are counted once for all columns, so the
    table is read and shuffled once.
    """
    names = list(dict.fromkeys([*select_matching(df, pattern).columns, *extra]))
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), null_if_nan(F.col(c).cast("double")).alias("v")) for i, c in enumerate(names, 1)])
    values = df.select(F.explode(pairs).alias("p")).groupBy("p.position", "p.v").agg(F.count("*").alias("k"))
    figures = values.groupBy("position").agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("k"))).alias("n"), F.sum(F.when(F.col("v").isNull(), F.col("k"))).alias("n_missing"),
        F.count("v").alias("n_distinct"), F.sum(F.col("v") * F.col("k")).alias("total"), F.min("v").alias("min"), F.max("v").alias("max"))
    chosen = df.sparkSession.createDataFrame(list(enumerate(names, 1)), "position int, column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n", "n_missing", "n_distinct")]
    return chosen.join(figures, "position", "left").select(
        "position", "column_name", *counts, (F.col("total") / F.col("n")).alias("mean"), "min", "max")


# -- jobs over a source folder ------------------------------------------------------

def security_date_slice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return security_date_slice(read_source(spark, base_dir, "daily_returns"))


def security_date_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return security_date_summary(read_source(spark, base_dir, "daily_returns"))


def security_return_moments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return security_return_moments(read_source(spark, base_dir, "daily_returns"))


def distinct_securities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_securities(read_source(spark, base_dir, "daily_returns"))


def daily_return_quartiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_return_quartiles_approx(read_source(spark, base_dir, "daily_returns"))


PLAIN_COPY_TABLE = "daily_returns_copy"
CLUSTERED_COPY_TABLE = "daily_returns_clustered"


def clustered_daily_copy_job(spark: SparkSession, base_dir: str, plain_table: str = PLAIN_COPY_TABLE,
                             clustered_table: str = CLUSTERED_COPY_TABLE) -> DataFrame:
    """Save the daily file with the return recomputed twice as catalog
    tables, as read and clustered for lookups by security, by date or by
    both, run the standard lookup on each, and return the clustered table."""
    copy = recompute_returns(read_source(spark, base_dir, "daily_returns"))
    plain = save_table(copy, plain_table)
    clustered = save_clustered(copy, clustered_table, ["permno", "date"], interleaved=True)
    for table in (plain, clustered):
        security_date_slice(table).write.format("noop").mode("overwrite").save()
    return clustered.select(*DAILY_COLUMNS)


def table_contents_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_table(read_source(spark, base_dir, "daily_returns"))


def firm_year_return_moments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    return firm_year_return_moments(fundamentals_panel_frame(spark, base_dir, staged=True),
                                    read_source(spark, base_dir, "daily_returns"))


def firm_year_panel_with_returns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    return firm_year_panel_with_returns(fundamentals_panel_frame(spark, base_dir, staged=True),
                                        read_source(spark, base_dir, "daily_returns"))


def security_return_quartiles_exact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return security_return_quartiles_exact(read_source(spark, base_dir, "daily_returns"))


def daily_column_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the daily file's bid, ask, return, price and volume columns."""
    return column_profile(read_source(spark, base_dir, "daily_returns"))
