"""Analyst forecast panel: identifier links, as-of share counts, the panel.

Announced annual EPS results and consensus are joined to the share count in
force just before each announcement (an as-of join with a tolerance), and the
analyst ticker is swapped for the security id valid on the announcement day,
either through a dated bridge over security codes or through undated
one-to-one links settled from scored candidates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.dates import age_within_months, period_end_from_parts, within_calendar_months
from firmlens.functions.util import null_if_nan
from firmlens.operators.groups import (
    duplicate_keys,
    first_per_key,
    keep_group_min,
    keep_singletons,
    shared_keys,
    unique_at_min,
)
from firmlens.operators.joins import latest_before, validity_join
from firmlens.operators.panel import guarded_lead
from firmlens.operators.stats import attrition_report
from firmlens.sources.catalog import report, save_clustered, save_table, stage_table
from firmlens.sources.tables import read_source

FORECAST_TABLE = "forecast_panel"
SCORED_TABLE = "forecast_panel_scored"
LINK_TABLE = "one_to_one_links"
PANEL_COLUMNS = ["permno", "datadate", "anndats", "actual", "consensus", "ibesshrout"]


# -- identifier links ---------------------------------------------------------------

def shared_cusips(ids: DataFrame) -> DataFrame:
    """Distinct (ticker, cusip) pairs whose cusip two or more tickers claim."""
    return shared_keys(ids, key="cusip", other="ticker").select("ticker", "cusip")


def identifier_bridge(ids: DataFrame, names: DataFrame) -> DataFrame:
    """Dated ticker-to-security map through unshared security codes."""
    pairs = ids.select("ticker", "cusip").distinct()
    shared = shared_cusips(ids).select("cusip").distinct()
    unshared = pairs.join(shared, pairs["cusip"].eqNullSafe(shared["cusip"]), "left_anti")
    nm = names.where(F.col("ncusip").isNotNull()).select(
        F.col("ncusip").alias("cusip"), "permno", "namedt", "nameenddt")
    return unshared.join(nm, "cusip", "inner").select("ticker", "permno", "namedt", "nameenddt").distinct()


def best_links(scores: DataFrame, max_score: int = 1) -> DataFrame:
    """Distinct scored candidates at or below ``max_score``."""
    return scores.where(F.col("score") <= max_score).select("permno", "ticker", "score").distinct()


def one_to_one_links(scores: DataFrame, max_score: int = 1) -> DataFrame:
    """Unique ticker-security links: best score per security, ties dropped,
    then best per ticker among the survivors, ties dropped."""
    d = best_links(scores, max_score)
    per_permno = unique_at_min(d, "permno", "score")
    return unique_at_min(per_permno, "ticker", "score").select("permno", "ticker", "score")


def ticker_link_attrition(scores: DataFrame, max_score: int = 1) -> DataFrame:
    """Candidate links left after each pass of the one-to-one settlement."""
    best = ("distinct_best", stage_table(best_links(scores, max_score), "best-links"))
    return attrition_report(best, [
        ("min_per_permno", lambda d: keep_group_min(d, "permno", "score")),
        ("single_per_permno", lambda d: keep_singletons(d, "permno")),
        ("min_per_ticker", lambda d: keep_group_min(d, "ticker", "score")),
        ("single_per_ticker", lambda d: keep_singletons(d, "ticker"))], with_lost=False)


def ticker_link_attrition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    found = ticker_link_attrition(read_source(spark, base_dir, "ticker_scores"))
    return found.select(F.col("stage_no").alias("pass_no"), F.col("stage").alias("pass"), "rows")


def one_to_one_links_job(spark: SparkSession, base_dir: str, table: str = LINK_TABLE) -> DataFrame:
    """Save the one-to-one link table and return a scan of it."""
    return save_table(one_to_one_links(read_source(spark, base_dir, "ticker_scores")), table)


def shared_cusips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shared_cusips(read_source(spark, base_dir, "analyst_ids"))


def identifier_bridge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return identifier_bridge(read_source(spark, base_dir, "analyst_ids"),
                             read_source(spark, base_dir, "security_names"))


# -- announcements and share counts --------------------------------------------------

def annual_eps(surprises: DataFrame) -> DataFrame:
    """Annual US EPS announcements with consensus and the period-end date."""
    kept = surprises.where((F.col("measure") == "EPS") & (F.col("fiscalp") == "ANN") & (F.col("usfirm") == 1))
    return kept.select("ticker", "anndats", null_if_nan("actual").alias("actual"),
                       null_if_nan("surpmean").alias("consensus"),
                       period_end_from_parts("pyear", "pmon").alias("datadate"))


def annual_eps_consensus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return annual_eps(read_source(spark, base_dir, "eps_surprises"))


def _counts_in_force(announcements: DataFrame, shares: DataFrame) -> DataFrame:
    """(ticker, anndats, prdays, ibesshrout): the distinct share counts of the
    latest count date before each announcement day."""
    counts = shares.select("ticker", "prdays", null_if_nan("shout").alias("ibesshrout"))
    return latest_before(announcements, counts, "ticker", "anndats", "prdays", ["ibesshrout"])


def asof_share_counts(announcements: DataFrame, shares: DataFrame, months: int = 2) -> DataFrame:
    """Each announcement with every distinct share count on the latest count
    date strictly before it and less than ``months`` months old."""
    found = _counts_in_force(announcements, shares).where(age_within_months("anndats", "prdays", months))
    return announcements.join(found, ["ticker", "anndats"], "inner").select(
        "ticker", "anndats", "ibesshrout", "actual", "consensus", "datadate")


def asof_share_counts_calendar(announcements: DataFrame, shares: DataFrame) -> DataFrame:
    """Announcement matched to counts on the latest count date strictly
    earlier in the same or previous calendar month; distinct output rows."""
    found = _counts_in_force(announcements, shares).where(within_calendar_months("anndats", "prdays", 1))
    return announcements.join(found, ["ticker", "anndats"], "inner").select(
        "ticker", "anndats", "ibesshrout", "actual", "consensus", "datadate").distinct()


def asof_share_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return asof_share_counts(annual_eps(read_source(spark, base_dir, "eps_surprises")),
                             read_source(spark, base_dir, "share_counts"))


def asof_share_counts_calendar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return asof_share_counts_calendar(annual_eps(read_source(spark, base_dir, "eps_surprises")),
                                      read_source(spark, base_dir, "share_counts"))


# -- the panels ------------------------------------------------------------------------

def in_years(df: DataFrame, first_year: int = 1993, last_year: int = 2018) -> DataFrame:
    return df.where(F.year("anndats").between(first_year, last_year))


def forecast_panel(with_shares: DataFrame, bridge: DataFrame,
                   first_year: int = 1993, last_year: int = 2018) -> DataFrame:
    """Announcements of ``first_year..last_year`` with the security valid on
    the announcement day (name period half-open, missing bounds fail)."""
    b = bridge.where(F.col("permno").isNotNull())
    joined = validity_join(in_years(with_shares, first_year, last_year), b, "ticker", at="anndats",
                           start="namedt", end="nameenddt", closed="left", open_when_null=False)
    return joined.select(*PANEL_COLUMNS, "namedt", "nameenddt")


def forecast_steps(spark: SparkSession, base_dir: str) -> list[tuple[str, Callable[[DataFrame], DataFrame]]]:
    """The steps from announced results to the analyst panel."""
    shares = read_source(spark, base_dir, "share_counts")
    bridge = identifier_bridge(read_source(spark, base_dir, "analyst_ids"),
                               read_source(spark, base_dir, "security_names"))
    return [("annual_eps", annual_eps), ("with_shares", lambda annual: asof_share_counts(annual, shares)),
            ("in_years", in_years), ("panel", lambda rows: forecast_panel(rows, bridge))]


def forecast_panel_frame(spark: SparkSession, base_dir: str, staged: bool = False) -> DataFrame:
    """The analyst panel; with ``staged`` written once to the shared scratch
    folder and read back."""
    panel = read_source(spark, base_dir, "eps_surprises")
    for _, step in forecast_steps(spark, base_dir):
        panel = step(panel)
    return stage_table(panel, "forecast_panel") if staged else panel


def build_forecast_panel(spark: SparkSession, base_dir: str, table: str = FORECAST_TABLE,
                         audit: bool = True) -> DataFrame:
    """Build the analyst panel, overwrite ``table`` clustered by (permno,
    datadate), log duplicate keys and the row count, return a scan."""
    saved = save_clustered(forecast_panel_frame(spark, base_dir), table, ["permno", "datadate"])
    if audit:
        per_key = saved.groupBy("permno", "datadate").agg(F.count(F.lit(1)).alias("__n"))
        fig = per_key.agg(F.sum("__n").alias("rows"), F.count_if(F.col("__n") > 1).alias("dups")).collect()[0]
        report("forecast panel duplicate (permno, datadate)", n=int(fig["dups"] or 0))
        report("forecast panel", rows=int(fig["rows"] or 0))
    return saved


def forecast_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_forecast_panel(spark, base_dir)


def forecast_panel_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_keys(forecast_panel_frame(spark, base_dir), ["permno", "datadate"]).select(
        "permno", "datadate", "n")


def forecast_panel_attrition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrition_report(("input", read_source(spark, base_dir, "eps_surprises")), forecast_steps(spark, base_dir), with_lost=False)


def forecast_panel_scored(annual: DataFrame, links: DataFrame, shares: DataFrame,
                          first_year: int = 1993, last_year: int = 2018) -> DataFrame:
    """Panel variant with one-to-one links and calendar-month tolerance: one
    row per (permno, datadate) at the latest qualifying count date."""
    ev = annual.join(links.select("ticker", "permno"), "ticker", "inner")
    found = _counts_in_force(annual, shares).where(within_calendar_months("anndats", "prdays", 1))
    rows = ev.join(found, ["ticker", "anndats"]).select("prdays", *PANEL_COLUMNS)
    one = first_per_key(rows, ["permno", "datadate"], order=[-F.unix_date("prdays")])
    return in_years(one, first_year, last_year).select(*PANEL_COLUMNS)


def forecast_panel_scored_frame(spark: SparkSession, base_dir: str, staged: bool = False) -> DataFrame:
    """The scored panel variant; with ``staged`` written once and read back."""
    panel = forecast_panel_scored(annual_eps(read_source(spark, base_dir, "eps_surprises")),
                                  one_to_one_links(read_source(spark, base_dir, "ticker_scores")),
                                  read_source(spark, base_dir, "share_counts"))
    return stage_table(panel, "forecast_panel_scored") if staged else panel


def forecast_panel_scored_job(spark: SparkSession, base_dir: str, table: str = SCORED_TABLE) -> DataFrame:
    """Save the scored panel variant and return a scan of it."""
    return save_table(forecast_panel_scored_frame(spark, base_dir), table)


# -- forecast errors ------------------------------------------------------------------------

def dollar_forecast_error(panel: DataFrame) -> DataFrame:
    """``fe = (actual - consensus) * shares`` and next period's ``fe`` when the
    next period falls in the next calendar year."""
    fe = panel.withColumn("fe", (F.col("actual") - F.col("consensus")) * F.col("ibesshrout"))
    out = guarded_lead(fe, "permno", "datadate", ["fe"], tiebreak=[F.col("anndats")])
    return out.select("permno", "datadate", "datadate_p1", "anndats", "fe", "fe_p1", "check_p1")


def dollar_forecast_error_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dollar forecast errors, computed once into the shared scratch folder,
    written as Stata shards with a manifest for a statistics package (under
    ``out_dir``, by default a fresh folder under the session's checkpoint
    folder), and returned as a scan of the computed table."""
    import os
    import uuid

    from firmlens.session import scratch_path
    from firmlens.sources.statfiles import export_stat_shards

    errors = stage_table(dollar_forecast_error(forecast_panel_frame(spark, base_dir, staged=True)),
                         "dollar_forecast_error")
    folder = os.path.join(out_dir or scratch_path(spark, "dollar_forecast_error_export"),
                          f"run-{uuid.uuid4().hex[:12]}")
    export_stat_shards(errors, folder, "dollar_forecast_error")
    return errors
