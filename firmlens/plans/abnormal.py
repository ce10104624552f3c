"""Accruals that a firm's industry, size and growth don't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.operators.joins import broadcast_if_small
from firmlens.operators.regression import grouped_ols
from firmlens.plans.events import enforcement_firm_years, restatement_classes, restatement_firm_years
from firmlens.plans.fundamentals import fundamentals_panel_frame
from firmlens.sources.catalog import report, stage_table
from firmlens.sources.tables import read_source

LEAST_PAIRS = 10
FIRM_YEAR = ["gvkey", "datadate", "fyear", "at", "sale", "ib", "oancf", "ffic12"]


def abnormal_accruals(panel: DataFrame, misstated: DataFrame) -> DataFrame:
    """Accruals of each firm-year less what a regression on size and growth
    within its industry and year expects, and whether it was misstated.

    A firm-year is paired with each of the firm's in the year before, and
    drops out without one.  Industry-years with fewer than ``LEAST_PAIRS``
    pairs have no expected accruals.  The mean size of abnormal accruals of
    misstated and of other firm-years is reported.
    """
    rows = panel.select(*FIRM_YEAR).distinct()
    earlier = rows.select("gvkey", (F.col("fyear") + 1).alias("fyear"), F.col("sale").alias("sale_m1"))
    pairs = rows.where("oancf IS NOT NULL").join(earlier, ["gvkey", "fyear"]).select(
        "gvkey", "datadate", "fyear", "ffic12", ((F.col("ib") - F.col("oancf")) / F.col("at")).alias("accruals"),
        (1 / F.col("at")).alias("size"), ((F.col("sale") - F.col("sale_m1")) / F.col("at")).alias("growth"))
    pairs = stage_table(pairs, "accrual-pairs")
    terms = grouped_ols(pairs, ["fyear", "ffic12"], "accruals", ["size", "growth"])
    weight = lambda term: F.coalesce(F.max(F.when(F.col("term") == term, F.col("estimate"))), F.lit(0.0)).alias(f"of_{term}")
    usual = terms.groupBy("fyear", "ffic12", "n").agg(*[weight(t) for t in ("intercept", "size", "growth")])
    expected = F.col("of_intercept") + F.col("of_size") * F.col("size") + F.col("of_growth") * F.col("growth")
    flagged = misstated.select("gvkey", "datadate", F.lit(1).alias("misstated")).distinct()
    found = pairs.join(broadcast_if_small(usual), ["fyear", "ffic12"]).join(flagged, ["gvkey", "datadate"], "left")
    found = stage_table(found.select(
        "gvkey", "datadate", "fyear", "ffic12", "n", "accruals",
        F.when(F.col("n") >= LEAST_PAIRS, F.col("accruals") - expected).alias("abnormal"),
        F.coalesce("misstated", F.lit(0)).alias("misstated")), "abnormal-accruals")
    sizes = {r["misstated"]: r["size"] for r in found.groupBy("misstated").agg(F.avg(F.abs("abnormal")).alias("size")).collect()}
    report("mean absolute abnormal accruals", misstated=sizes.get(1), others=sizes.get(0))
    return found


def abnormal_accruals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    firm_annual = read_source(spark, base_dir, "firm_annual")
    enforced = enforcement_firm_years(read_source(spark, base_dir, "enforcement_releases"), firm_annual)
    restated = restatement_firm_years(firm_annual, restatement_classes(read_source(spark, base_dir, "restatement_events")))
    misstated = enforced.select("gvkey", "datadate").union(restated.select("gvkey", "datadate"))
    return abnormal_accruals(fundamentals_panel_frame(spark, base_dir), misstated)
