"""Figures as first reported against the current file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.util import null_if_nan
from firmlens.plans.events import restatement_classes, restatement_firm_years
from firmlens.plans.fundamentals import screen_fundamentals, standard_records
from firmlens.sources.catalog import report, stage_table
from firmlens.sources.tables import read_source

FIGURES = ["at", "sale", "ib"]
FIRST_NOTICE_YEAR, LAST_NOTICE_YEAR = 1999, 2012


def reported_figure_revisions(screened: DataFrame, firm_annual: DataFrame, restated: DataFrame) -> DataFrame:
    """Each firm-year's first figures beside the current ones, and whether a
    restatement notice touches it (null in years without notices).

    ``status`` is missing where the current file has no such firm-year, same
    where all figures agree, else revised.  How many are revised with and
    without a notice is reported.
    """
    first = screened.select("gvkey", "datadate", "fyear", *[F.col(c).alias(f"{c}_first") for c in FIGURES]).distinct()
    now = standard_records(firm_annual).select(
        "gvkey", "datadate", F.lit(True).alias("found"), *[null_if_nan(c).alias(f"{c}_now") for c in FIGURES])
    noticed = restated.select("gvkey", "datadate", F.lit(1).alias("noticed")).distinct()
    rows = first.join(now, ["gvkey", "datadate"], "left").join(noticed, ["gvkey", "datadate"], "left")
    same = F.lit(True)
    for c in FIGURES:
        same = same & F.col(f"{c}_first").eqNullSafe(F.col(f"{c}_now"))
    rows = stage_table(rows.select(
        "gvkey", "datadate", "fyear", *[f"{c}_{at}" for c in FIGURES for at in ("first", "now")],
        F.when(F.col("found").isNull(), "missing").when(same, "same").otherwise("revised").alias("status"),
        ((F.col("ib_now") - F.col("ib_first")) / F.col("at_first")).alias("income_change"),
        F.coalesce("noticed", F.when(F.col("fyear").between(FIRST_NOTICE_YEAR, LAST_NOTICE_YEAR), 0)).alias("restated")), "revisions")
    counts = rows.where("restated IS NOT NULL AND status <> 'missing'").groupBy("status", "restated").count().collect()
    report("revised figures and restatement notices", **{f"{r['status']}_{'with' if r['restated'] else 'without'}_notice": r["count"] for r in counts})
    return rows


def reported_figure_revisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    firm_annual = read_source(spark, base_dir, "firm_annual")
    restated = restatement_firm_years(firm_annual, restatement_classes(read_source(spark, base_dir, "restatement_events")))
    return reported_figure_revisions(screen_fundamentals(read_source(spark, base_dir, "firm_annual_raw")), firm_annual, restated)
