"""Exports for statistics packages, re-ingest, and labelled tables.

Panels leave Spark as sharded Stata files written by the executors, with a
manifest of shard paths and row counts.  Output goes under a folder given by
the caller, by default the shared scratch folder named in the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.session import scratch_path
from firmlens.sources.catalog import label_columns, save_table
from firmlens.sources.statfiles import export_stat_shards

# Labels and display formats of the enforcement firm-year table.
ENFORCEMENT_LABELS = {
    "gvkey": "Firm identifier",
    "datadate": "Fiscal period end",
    "coname": "Company name in the release",
    "fyear": "Fiscal year",
    "p_aaer": "Enforcement release number",
    "understatement": "Release concerns an understatement (1 = yes)",
}
ENFORCEMENT_FORMATS = {"datadate": "yymmdd10.", "fyear": "4.", "p_aaer": "8."}

PANEL_EXPORT_SCHEMA = (
    "gvkey string, datadate date, fyear int, at double, sale double, ib double, oancf double, "
    "xrd double, csho double, permno bigint, linkdt date, linkenddt date, ffic12 string")
FORECAST_EXPORT_COLUMNS = ["permno", "datadate", "anndats", "actual", "consensus", "ibesshrout",
                           "fe", "datadate_p1", "fe_p1", "check_p1"]


def _run_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    base = out_dir or scratch_path(spark, name)
    return os.path.join(base, f"run-{uuid.uuid4().hex[:12]}")


def panel_stat_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the fundamentals panel as Stata shards; return the manifest."""
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    return export_stat_shards(fundamentals_panel_frame(spark, base_dir), _run_dir(spark, "panel_export", out_dir),
                              "fundamentals_panel")


def forecast_errors_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyst panel rows with dollar forecast errors."""
    from firmlens.plans.forecasts import forecast_panel_frame
    from firmlens.operators.panel import guarded_lead

    panel = forecast_panel_frame(spark, base_dir)
    fe = panel.withColumn("fe", (F.col("actual") - F.col("consensus")) * F.col("ibesshrout"))
    out = guarded_lead(fe, "permno", "datadate", ["fe"], tiebreak=[F.col("anndats")])
    return out.select(*FORECAST_EXPORT_COLUMNS)


def forecast_panel_export_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the analyst panel with forecast errors as Stata shards."""
    return export_stat_shards(forecast_errors_frame(spark, base_dir),
                              _run_dir(spark, "forecast_export", out_dir), "forecast_panel")


def label_columns_job(spark: SparkSession, base_dir: str, table: str = "enforcement_firm_years_labelled") -> DataFrame:
    """Save the enforcement firm-years with column labels and formats and
    return the saved table, whose schema carries them."""
    from firmlens.plans.events import enforcement_firm_years
    from firmlens.sources.tables import read_source

    df = enforcement_firm_years(read_source(spark, base_dir, "enforcement_releases"),
                                read_source(spark, base_dir, "firm_annual"))
    return save_table(label_columns(df, ENFORCEMENT_LABELS, ENFORCEMENT_FORMATS), table)
