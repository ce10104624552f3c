"""Reading the source tables.

A source folder holds one Parquet dataset per table (``<name>.parquet``), the
layout a library of research datasets is exported to.  Readers return lazy
DataFrames: projections and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from firmlens.session import entry_names

# Tables the jobs read, by the name of their dataset in a source folder.
SOURCE_TABLES = (
    "firm_annual_raw",
    "firm_annual",
    "permno_links",
    "security_names",
    "analyst_ids",
    "ticker_scores",
    "eps_surprises",
    "share_counts",
    "analyst_estimates",
    "enforcement_releases",
    "restatement_events",
    "daily_returns",
    "industry_ranges",
)


# Declared schemas of the source tables (Spark DDL), so scans never infer or
# merge schemas across files.
SCHEMAS = {
    "firm_annual_raw": (
        "gvkey string, datadate date, fyear int, indfmt string, datafmt string, popsrc string, "
        "consol string, curcd string, at double, sale double, ib double, oancf double, xrd double, "
        "csho double, pdate date, fdate date, upd int, src int, cyear int, rd double, coafnd_id int"),
    "firm_annual": (
        "gvkey string, datadate date, fyear int, indfmt string, datafmt string, popsrc string, "
        "consol string, curcd string, at double, sale double, ib double, cik string, conm string, "
        "sich int, prcc_f double, adjex_f double, csho double"),
    "permno_links": (
        "gvkey string, lpermno bigint, lpermco bigint, linktype string, linkprim string, "
        "usedflag int, linkdt date, linkenddt date, linkenddt_tag string"),
    "security_names": (
        "permno bigint, namedt date, nameenddt date, ncusip string, ticker string, comnam string, "
        "shrcd int, exchcd int, permco bigint"),
    "analyst_ids": "ticker string, cusip string, cname string, sdates date",
    "ticker_scores": "ticker string, permno bigint, comnam string, score int",
    "eps_surprises": (
        "ticker string, measure string, fiscalp string, pyear int, pmon int, usfirm int, "
        "anndats date, actual double, surpmean double, surpstdev double, suescore double"),
    "share_counts": "ticker string, prdays date, shout double, statpers date",
    "analyst_estimates": (
        "ticker string, analyst_id bigint, measure string, fiscalp string, fpedats date, estdats date, value double"),
    "enforcement_releases": "p_aaer bigint, cik bigint, yeara int, coname string, understatement int",
    "restatement_events": (
        "res_notif_key bigint, company_fkey string, res_begin_date date, res_end_date date, "
        "res_fraud int, res_sec_invest int, res_cler_err int, res_accounting int, res_other int, "
        "res_acc_res_fkey_list string"),
    "daily_returns": (
        "cusip string, permno bigint, permco bigint, issuno bigint, hexcd int, hsiccd int, date date, "
        "bidlo double, askhi double, prc double, vol double, ret double, bid double, ask double, "
        "shrout double, cfacpr double, cfacshr double, openprc double, numtrd double, retx double"),
    "industry_ranges": "sic_min int, sic_max int, ff_ind_short_desc string",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a named dataset in a source folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one source table, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class SourceFolder:
    """A folder of source tables addressed by name (``lib.member`` style).

    ``folder["firm_annual"]`` scans a table; ``register_views()`` exposes
    every table as a temporary view for SQL.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base_dir, name)

    def names(self) -> list[str]:
        """Tables of the folder, wherever Spark can read it."""
        return [n.removesuffix(".parquet") for n in entry_names(self.spark, self.base_dir) if n.endswith(".parquet")]

    def register_views(self, names=None, prefix: str = "") -> list[str]:
        names = list(names or self.names())
        for n in names:
            self[n].createOrReplaceTempView(f"{prefix}{n}")
        return names


def open_library(spark: SparkSession, base_dir: str) -> SourceFolder:
    """Address a folder of datasets by member name."""
    return SourceFolder(spark, base_dir)


def read_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Lazy scan of a catalog table, optionally in a given database."""
    return spark.table(f"{namespace}.{name}" if namespace else name)
