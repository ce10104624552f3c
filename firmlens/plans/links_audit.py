"""How completely the identifiers of stored tables find each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.keys import zero_pad
from firmlens.sources.catalog import stage_table
from firmlens.sources.tables import SourceFolder, open_library

# Identifier columns that later joins rely on, each with the column that
# should hold its values.
LINKS = [
    ("firm_annual_raw.gvkey", "firm_annual.gvkey"),
    ("firm_annual_raw.gvkey", "permno_links.gvkey"),
    ("permno_links.lpermno", "security_names.permno"),
    ("ticker_scores.permno", "security_names.permno"),
    ("daily_returns.permno", "security_names.permno"),
    ("analyst_ids.cusip", "security_names.ncusip"),
    ("eps_surprises.ticker", "analyst_ids.ticker"),
    ("share_counts.ticker", "analyst_ids.ticker"),
    ("analyst_estimates.ticker", "analyst_ids.ticker"),
    ("ticker_scores.ticker", "analyst_ids.ticker"),
    ("enforcement_releases.cik", "firm_annual.cik"),
    ("restatement_events.company_fkey", "firm_annual.cik"),
]


def _as_text(name: str, column: str) -> Column:
    """An identifier as it is compared: without trailing blanks, and regulator
    numbers padded to ten digits (longer ones stay apart from any id)."""
    text = F.rtrim(F.col(column).cast("string"))
    if name == "enforcement_releases.cik":
        return F.coalesce(zero_pad(column, 10), F.concat(F.lit("number "), text))
    return text


def source_link_audit(library: SourceFolder, links: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per link, the source's rows, those without an id or whose id the target
    lacks, and the same for its distinct ids.

    Every column is read once and reduced to its distinct values with their
    counts; one join then answers all links.
    """
    links = links or LINKS

    def values(name: str) -> DataFrame:
        table, column = name.split(".")
        return library[table].groupBy(_as_text(name, column).alias("id")).agg(F.count("*").alias("n")).select(F.lit(name).alias("name"), "id", "n")

    names = sorted({name for link in links for name in link})
    found = stage_table(reduce(DataFrame.union, map(values, names)), "identifier-values")
    wanted = library.spark.createDataFrame(links, "source string, target string")
    asked = found.join(F.broadcast(wanted), F.col("name") == F.col("source")).drop("name")
    held = found.where("id IS NOT NULL").select(F.col("name").alias("target"), "id", F.lit(True).alias("held"))
    missing, unmatched = F.col("id").isNull(), F.col("id").isNotNull() & F.col("held").isNull()
    count = lambda what, name: F.coalesce(F.sum(what), F.lit(0)).cast("bigint").alias(name)
    figures = asked.join(held, ["target", "id"], "left").groupBy("source", "target").agg(
        count(F.col("n"), "n_rows"), count(F.when(missing, F.col("n")), "n_missing"), count(F.when(unmatched, F.col("n")), "n_unmatched"),
        F.count("id").alias("n_ids"), F.count_if(unmatched).alias("n_ids_unmatched"))
    return wanted.join(figures, ["source", "target"], "left").fillna(0)


def source_link_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_link_audit(open_library(spark, base_dir))
