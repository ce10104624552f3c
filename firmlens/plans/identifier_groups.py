"""Identifiers of firms, securities, analysts and regulators that belong together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.operators.components import connected_components
from firmlens.plans.forecasts import best_links
from firmlens.plans.fundamentals import primary_links
from firmlens.sources.catalog import report, stage_table
from firmlens.sources.tables import read_source

KINDS = ["firm", "regulator", "security", "ticker"]  # alphabetical, as groups are named after their first member


def _node(kind: str, column: str) -> Column:
    """An identifier as kind and text, which order first by kind."""
    return F.struct(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("id"))


def identifier_ties(links: DataFrame, names: DataFrame, ids: DataFrame, scores: DataFrame, firm_annual: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of identifiers that any source names together,
    whatever the dates."""
    coded = ids.select("ticker", "cusip").distinct().join(names.select(F.col("ncusip").alias("cusip"), "permno").distinct(), "cusip")
    sources = [(primary_links(links), "firm", "gvkey", "security", "permno"), (coded, "ticker", "ticker", "security", "permno"),
               (best_links(scores), "ticker", "ticker", "security", "permno"), (firm_annual, "firm", "gvkey", "regulator", "cik")]
    ties = [df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(_node(a, x).alias("a"), _node(b, y).alias("b")) for df, a, x, b, y in sources]
    return reduce(DataFrame.union, ties).distinct()


def identifier_groups(ties: DataFrame) -> DataFrame:
    """Every tied identifier with its group, named after the group's first
    member, and how many identifiers of each kind the group has.

    Groups with several firms, which linking by any one identifier would mix
    up, are reported by number and by the firms in the largest.
    """
    ties = stage_table(ties, "identifier-ties")
    members = ties.select("a").union(ties.select("b")).distinct().withColumnRenamed("a", "node")
    grouped = members.join(connected_components(ties), "node", "left").select("node", F.coalesce("component", "node").alias("group"))
    grouped = stage_table(grouped, "identifier-groups")
    counts = grouped.groupBy("group").agg(*[F.count_if(F.col("node.kind") == k).alias(f"n_{k}") for k in KINDS])
    several = counts.where("n_firm > 1").agg(F.count("*").alias("groups"), F.max("n_firm").alias("largest")).first()
    report("identifier groups with several firms", groups=several["groups"], most_firms=several["largest"])
    return grouped.join(counts, "group").select(
        "node.kind", "node.id", F.concat_ws(":", "group.kind", "group.id").alias("group_id"),
        F.col("n_firm").alias("n_firms"), F.col("n_security").alias("n_securities"), F.col("n_ticker").alias("n_tickers"), F.col("n_regulator").alias("n_regulators"))


def identifier_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ["permno_links", "security_names", "analyst_ids", "ticker_scores", "firm_annual"]
    return identifier_groups(identifier_ties(*[read_source(spark, base_dir, n) for n in names]))
