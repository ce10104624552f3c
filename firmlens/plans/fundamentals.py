"""Fundamentals panel: screen, resolve period ends, link to securities, label.

The job turns unrestated annual fundamentals into a firm-year panel keyed by
security: keep standard records, keep the latest fiscal period end of each
firm-year, attach the security valid at the period end, remove security-years
that the links make ambiguous, and label each firm's industry.

Each ``*_job(spark, base_dir)`` function reads the source tables from a
folder and returns the result DataFrame; the other functions take and return
DataFrames so they compose into larger plans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.functions.industry import industry12
from firmlens.functions.util import null_if_nan
from firmlens.operators.groups import (
    attach_group_stat,
    drop_ambiguous,
    duplicate_keys,
    first_per_key,
    keep_group_max,
    last_per_key,
)
from firmlens.operators.joins import range_lookup_join, validity_join
from firmlens.operators.panel import panel_neighbours
from firmlens.operators.stats import attrition_report
from firmlens.sources.catalog import report, save_table, stage_table
from firmlens.sources.tables import read_source

# Standard annual records: the format, population, consolidation, currency
# and industry-format codes of the primary US industrial file.
STANDARD_RECORD = {"datafmt": "STD", "popsrc": "D", "consol": "C", "curcd": "USD", "indfmt": "INDL"}
# Columns describing the record format, and bookkeeping columns, dropped
# after screening.
FORMAT_COLUMNS = ["indfmt", "datafmt", "popsrc", "consol", "curcd"]
HOUSEKEEPING_COLUMNS = ["pdate", "fdate", "upd", "src", "last_date", "cyear", "rd", "coafnd_id"]
# Link types accepted by the typed-link variant.
TYPED_LINK_TYPES = ["LU", "LC", "LD", "LN", "LS", "LX"]
PRIMARY_LINKS = ["P", "C"]

FUNDAMENTAL_COLUMNS = ["gvkey", "datadate", "fyear", "at", "sale", "ib", "oancf", "xrd", "csho"]
PANEL_TABLE = "fundamentals_panel"


def standard_records(df: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Rows whose format codes equal the standard ones (exact text)."""
    codes = STANDARD_RECORD if codes is None else codes
    cond = None
    for c, v in codes.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return df.where(cond)


def _positive(c: str):
    # ``c > 0`` is pushed to the Parquet scan; NaN (which Spark orders above
    # every number) is excluded separately.
    return (F.col(c) > 0) & ~F.isnan(F.col(c))


def screen_fundamentals(raw: DataFrame, first_year: int = 1980, last_year: int = 2017) -> DataFrame:
    """Standard records of ``first_year..last_year`` with positive assets and
    sales and known income; format and housekeeping columns dropped, NaN read
    as missing.  Repeated rows stay repeated."""
    kept = (standard_records(raw)
            .where(F.col("fyear").between(first_year, last_year)
                   & _positive("at") & _positive("sale")
                   & F.col("ib").isNotNull() & ~F.isnan(F.col("ib"))))
    kept = kept.drop(*[c for c in FORMAT_COLUMNS + HOUSEKEEPING_COLUMNS if c in kept.columns])
    doubles = {f.name: null_if_nan(F.col(f.name)) for f in kept.schema.fields
               if f.dataType.typeName() == "double"}
    return kept.withColumns(doubles)


def latest_period_end(screened: DataFrame) -> DataFrame:
    """Per (gvkey, fyear) the rows at the latest period end, ties kept."""
    return keep_group_max(screened, ["gvkey", "fyear"], "datadate")


def primary_links(links: DataFrame, link_types: list[str] | None = None) -> DataFrame:
    """Used primary links as ``(gvkey, permno, linkdt, linkenddt[, tag])``."""
    cond = (F.col("usedflag") == 1) & F.col("linkprim").isin(PRIMARY_LINKS)
    if link_types is not None:
        cond = cond & F.col("linktype").isin(link_types)
    return links.where(cond).select(
        "gvkey", F.col("lpermno").alias("permno"), "linkdt", "linkenddt", "linkenddt_tag")


def link_securities(fundamentals: DataFrame, links: DataFrame) -> DataFrame:
    """Attach each valid primary link's security: closed bounds, null bound
    open.  Overlapping links repeat a firm-year; unlinked firm-years vanish."""
    valid = primary_links(links).drop("linkenddt_tag")
    return validity_join(fundamentals, valid, "gvkey", at="datadate", start="linkdt", end="linkenddt")


def firm_industry_lookup(firm_annual: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each firm's highest standard-record industry code and its range label."""
    codes = (standard_records(firm_annual).where(F.col("sich").isNotNull())
             .groupBy("gvkey").agg(F.max("sich").alias("sic")))
    labelled = range_lookup_join(codes, ranges.select("sic_min", "sic_max", "ff_ind_short_desc"),
                                 "sic", "sic_min", "sic_max")
    return labelled.select("gvkey", "sic", "ff_ind_short_desc")


def add_firm_industry(panel: DataFrame, lookup: DataFrame, default: str = "Other") -> DataFrame:
    """Left-join a firm's industry label as ``ffic12``; ``default`` if none."""
    lab = lookup.select("gvkey", F.col("ff_ind_short_desc").alias("__label"))
    return (panel.join(lab, "gvkey", "left")
            .withColumn("ffic12", F.coalesce(F.col("__label"), F.lit(default))).drop("__label"))


@dataclass
class PanelBuild:
    """Stages of a fundamentals panel build."""

    screened: DataFrame | None
    latest: DataFrame
    linked: DataFrame
    panel: DataFrame


def fundamentals_stages(raw: DataFrame, firm_annual: DataFrame, links: DataFrame,
                        ranges: DataFrame) -> PanelBuild:
    """All stages of the panel as lazy DataFrames."""
    screened = screen_fundamentals(raw)
    st = fundamentals_stages_from_latest(latest_period_end(screened), firm_annual, links, ranges)
    return PanelBuild(screened, st.latest, st.linked, st.panel)


def fundamentals_stages_from_latest(latest: DataFrame, firm_annual: DataFrame, links: DataFrame,
                                    ranges: DataFrame) -> PanelBuild:
    """The stages after period-end resolution, from its rows."""
    linked = linked_firm_years(latest, links)
    return PanelBuild(None, latest, linked, labelled_panel(linked, firm_annual, ranges))


def linked_firm_years(latest: DataFrame, links: DataFrame) -> DataFrame:
    """The panel's figures of each firm-year with its valid securities."""
    return link_securities(latest, links).select(*FUNDAMENTAL_COLUMNS, "permno", "linkdt", "linkenddt")


def labelled_panel(linked: DataFrame, firm_annual: DataFrame, ranges: DataFrame) -> DataFrame:
    """Linked firm-years without ambiguous security-years, with industries."""
    unique = drop_ambiguous(linked, ["permno", "fyear"])
    panel = add_firm_industry(unique, firm_industry_lookup(firm_annual, ranges))
    return panel.select(*FUNDAMENTAL_COLUMNS, "permno", "linkdt", "linkenddt", "ffic12")


def _sources(spark: SparkSession, base_dir: str):
    return (read_source(spark, base_dir, "firm_annual_raw"), read_source(spark, base_dir, "firm_annual"),
            read_source(spark, base_dir, "permno_links"), read_source(spark, base_dir, "industry_ranges"))


def stages_from_sources(spark: SparkSession, base_dir: str) -> PanelBuild:
    return fundamentals_stages(*_sources(spark, base_dir))


def build_fundamentals_panel(spark: SparkSession, base_dir: str, table: str = PANEL_TABLE,
                             audit: bool = True) -> DataFrame:
    """Build the panel, overwrite ``table`` and return a scan of it.

    The latest-period-end stage is written once to the shared scratch folder;
    linking, duplicate removal and the audit all read it, so the raw table is
    scanned only for the build and one counting pass.  With ``audit`` the
    duplicate ``(permno, fyear)`` keys before and after the duplicate removal
    and the row count of each stage are logged.
    """
    raw, firm_annual, links, ranges = _sources(spark, base_dir)
    latest = stage_table(latest_period_end(screen_fundamentals(raw)), "latest_period_end")
    linked = linked_firm_years(latest, links)
    saved = save_table(labelled_panel(linked, firm_annual, ranges), table)
    if audit:
        # Four passes in all: raw and screened rows together, the staged
        # latest rows, and rows plus duplicate keys of the linked rows and of
        # the saved panel, each from one grouped aggregation.
        one = _raw_counts(raw)
        linked_rows, dup_before = _rows_and_duplicate_keys(linked, ["permno", "fyear"])
        saved_rows, dup_after = _rows_and_duplicate_keys(saved, ["permno", "fyear"], non_null="permno")
        report("duplicate (permno, fyear) before", n=dup_before)
        report("duplicate (permno, fyear) after", n=dup_after)
        counts = [("input", one["input"]), ("screened", one["screened"]), ("latest", latest.count()),
                  ("linked", linked_rows), ("panel", saved_rows)]
        report("fundamentals stages", stages=_stage_rows(counts))
    return saved


def _raw_counts(raw: DataFrame):
    return raw.agg(F.count(F.lit(1)).alias("input"),
                   F.count_if(F.coalesce(screen_condition(raw), F.lit(False))).alias("screened")).collect()[0]


def _rows_and_duplicate_keys(df: DataFrame, keys: list[str], non_null: str | None = None) -> tuple[int, int]:
    """Row count and number of keys occurring more than once (only keys
    whose ``non_null`` column is set, when given), in one aggregation."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    dup = F.col("__n") > 1
    if non_null:
        dup = dup & F.col(non_null).isNotNull()
    row = per_key.agg(F.sum("__n").alias("rows"), F.count_if(dup).alias("dups")).collect()[0]
    return int(row["rows"] or 0), int(row["dups"] or 0)


def _stage_rows(counts: list[tuple[str, int]]) -> list[tuple]:
    rows, prev = [], None
    for i, (name, n) in enumerate(counts, start=1):
        rows.append((i, name, int(n), None if prev is None else int(prev - n)))
        prev = n
    return rows


def screen_condition(raw: DataFrame):
    """The screening rule as one boolean column (for counting in one pass)."""
    cond = None
    for c, v in STANDARD_RECORD.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return (cond & F.col("fyear").between(1980, 2017) & _positive("at") & _positive("sale")
            & F.col("ib").isNotNull() & ~F.isnan(F.col("ib")))


# -- jobs over a source folder ------------------------------------------------

def screen_fundamentals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screened standard annual records."""
    return screen_fundamentals(read_source(spark, base_dir, "firm_annual_raw"))


def latest_period_end_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screened records at each firm-year's latest period end."""
    return latest_period_end(screen_fundamentals(read_source(spark, base_dir, "firm_annual_raw")))


def linked_fundamentals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest screened firm-years with their valid primary security links."""
    return stages_from_sources(spark, base_dir).linked


def duplicate_firm_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Security-years occurring more than once after linking."""
    linked = stages_from_sources(spark, base_dir).linked
    return duplicate_keys(linked, ["permno", "fyear"]).select("permno", "fyear", "n")


def firm_industry_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each firm's industry label from the range table."""
    return firm_industry_lookup(read_source(spark, base_dir, "firm_annual"),
                                read_source(spark, base_dir, "industry_ranges"))


def fundamentals_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved fundamentals panel."""
    return build_fundamentals_panel(spark, base_dir)


def fundamentals_panel_frame(spark: SparkSession, base_dir: str, staged: bool = False) -> DataFrame:
    """The fundamentals panel; with ``staged`` it is written once to the
    shared scratch folder and read back, for plans that use it several
    times."""
    if not staged:
        return stages_from_sources(spark, base_dir).panel
    raw, firm_annual, links, ranges = _sources(spark, base_dir)
    latest = stage_table(latest_period_end(screen_fundamentals(raw)), "latest_period_end")
    panel = fundamentals_stages_from_latest(latest, firm_annual, links, ranges).panel
    return stage_table(panel, "fundamentals_panel")


def fundamentals_attrition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept and lost at each stage of the panel build."""
    raw, firm_annual, links, ranges = _sources(spark, base_dir)
    return attrition_report(("input", raw), [
        ("screened", lambda d: screen_fundamentals(d).select(*FUNDAMENTAL_COLUMNS)),
        ("latest", latest_period_end),
        ("linked", lambda d: linked_firm_years(d, links)),
        ("panel", lambda d: labelled_panel(d, firm_annual, ranges))])


def link_coverage(latest: DataFrame, links: DataFrame, panel: DataFrame) -> DataFrame:
    """Per fiscal year: firm-years, those with at least one valid link, and
    panel rows.  A semi-join counts each firm-year row once however many
    links it has, while repeated rows still count separately."""
    valid = primary_links(links).drop("linkenddt_tag")
    cond = ((latest["gvkey"] == valid["gvkey"])
            & (valid["linkdt"].isNull() | (valid["linkdt"] <= latest["datadate"]))
            & (valid["linkenddt"].isNull() | (latest["datadate"] <= valid["linkenddt"])))
    linked_rows = latest.join(valid, cond, "left_semi")
    n_all = latest.groupBy("fyear").agg(F.count(F.lit(1)).alias("n_firm_years"))
    n_linked = linked_rows.groupBy("fyear").agg(F.count(F.lit(1)).alias("n_linked"))
    n_panel = panel.groupBy("fyear").agg(F.count(F.lit(1)).alias("n_panel"))
    out = (n_all.join(n_linked, "fyear", "left").join(n_panel, "fyear", "left")
           .fillna(0, subset=["n_linked", "n_panel"]))
    return out.select("fyear", "n_firm_years", "n_linked", "n_panel",
                      (F.col("n_linked") / F.col("n_firm_years")).alias("share_linked"))


def link_coverage_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link coverage of latest screened firm-years per fiscal year."""
    st = stages_from_sources(spark, base_dir)
    return link_coverage(st.latest, read_source(spark, base_dir, "permno_links"), st.panel)


def industry12_labels(firm_annual: DataFrame) -> DataFrame:
    """Twelve-industry label of every firm-year's industry code."""
    return firm_annual.select("gvkey", "datadate", "sich", industry12("sich").alias("ffic12"))


def industry12_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return industry12_labels(read_source(spark, base_dir, "firm_annual"))


# -- typed-link variant ---------------------------------------------------------

def first_per_security_year(raw: DataFrame, links: DataFrame, one_security: bool = False) -> DataFrame:
    """One row per (permno, fyear) from screened, typed-linked records.

    One row per (gvkey, datadate), then the latest per (gvkey, fyear); after
    linking, the smallest gvkey of a security-year wins.  With
    ``one_security`` a firm linked to several securities first keeps only the
    smallest permno of each fiscal year.
    """
    screened = screen_fundamentals(raw)
    one = first_per_key(screened, ["gvkey", "datadate"])
    latest = last_per_key(one, ["gvkey", "fyear"], order=[F.col("datadate")])
    valid = primary_links(links, TYPED_LINK_TYPES)
    cond = ((latest["gvkey"] == valid["gvkey"])
            & (valid["linkdt"].isNull() | (valid["linkdt"] <= latest["datadate"]))
            & ((latest["datadate"] <= valid["linkenddt"])
               | (valid["linkenddt"].isNull() & (valid["linkenddt_tag"] == "E"))))
    linked = latest.join(valid, cond, "inner").select(latest["*"], valid["permno"])
    if one_security:
        linked = first_per_key(linked, ["gvkey", "fyear"], order=[F.col("permno")])
    first = first_per_key(linked, ["permno", "fyear"], order=[F.col("gvkey")])
    return first.select("gvkey", "permno", "fyear", "datadate", "at", "sale", "ib", "csho")


def enriched_first_per_security_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One screened, linked row per security-year, lowest firm id first."""
    first = first_per_security_year(read_source(spark, base_dir, "firm_annual_raw"),
                                    read_source(spark, base_dir, "permno_links"))
    return first.select("gvkey", "permno", "fyear", "datadate", "at", "sale", "ib")


def _enrichment_records(firm_annual: DataFrame) -> DataFrame:
    return (firm_annual
            .where((F.col("indfmt") == "INDL") & (F.col("datafmt") == "STD") & (F.col("popsrc") == "D")
                   & (F.col("consol") == "C") & _positive("at")
                   & F.col("ib").isNotNull() & ~F.isnan(F.col("ib"))))


def enriched_industry12(first: DataFrame, firm_annual: DataFrame) -> DataFrame:
    """Per firm in the sample: highest industry code over the sample's
    standard records and its twelve-industry label."""
    rec = _enrichment_records(firm_annual).select("gvkey", "datadate", "fyear", "sich")
    joined = first.select("gvkey", "datadate", "fyear").join(rec, ["gvkey", "datadate", "fyear"], "inner")
    sic = joined.groupBy("gvkey").agg(F.max("sich").alias("sic"))
    return sic.select("gvkey", "sic", industry12("sic").alias("ffic12"))


def enriched_industry12_job(spark: SparkSession, base_dir: str) -> DataFrame:
    first = first_per_security_year(read_source(spark, base_dir, "firm_annual_raw"),
                                    read_source(spark, base_dir, "permno_links"))
    return enriched_industry12(first, read_source(spark, base_dir, "firm_annual"))


def fundamentals_panel_enriched(raw: DataFrame, firm_annual: DataFrame, links: DataFrame) -> DataFrame:
    """Panel variant: one row per firm-year, security-year and security-date, enriched
    with price, split factor, shares outstanding and name from the standard
    file's dollar records, labelled with the twelve-industry class of the firm's highest code
    in the sample."""
    first = first_per_security_year(raw, links, one_security=True).drop("csho")
    rec = _enrichment_records(firm_annual).where(F.col("curcd") == "USD").select(
        "gvkey", "datadate", "fyear", "prcc_f", "adjex_f", "csho", F.rtrim("conm").alias("conm"), "sich")
    enriched = first.join(rec, ["gvkey", "datadate", "fyear"], "inner")
    coded = attach_group_stat(enriched, "gvkey", F.max("sich"), "sic").drop("sich")
    out = first_per_key(coded, ["permno", "datadate"], order=[F.col("gvkey")])
    return out.select("gvkey", "permno", "fyear", "datadate", "at", "sale", "ib", "prcc_f", "adjex_f",
                      "csho", "conm", "sic", industry12("sic").alias("ffic12"))


def fundamentals_panel_enriched_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fundamentals_panel_enriched(read_source(spark, base_dir, "firm_annual_raw"),
                                       read_source(spark, base_dir, "firm_annual"),
                                       read_source(spark, base_dir, "permno_links"))


# -- neighbours, comparison of the two panels, continuous links -------------------

def firm_year_neighbours(panel: DataFrame) -> DataFrame:
    """Each panel row with income and assets of the firm's previous and next
    row, and whether these are of the adjacent fiscal years."""
    out = panel_neighbours(panel.select("gvkey", "permno", "datadate", "fyear", "ib", "at"), "gvkey", "fyear",
                           ["ib", "at"], order=["datadate", "permno"])
    return out.select("gvkey", "permno", "datadate", "fyear", "ib", "at",
                      *[f"{c}{side}" for side in ("_m1", "_p1") for c in ("fyear", "ib", "at")],
                      (F.col("fyear") == F.col("fyear_m1") + 1).alias("check_m1"),
                      (F.col("fyear") == F.col("fyear_p1") - 1).alias("check_p1"))


def firm_year_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return firm_year_neighbours(fundamentals_panel_frame(spark, base_dir, staged=True))


def reconcile_panels(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every security-year of two panels: in which it is (``only_a``,
    ``only_b``), and if in both, whether firm and period end agree (``same``)
    or not (``differs``).  (permno, fyear) is unique in each; rows without a
    security are left out."""
    sides = [p.where(F.col("permno").isNotNull()).select(
        "permno", "fyear", F.col("gvkey").alias(f"gvkey_{s}"), F.col("datadate").alias(f"datadate_{s}"),
        F.lit(True).alias(f"in_{s}")) for p, s in ((a, "a"), (b, "b"))]
    same = F.col("gvkey_a").eqNullSafe(F.col("gvkey_b")) & F.col("datadate_a").eqNullSafe(F.col("datadate_b"))
    status = (F.when(F.col("in_b").isNull(), "only_a").when(F.col("in_a").isNull(), "only_b")
              .when(same, "same").otherwise("differs"))
    return sides[0].join(sides[1], ["permno", "fyear"], "full").select(
        "permno", "fyear", status.alias("status"), "gvkey_a", "datadate_a", "gvkey_b", "datadate_b")


def fundamentals_panel_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fundamentals panel against the one of first rows per security-year."""
    return reconcile_panels(fundamentals_panel_frame(spark, base_dir),
                            enriched_first_per_security_year_job(spark, base_dir))


def merged_link_periods(links: DataFrame) -> DataFrame:
    """Continuous periods in which a firm is linked to a security, from its
    used primary links; null bounds are open.

    Links that begin on the same day are reduced to the longest first, so a
    window holds at most one row per calendar day of a pair.
    """
    earliest, latest = -(10**8), 10**8  # days that stand for open bounds
    rows = links.where((F.col("usedflag") == 1) & F.col("linkprim").isin(PRIMARY_LINKS) & F.col("lpermno").isNotNull())
    rows = rows.select("gvkey", F.col("lpermno").alias("permno"),
                       F.coalesce(F.unix_date("linkdt"), F.lit(earliest)).alias("first"),
                       F.coalesce(F.unix_date("linkenddt"), F.lit(latest)).alias("last")).where("first <= last")
    rows = rows.groupBy("gvkey", "permno", "first").agg(F.max("last").alias("last"), F.count("*").alias("n"))
    pair = Window.partitionBy("gvkey", "permno").orderBy("first")
    reached = F.max("last").over(pair.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    rows = rows.withColumn("begins", begins).withColumn("period", F.sum("begins").over(pair))
    found = rows.groupBy("gvkey", "permno", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_links"))
    return found.select("gvkey", "permno",
                        F.when(F.col("first") != earliest, F.date_from_unix_date("first")).alias("first_day"),
                        F.when(F.col("last") != latest, F.date_from_unix_date("last")).alias("last_day"), "n_links")


def merged_link_periods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return merged_link_periods(read_source(spark, base_dir, "permno_links"))
