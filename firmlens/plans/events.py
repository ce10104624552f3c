"""Firm-year event flags: enforcement releases and restatements.

Enforcement releases name a regulator id and a year; they are matched to
firm-years on the zero-padded id and the fiscal year.  Restatement notices
cover a period; a firm-year is touched when that period meets its fiscal
window (the twelve month-starts ending at the period-end month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.functions.dates import month_start
from firmlens.functions.keys import digit_key, zero_pad
from firmlens.operators.joins import overlap_join
from firmlens.sources.catalog import report, save_table, stage_table
from firmlens.sources.tables import read_source

ENFORCEMENT_TABLE = "enforcement_firm_years"
RESTATEMENT_TABLE = "restatement_firm_years"
FISCAL_WINDOW_DAYS = 366  # no fiscal window is longer


def enforcement_firm_years(releases: DataFrame, firm_annual: DataFrame, last_year: int = 2012) -> DataFrame:
    """Distinct firm-years named by a release up to ``last_year``."""
    rel = (releases.where(F.col("yeara").isNotNull() & (F.col("yeara") <= last_year)
                          & F.col("cik").isNotNull())
           .select(zero_pad("cik", 10).alias("cik"), F.col("yeara").alias("fyear"),
                   "coname", "p_aaer", "understatement")
           .where(F.col("cik").isNotNull()))
    firms = firm_annual.where(F.col("cik").isNotNull()).select("gvkey", "datadate", "fyear", "cik")
    matched = firms.join(rel, ["cik", "fyear"], "inner")
    return matched.select("gvkey", "datadate", "coname", "fyear", "p_aaer", "understatement").distinct()


def enforcement_firm_years_job(spark: SparkSession, base_dir: str, table: str = ENFORCEMENT_TABLE) -> DataFrame:
    """Save the enforcement firm-year table; log its columns and row count."""
    df = enforcement_firm_years(read_source(spark, base_dir, "enforcement_releases"),
                                read_source(spark, base_dir, "firm_annual"))
    saved = save_table(df, table)
    report("enforcement firm-years", saved, rows=saved.count())
    return saved


def restatement_classes(events: DataFrame) -> DataFrame:
    """Complete restatement notices classified as intentional or error.

    Intentional: fraud or a regulator investigation.  Error: a clerical error
    that is not intentional.  Missing flags count as not set.
    """
    cik = digit_key("company_fkey")
    kept = events.where(F.col("res_begin_date").isNotNull() & F.col("res_end_date").isNotNull()
                        & cik.isNotNull())
    intentional = F.when((F.col("res_sec_invest") == 1) | (F.col("res_fraud") == 1), 1).otherwise(0)
    return kept.select(
        "res_notif_key", cik.alias("cik"),
        F.col("res_begin_date").alias("start"), F.col("res_end_date").alias("end"),
        F.lit(1).alias("restate"),
        intentional.alias("restate_intentional"),
        F.when((intentional == 0) & (F.col("res_cler_err") == 1), 1).otherwise(0).alias("restate_error"),
    )


def restatement_classes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return restatement_classes(read_source(spark, base_dir, "restatement_events"))


def restatement_firm_years(firm_annual: DataFrame, classes: DataFrame,
                           first_year: int = 1999, last_year: int = 2012) -> DataFrame:
    """Firm-years whose fiscal window a restatement period touches, with the
    maximum of each flag per firm-year.

    The window runs from the first day of the month eleven months before the
    period-end month (``lo``) to the first day of the period-end month
    (``hi``).  A period matches when it contains ``lo`` or ``hi`` or lies
    within the window, which admits reversed periods lying inside it.
    """
    fy = (firm_annual.where(F.col("fyear").between(first_year, last_year) & F.col("cik").isNotNull())
          .select("gvkey", "datadate", "fyear", F.rtrim("conm").alias("conm"), "cik",
                  month_start("datadate", -11).alias("lo"), month_start("datadate").alias("hi")))
    s, e, lo, hi = F.col("start"), F.col("end"), F.col("lo"), F.col("hi")
    rule = ((s <= lo) & (lo <= e)) | ((s <= hi) & (hi <= e)) | ((s >= lo) & (e <= hi))
    rs = classes.select("cik", "start", "end", "restate", "restate_intentional", "restate_error")
    matched = overlap_join(fy, rs, "cik", (lo, hi), (s, e), rule, widths=[FISCAL_WINDOW_DAYS])
    flags = ["restate_intentional", "restate_error", "restate"]
    named = matched.groupBy("gvkey", "datadate", "fyear", "conm").agg(*[F.max(f).alias(f) for f in flags])
    firm_year = Window.partitionBy("gvkey", "datadate")  # several rows only where its name or year differs
    return named.select("gvkey", "conm", "datadate", "fyear", *[F.max(f).over(firm_year).alias(f) for f in flags])


def restatement_firm_years_job(spark: SparkSession, base_dir: str, table: str = RESTATEMENT_TABLE) -> DataFrame:
    """Save the restatement firm-year table and return a scan of it."""
    df = restatement_firm_years(read_source(spark, base_dir, "firm_annual"),
                                restatement_classes(read_source(spark, base_dir, "restatement_events")))
    return save_table(df, table)


def event_counts(panel: DataFrame, enforced: DataFrame, restated: DataFrame) -> DataFrame:
    """Per fiscal year: panel rows and those flagged by each event source.

    Event keys are reduced to one row per (gvkey, datadate) before joining,
    so each panel row counts at most once per column.
    """
    enf = enforced.select("gvkey", "datadate").distinct().withColumn("__enf", F.lit(1))
    res = restated.groupBy("gvkey", "datadate").agg(
        F.max(F.when(F.col("restate") == 1, 1).otherwise(0)).alias("__res"),
        F.max(F.when(F.col("restate_intentional") == 1, 1).otherwise(0)).alias("__int"))
    j = panel.select("gvkey", "datadate", "fyear").join(enf, ["gvkey", "datadate"], "left") \
        .join(res, ["gvkey", "datadate"], "left")
    return j.groupBy("fyear").agg(
        F.count(F.lit(1)).alias("n_panel"),
        F.coalesce(F.sum("__enf"), F.lit(0)).cast("bigint").alias("n_enforced"),
        F.coalesce(F.sum("__res"), F.lit(0)).cast("bigint").alias("n_restated"),
        F.coalesce(F.sum("__int"), F.lit(0)).cast("bigint").alias("n_intentional"))


def event_counts_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    panel = fundamentals_panel_frame(spark, base_dir, staged=True)
    fa = read_source(spark, base_dir, "firm_annual")
    enf = enforcement_firm_years(read_source(spark, base_dir, "enforcement_releases"), fa)
    res = restatement_firm_years(fa, restatement_classes(read_source(spark, base_dir, "restatement_events")))
    return event_counts(panel, enf, res)


# -- firms behind releases, risk of restatement ------------------------------------

def _plain_name(name: str) -> Column:
    """Company name in lower case, its white space as single blanks; null if empty."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return F.when(plain != "", plain)


def enforcement_release_firms(releases: DataFrame, firm_annual: DataFrame) -> DataFrame:
    """The firm that each enforcement release means: by regulator id, or by
    company name if no firm has the id.

    ``gvkey`` is null unless there is exactly one candidate.  Firms are
    reduced to one row per id and per name before they meet the releases.
    """
    firm_annual = firm_annual.where("gvkey IS NOT NULL")
    found = [F.count_distinct("gvkey").alias("n"), F.min("gvkey").alias("g")]
    by_id = firm_annual.where("cik IS NOT NULL").groupBy(F.col("cik").alias("id")).agg(F.struct(*found).alias("by_id"))
    named = firm_annual.select("gvkey", _plain_name("conm").alias("name")).distinct()
    by_name = named.where("name IS NOT NULL").groupBy("name").agg(F.struct(*found).alias("by_name"))
    rows = releases.select("p_aaer", "cik", "coname", "yeara").distinct()
    rows = rows.withColumns({"id": zero_pad("cik", 10), "name": _plain_name("coname")})
    rows = rows.join(by_id, "id", "left").join(by_name, "name", "left")
    firm = F.coalesce("by_id", "by_name")
    return rows.select("p_aaer", "cik", "coname", "yeara",
                       F.when(F.col("by_id").isNotNull(), "id").when(F.col("by_name").isNotNull(), "name").alias("matched_by"),
                       F.coalesce(firm["n"], F.lit(0).cast("bigint")).alias("n_candidates"),
                       F.when(firm["n"] == 1, firm["g"]).alias("gvkey"))


def enforcement_release_firms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return enforcement_release_firms(read_source(spark, base_dir, "enforcement_releases"),
                                     read_source(spark, base_dir, "firm_annual"))


RISK_PREDICTORS = ["cfo", "accruals", "rd"]


def restatement_risk_scores(panel: DataFrame, restated: DataFrame, first_year: int = 1999,
                            last_fit_year: int = 2011, holdout_year: int = 2012) -> DataFrame:
    """Chance that a firm-year is restated, by a logistic regression on cash
    flow, accruals and R&D over assets, fitted up to ``last_fit_year``.

    Null where the fitted years hold no rows or one class only.  How well the
    scores order the holdout year is reported as the area under the ROC curve.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    flagged = restated.select("gvkey", "datadate", F.lit(1).alias("restated")).distinct()
    rows = panel.where(F.col("fyear").between(first_year, holdout_year) & F.col("oancf").isNotNull()).select(
        "gvkey", "permno", "datadate", "fyear", F.when(F.col("fyear") <= last_fit_year, "in").otherwise("out").alias("sample"),
        (F.col("oancf") / F.col("at")).alias("cfo"), ((F.col("ib") - F.col("oancf")) / F.col("at")).alias("accruals"),
        F.coalesce(F.col("xrd") / F.col("at"), F.lit(0.0)).alias("rd"))
    rows = rows.join(flagged, ["gvkey", "datadate"], "left").withColumn("restated", F.coalesce("restated", F.lit(0)))
    rows = stage_table(rows, "restatement-risk")
    classes = {r["sample"]: r["n"] for r in rows.groupBy("sample").agg(F.count_distinct("restated").alias("n")).collect()}
    chance = F.lit(None).cast("double")
    if classes.get("in") == 2:
        sample = VectorAssembler(inputCols=RISK_PREDICTORS, outputCol="features").transform(rows.where("sample = 'in'"))
        fitted = LogisticRegression(labelCol="restated", regParam=0.0, tol=1e-13, maxIter=1000).fit(sample.select("features", "restated"))
        score = F.lit(float(fitted.intercept))
        for name, weight in zip(RISK_PREDICTORS, fitted.coefficients):
            score = score + F.col(name) * float(weight)
        chance = 1 / (1 + F.exp(-score))
    scored = rows.select("gvkey", "permno", "datadate", "fyear", "sample", "restated", chance.alias("probability"))
    auc = None  # undefined for one class
    if classes.get("in") == 2 and classes.get("out") == 2:
        measure = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="restated")
        auc = measure.evaluate(scored.where("sample = 'out'"))
    report("restatement risk, holdout year", auc=auc)
    return scored


def restatement_risk_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from firmlens.plans.fundamentals import fundamentals_panel_frame

    restated = restatement_firm_years(read_source(spark, base_dir, "firm_annual"),
                                      restatement_classes(read_source(spark, base_dir, "restatement_events")))
    return restatement_risk_scores(fundamentals_panel_frame(spark, base_dir), restated)
