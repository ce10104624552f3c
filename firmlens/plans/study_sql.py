"""Reference SQL (DuckDB dialect) for the feature and study jobs.

Regression outputs have no reference SQL (DuckDB has no multi-predictor
least squares or Student t distribution); they are checked against NumPy.
"""

from __future__ import annotations

from firmlens.plans.forecasts_sql import PANEL_CTE as FORECAST_PANEL_CTE
from firmlens.plans.forecasts_sql import SCORED_CTE
from firmlens.plans.fundamentals_sql import PANEL_CTES


def _pos(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN {num} / {den} END"


def _nz(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN {num} / {den} END"


ACCRUAL_CTE = f"""acc_per AS (
  SELECT gvkey, fyear, n, ib, "at" FROM (
    SELECT gvkey, fyear, ib, "at", count(*) OVER (PARTITION BY gvkey, fyear) AS n,
           row_number() OVER (PARTITION BY gvkey, fyear
             ORDER BY datadate NULLS FIRST, permno NULLS FIRST, ib NULLS FIRST, "at" NULLS FIRST) AS rn
    FROM panel WHERE fyear IS NOT NULL) WHERE rn = 1
),
acc_nb AS (
  SELECT *, lag(fyear) OVER w AS fyear_m1, lead(fyear) OVER w AS fyear_p1,
         lag(ib) OVER w AS ib_m1, lead(ib) OVER w AS ib_p1,
         lag("at") OVER w AS at_m1, lead("at") OVER w AS at_p1
  FROM acc_per WINDOW w AS (PARTITION BY gvkey ORDER BY fyear)
),
acc AS (
  SELECT p.gvkey, p.permno, p.datadate, p.fyear, p.ib, p."at", p.xrd, p.oancf,
         {_pos('nb.ib_m1', 'nb.at_m1')} AS roa_m1, {_pos('p.ib', 'p."at"')} AS roa,
         {_pos('nb.ib_p1', 'nb.at_p1')} AS roa_p1, {_pos('p.oancf', 'p."at"')} AS cfo,
         {_pos('(p.ib - p.oancf)', 'p."at"')} AS accruals
  FROM panel p JOIN acc_nb nb ON p.gvkey = nb.gvkey AND p.fyear = nb.fyear
  WHERE nb.n = 1 AND nb.fyear_m1 = nb.fyear - 1 AND nb.fyear_p1 = nb.fyear + 1
)"""

SELFJOIN_CTE = f"""sj AS (
  SELECT p.gvkey, p.permno, p.datadate, p.fyear, p.ib, p."at", p.xrd, p.oancf,
         {_nz('m.ib', 'm."at"')} AS roa_m1, {_nz('p.ib', 'p."at"')} AS roa,
         {_nz('q.ib', 'q."at"')} AS roa_p1, {_nz('p.oancf', 'p."at"')} AS cfo,
         {_nz('(p.ib - p.oancf)', 'p."at"')} AS accruals
  FROM panel p
  JOIN panel m ON m.gvkey = p.gvkey AND m.fyear = p.fyear - 1
  JOIN panel q ON q.gvkey = p.gvkey AND q.fyear = p.fyear + 1
)"""

ANALYST_CTE = f"""{PANEL_CTES},
{ACCRUAL_CTE},
{FORECAST_PANEL_CTE},
an_per AS (
  SELECT permno, datadate, n, actual, consensus, ibesshrout FROM (
    SELECT permno, datadate, actual, consensus, ibesshrout,
           count(*) OVER (PARTITION BY permno, datadate) AS n,
           row_number() OVER (PARTITION BY permno, datadate ORDER BY anndats NULLS FIRST,
             actual NULLS FIRST, consensus NULLS FIRST, ibesshrout NULLS FIRST) AS rn
    FROM fpanel WHERE datadate IS NOT NULL) WHERE rn = 1
),
an_nb AS (
  SELECT permno, datadate, n, lead(datadate) OVER w AS dd1, lead(actual) OVER w AS a1,
         lead(consensus) OVER w AS c1, lead(ibesshrout) OVER w AS s1
  FROM an_per WINDOW w AS (PARTITION BY permno ORDER BY datadate)
),
an_info AS (
  SELECT *, CASE WHEN n > 1 THEN FALSE ELSE year(dd1) = year(datadate) + 1 END AS chk FROM an_nb
),
an_rows AS (
  SELECT f.permno, f.datadate, f.actual, f.consensus, f.ibesshrout,
         CASE WHEN i.chk THEN i.a1 END AS actual_p1, CASE WHEN i.chk THEN i.c1 END AS consensus_p1,
         CASE WHEN i.chk THEN i.s1 END AS ibesshrout_p1
  FROM fpanel f LEFT JOIN an_info i ON f.permno = i.permno AND f.datadate = i.datadate
),
an_feat AS (
  SELECT r.permno, a.fyear, a.roa, a.roa_p1,
         {_pos('r.actual * r.ibesshrout', 'a."at"')} AS roa_ibes,
         {_pos('r.actual_p1 * r.ibesshrout_p1', 'a."at"')} AS roa_ibes_p1,
         a.cfo, a.accruals,
         coalesce({_pos('a.xrd', 'a."at"')}, 0.0) AS rd,
         {_pos('r.consensus * r.ibesshrout', 'a."at"')} AS analyst,
         {_pos('r.consensus_p1 * r.ibesshrout_p1', 'a."at"')} AS analyst_p1
  FROM an_rows r JOIN acc a ON r.permno = a.permno AND r.datadate = a.datadate
),
analyst AS (
  SELECT permno, fyear, roa, roa_p1, roa_ibes, roa_ibes_p1, cfo, accruals, rd, analyst, analyst_p1,
         analyst - roa_ibes AS afe
  FROM an_feat
  WHERE roa_p1 IS NOT NULL AND analyst IS NOT NULL AND analyst_p1 IS NOT NULL AND cfo IS NOT NULL
    AND accruals IS NOT NULL AND roa_ibes IS NOT NULL AND roa_ibes_p1 IS NOT NULL AND fyear >= 1993
)"""

SURPRISE_CTE = f"""{PANEL_CTES},
{SELFJOIN_CTE},
{SCORED_CTE},
sf_all AS (
  SELECT s.permno, s.fyear, s.datadate, s.roa_p1,
         {_nz('(c.actual - c.consensus) * c.ibesshrout', 's."at"')} AS afe,
         {_nz('(n.actual - n.consensus) * n.ibesshrout', 's."at"')} AS afe_p1,
         s.cfo, s.accruals, coalesce({_nz('s.xrd', 's."at"')}, 0.0) AS rd
  FROM sj s
  JOIN scored c ON s.permno = c.permno AND s.datadate = c.datadate
  JOIN scored n ON n.permno = s.permno AND year(n.datadate) = year(s.datadate) + 1
),
surprise AS (
  SELECT * FROM sf_all
  WHERE afe IS NOT NULL AND afe_p1 IS NOT NULL AND roa_p1 IS NOT NULL AND cfo IS NOT NULL
    AND accruals IS NOT NULL AND rd IS NOT NULL AND fyear >= 1993
)"""

ACCRUAL_FEATURES_SQL = f"WITH {PANEL_CTES},\n{ACCRUAL_CTE}\nSELECT * FROM acc"

ACCRUAL_FEATURES_SELFJOIN_SQL = f"""WITH {PANEL_CTES},\n{SELFJOIN_CTE}
SELECT gvkey, permno, datadate, fyear, roa_m1, roa, roa_p1, cfo, accruals FROM sj"""

ANALYST_FEATURES_SQL = f"WITH {ANALYST_CTE}\nSELECT * FROM analyst"

SURPRISE_FEATURES_SQL = f"WITH {SURPRISE_CTE}\nSELECT * FROM surprise"

SAMPLE_ROWS_PER_YEAR_SQL = f"""WITH {ANALYST_CTE}
SELECT fyear, count(*) AS n FROM analyst GROUP BY fyear ORDER BY fyear"""

FYEAR_FREQUENCY_SQL = f"""WITH {SURPRISE_CTE},
f AS (SELECT fyear, count(*) AS frequency FROM surprise WHERE fyear <= 2015 AND fyear IS NOT NULL GROUP BY fyear)
SELECT fyear, frequency,
       CAST(frequency AS DOUBLE) * 100.0 / sum(frequency) OVER () AS percent,
       CAST(sum(frequency) OVER (ORDER BY fyear) AS BIGINT) AS cum_frequency,
       CAST(sum(frequency) OVER (ORDER BY fyear) AS DOUBLE) * 100.0 / sum(frequency) OVER () AS cum_percent
FROM f ORDER BY fyear"""

ANALYST_SUMMARY_VARIABLES = ["roa", "roa_p1", "roa_ibes", "roa_ibes_p1", "cfo", "accruals", "rd",
                             "analyst", "analyst_p1", "afe"]
SURPRISE_SUMMARY_VARIABLES = ["roa_p1", "afe_p1", "afe", "cfo", "accruals", "rd"]

_INTERP = "\nUNION ALL\n".join(
    f"SELECT '{v}' AS variable, count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS sd, min({v}) AS min, "
    f"quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3, "
    f"max({v}) AS max FROM train" for v in ANALYST_SUMMARY_VARIABLES)

FEATURE_SUMMARY_INTERPOLATED_SQL = f"""WITH {ANALYST_CTE},
train AS (SELECT * FROM analyst WHERE fyear <= 2015)
{_INTERP}"""

_LONG = "\nUNION ALL\n".join(f"SELECT '{v}' AS variable, {v} AS value FROM train"
                             for v in SURPRISE_SUMMARY_VARIABLES)


def _edf(p: str) -> str:
    # Averaged empirical quantile: the mean of the j-th and (j+1)-th values
    # when n*p is a whole number j, else the (floor(n*p)+1)-th value.
    return (f"CASE WHEN n * {p} = floor(n * {p}) "
            f"THEN avg(value) FILTER (WHERE rn = n * {p} OR rn = n * {p} + 1) "
            f"ELSE max(value) FILTER (WHERE rn = floor(n * {p}) + 1) END")


FEATURE_SUMMARY_EMPIRICAL_SQL = f"""WITH {SURPRISE_CTE},
train AS (SELECT * FROM surprise WHERE fyear <= 2015),
long AS ({_LONG}),
ranked AS (
  SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY variable) AS n
  FROM long WHERE value IS NOT NULL
)
SELECT variable, CAST(max(n) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       {_edf('0.25')} AS p25, {_edf('0.5')} AS p50, {_edf('0.75')} AS p75
FROM ranked GROUP BY variable, n"""

_PRED = ("((((CAST(-0.01570 AS DOUBLE) + CAST(-0.00547 AS DOUBLE) * afe) + CAST(0.67164 AS DOUBLE) * cfo) "
         "+ CAST(0.31465 AS DOUBLE) * accruals) + CAST(-0.27558 AS DOUBLE) * rd)")

HOLDOUT_SCORE_STUDY_SQL = f"""WITH {SURPRISE_CTE},
scored_rows AS (SELECT roa_p1, afe_p1, {_PRED} AS predicted FROM surprise WHERE fyear = 2016),
e AS (
  SELECT abs(roa_p1 - predicted) AS abfe, abs(afe_p1) AS abfe_anal,
         (roa_p1 - predicted) * (roa_p1 - predicted) AS msfe, afe_p1 * afe_p1 AS msfe_anal
  FROM scored_rows
)
SELECT 'abfe' AS measure, avg(abfe) AS mean, count(abfe) AS n FROM e
UNION ALL SELECT 'abfe_anal', avg(abfe_anal), count(abfe_anal) FROM e
UNION ALL SELECT 'msfe', avg(msfe), count(msfe) FROM e
UNION ALL SELECT 'msfe_anal', avg(msfe_anal), count(msfe_anal) FROM e"""
