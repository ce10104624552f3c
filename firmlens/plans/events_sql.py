"""Reference SQL (DuckDB dialect) for the enforcement and restatement jobs."""

from __future__ import annotations

from firmlens.plans.fundamentals_sql import PANEL_CTES

ENFORCEMENT_CTE = """enforced AS (
  SELECT DISTINCT f.gvkey, f.datadate, r.coname, f.fyear, r.p_aaer, r.understatement
  FROM firm_annual f
  JOIN (SELECT CASE WHEN cik >= 0 AND length(CAST(cik AS VARCHAR)) <= 10
                    THEN lpad(CAST(cik AS VARCHAR), 10, '0') END AS cik10,
               yeara, coname, p_aaer, understatement
        FROM enforcement_releases
        WHERE yeara IS NOT NULL AND yeara <= 2012 AND cik IS NOT NULL) r
    ON f.cik = r.cik10 AND f.fyear = r.yeara
)"""

CLASSES_CTE = """classes AS (
  SELECT res_notif_key, rtrim(company_fkey) AS cik, res_begin_date AS "start", res_end_date AS "end",
         1 AS restate,
         CASE WHEN res_sec_invest = 1 OR res_fraud = 1 THEN 1 ELSE 0 END AS restate_intentional,
         CASE WHEN (CASE WHEN res_sec_invest = 1 OR res_fraud = 1 THEN 1 ELSE 0 END) = 0
                   AND res_cler_err = 1 THEN 1 ELSE 0 END AS restate_error
  FROM restatement_events
  WHERE res_begin_date IS NOT NULL AND res_end_date IS NOT NULL
    AND regexp_full_match(rtrim(company_fkey), '[0-9]+')
)"""

RESTATED_CTE = f"""{CLASSES_CTE},
fy AS (
  SELECT gvkey, datadate, fyear, rtrim(conm) AS conm, cik,
         CAST(date_trunc('month', datadate - INTERVAL 11 MONTH) AS DATE) AS lo,
         CAST(date_trunc('month', datadate) AS DATE) AS hi
  FROM firm_annual WHERE fyear BETWEEN 1999 AND 2012 AND cik IS NOT NULL
),
matched AS (
  SELECT fy.*, c.restate, c.restate_intentional, c.restate_error
  FROM fy JOIN classes c ON fy.cik = c.cik
  WHERE (c."start" <= fy.lo AND fy.lo <= c."end") OR (c."start" <= fy.hi AND fy.hi <= c."end")
     OR (c."start" >= fy.lo AND c."end" <= fy.hi)
),
flags AS (
  SELECT gvkey, datadate, max(restate_intentional) AS restate_intentional,
         max(restate_error) AS restate_error, max(restate) AS restate
  FROM matched GROUP BY gvkey, datadate
),
restated AS (
  SELECT n.gvkey, n.conm, n.datadate, n.fyear, f.restate_intentional, f.restate_error, f.restate
  FROM (SELECT DISTINCT gvkey, datadate, fyear, conm FROM matched) n
  JOIN flags f ON n.gvkey = f.gvkey AND n.datadate = f.datadate
)"""

ENFORCEMENT_FIRM_YEARS_SQL = f"WITH {ENFORCEMENT_CTE}\nSELECT * FROM enforced"

RESTATEMENT_CLASSES_SQL = f"""WITH {CLASSES_CTE}
SELECT res_notif_key, cik, "start", "end", CAST(restate AS INTEGER) AS restate,
       CAST(restate_intentional AS INTEGER) AS restate_intentional,
       CAST(restate_error AS INTEGER) AS restate_error
FROM classes"""

RESTATEMENT_FIRM_YEARS_SQL = f"""WITH {RESTATED_CTE}
SELECT gvkey, conm, datadate, fyear, CAST(restate_intentional AS INTEGER) AS restate_intentional,
       CAST(restate_error AS INTEGER) AS restate_error, CAST(restate AS INTEGER) AS restate
FROM restated"""

EVENT_COUNTS_BY_YEAR_SQL = f"""WITH {PANEL_CTES},
{ENFORCEMENT_CTE},
{RESTATED_CTE},
e AS (SELECT DISTINCT gvkey, datadate FROM enforced),
r AS (SELECT gvkey, datadate, max(CASE WHEN restate = 1 THEN 1 ELSE 0 END) AS res,
             max(CASE WHEN restate_intentional = 1 THEN 1 ELSE 0 END) AS intl
      FROM restated GROUP BY gvkey, datadate)
SELECT p.fyear, CAST(count(*) AS BIGINT) AS n_panel,
       CAST(count(e.gvkey) AS BIGINT) AS n_enforced,
       CAST(coalesce(sum(r.res), 0) AS BIGINT) AS n_restated,
       CAST(coalesce(sum(r.intl), 0) AS BIGINT) AS n_intentional
FROM panel p
LEFT JOIN e ON p.gvkey = e.gvkey AND p.datadate = e.datadate
LEFT JOIN r ON p.gvkey = r.gvkey AND p.datadate = r.datadate
GROUP BY p.fyear"""

ENFORCEMENT_RELEASE_FIRMS_SQL = r"""WITH firms AS (
  SELECT DISTINCT gvkey, cik, nullif(trim(regexp_replace(lower(conm), '\s+', ' ', 'g')), '') AS name FROM firm_annual
),
releases AS (
  SELECT DISTINCT p_aaer, cik, coname, yeara, lpad(CAST(cik AS VARCHAR), 10, '0') AS id,
         nullif(trim(regexp_replace(lower(coname), '\s+', ' ', 'g')), '') AS name
  FROM enforcement_releases
),
candidates AS (
  SELECT r.p_aaer, r.cik, r.coname, r.yeara,
         (SELECT list(DISTINCT f.gvkey) FROM firms f WHERE f.cik = r.id) AS by_id,
         (SELECT list(DISTINCT f.gvkey) FROM firms f WHERE f.name = r.name) AS by_name
  FROM releases r
)
SELECT p_aaer, cik, coname, yeara, CASE WHEN len(by_id) > 0 THEN 'id' WHEN len(by_name) > 0 THEN 'name' END AS matched_by,
       coalesce(len(coalesce(by_id, by_name)), 0) AS n_candidates,
       CASE WHEN len(coalesce(by_id, by_name)) = 1 THEN coalesce(by_id, by_name)[1] END AS gvkey
FROM candidates"""
