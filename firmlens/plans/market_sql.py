"""Reference SQL (DuckDB dialect) for market and industry returns."""

from __future__ import annotations

from firmlens.functions.industry import INDUSTRY12_OTHER, INDUSTRY12_RANGES

MEANS_CTE = """means AS (
  SELECT permno, date, avg(ret) AS r FROM daily_returns WHERE ret IS NOT NULL AND NOT isnan(ret) GROUP BY permno, date
)"""

SECURITY_YEAR_BETAS_SQL = f"""WITH {MEANS_CTE},
days AS (SELECT date, sum(r) AS total, count(*) AS securities FROM means GROUP BY date),
faced AS (
  SELECT permno, CAST(year(date) AS INTEGER) AS year, r, (total - r) / (securities - 1) AS m
  FROM means JOIN days USING (date) WHERE securities > 1
),
centred AS (SELECT *, avg(r) OVER w AS mean_r, avg(m) OVER w AS mean_m FROM faced WINDOW w AS (PARTITION BY permno, year)),
sums AS (
  SELECT permno, year, count(*) AS n, any_value(mean_r) AS mean_r, any_value(mean_m) AS mean_m,
         sum((r - mean_r) * (m - mean_m)) AS xy, sum((m - mean_m) ** 2) AS xx, sum((r - mean_r) ** 2) AS yy,
         max(round(m, 9)) > min(round(m, 9)) AS varies
  FROM centred GROUP BY permno, year
)
SELECT permno, year, n, CASE WHEN varies THEN mean_r - xy / xx * mean_m END AS alpha, CASE WHEN varies THEN xy / xx END AS beta,
       CASE WHEN varies AND n >= 3 THEN sqrt(greatest(yy - xy / xx * xy, 0) / (n - 2)) END AS idio_sd
FROM sums"""

_LABELS = " ".join(f"WHEN {' OR '.join(f'code BETWEEN {lo} AND {hi}' for lo, hi in ranges)} THEN '{label}'" for label, ranges in INDUSTRY12_RANGES.items())

INDUSTRY_MONTHLY_RETURNS_SQL = f"""WITH {MEANS_CTE},
earned AS (SELECT permno, CAST(date_trunc('month', date) AS DATE) AS month, product(1 + r) - 1 AS earned FROM means GROUP BY ALL),
valued AS (
  SELECT permno, date, avg(abs(prc) * shrout) AS value FROM daily_returns
  WHERE prc IS NOT NULL AND shrout IS NOT NULL AND NOT isnan(prc) AND NOT isnan(shrout) GROUP BY permno, date
),
weights AS (
  SELECT permno, CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) AS month, arg_max(value, date) AS weight FROM valued GROUP BY ALL
),
industry AS (
  SELECT permno, CASE {_LABELS} ELSE '{INDUSTRY12_OTHER}' END AS ffic12
  FROM (SELECT permno, max(hsiccd) AS code FROM daily_returns WHERE hsiccd IS NOT NULL GROUP BY permno)
)
SELECT month, ffic12, count(*) AS n, avg(earned) AS ew_return, count(weight) AS n_weighted,
       CASE WHEN sum(weight) <> 0 THEN sum(earned * weight) / sum(weight) END AS vw_return
FROM earned LEFT JOIN weights USING (permno, month) JOIN industry USING (permno) GROUP BY month, ffic12"""
