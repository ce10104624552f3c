"""Reference SQL (DuckDB dialect) for the analyst disagreement jobs."""

from __future__ import annotations

from firmlens.plans.forecasts_sql import ANNUAL_CTE

DISAGREEMENT_CTE = f"""{ANNUAL_CTE},
results AS (SELECT DISTINCT ticker, datadate, anndats, actual, consensus FROM annual WHERE anndats IS NOT NULL),
made AS (
  SELECT DISTINCT ticker, fpedats, analyst_id, estdats, value FROM analyst_estimates
  WHERE measure = 'EPS' AND fiscalp = 'ANN' AND value IS NOT NULL AND NOT isnan(value)
),
latest AS (
  SELECT *, rank() OVER (PARTITION BY ticker, datadate, anndats, analyst_id ORDER BY estdats DESC) AS age
  FROM (SELECT DISTINCT ticker, datadate, anndats FROM results) r JOIN made m USING (ticker)
  WHERE m.fpedats = r.datadate AND m.estdats < r.anndats
),
figures AS (
  SELECT ticker, datadate, anndats, count(DISTINCT analyst_id) AS n_analysts, avg(value) AS mean_est, stddev_samp(value) AS sd_est
  FROM latest WHERE age = 1 GROUP BY ticker, datadate, anndats
),
disagreement AS (
  SELECT ticker, datadate, anndats, actual, consensus, coalesce(n_analysts, 0) AS n_analysts, mean_est, sd_est,
         abs(actual - mean_est) AS abs_error
  FROM results LEFT JOIN figures USING (ticker, datadate, anndats)
)"""

ANALYST_DISAGREEMENT_PANEL_SQL = f"WITH {DISAGREEMENT_CTE}\nSELECT * FROM disagreement"

ANALYST_DISAGREEMENT_STUDY_SQL = f"""WITH {DISAGREEMENT_CTE},
ranked AS (
  SELECT *, CAST(1 + (5 * (rank() OVER (PARTITION BY year ORDER BY round(sd_est, 6)) - 1)) // count(*) OVER (PARTITION BY year) AS INTEGER) AS quintile
  FROM (SELECT *, CAST(year(datadate) AS INTEGER) AS year FROM disagreement WHERE sd_est IS NOT NULL AND abs_error IS NOT NULL)
)
SELECT year, quintile, count(*) AS n, avg(n_analysts) AS mean_analysts, avg(sd_est) AS mean_sd, avg(abs_error) AS mean_error
FROM ranked GROUP BY year, quintile"""
