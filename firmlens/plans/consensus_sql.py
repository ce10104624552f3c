"""Reference SQL (DuckDB dialect) for the jobs on single forecasts."""

from __future__ import annotations

from firmlens.plans.forecasts_sql import ANNUAL_CTE

MADE_CTE = """made AS (
  SELECT DISTINCT ticker, fpedats, analyst_id, estdats, value FROM analyst_estimates
  WHERE measure = 'EPS' AND fiscalp = 'ANN' AND value IS NOT NULL AND NOT isnan(value)
)"""

CONSENSUS_TIMELINE_SQL = f"""WITH {MADE_CTE},
days AS (SELECT ticker, fpedats, estdats AS on_day, count(DISTINCT analyst_id) AS n_new FROM made GROUP BY ALL),
known AS (
  SELECT d.*, m.*, rank() OVER (PARTITION BY d.ticker, d.fpedats, on_day, analyst_id ORDER BY m.estdats DESC) AS age
  FROM days d JOIN made m ON d.ticker = m.ticker AND d.fpedats = m.fpedats AND m.estdats <= d.on_day
)
SELECT ticker, fpedats, on_day AS estdats, n_new, count(DISTINCT analyst_id) AS n_analysts,
       avg(value) AS mean_est, min(value) AS low_est, max(value) AS high_est
FROM known WHERE age = 1 GROUP BY ticker, fpedats, on_day, n_new"""

ANALYST_ACCURACY_RANKING_SQL = f"""WITH {ANNUAL_CTE}, {MADE_CTE},
results AS (SELECT DISTINCT ticker, datadate, anndats, actual FROM annual WHERE anndats IS NOT NULL AND actual IS NOT NULL),
known AS (
  SELECT r.*, analyst_id, value, rank() OVER (PARTITION BY r.ticker, datadate, anndats, actual, analyst_id ORDER BY estdats DESC) AS age
  FROM results r JOIN made m ON r.ticker = m.ticker AND r.datadate = m.fpedats AND m.estdats < r.anndats
),
errors AS (
  SELECT ticker, datadate, anndats, actual, analyst_id, round(abs(actual - avg(value)), 6) AS error
  FROM known WHERE age = 1 GROUP BY ticker, datadate, anndats, actual, analyst_id
),
compared AS (
  SELECT *, count(*) OVER w AS n, avg(error) OVER w AS usual FROM errors WINDOW w AS (PARTITION BY ticker, datadate, anndats, actual)
),
scored AS (SELECT analyst_id, count(*) AS n_results, avg(error / usual) AS score FROM compared WHERE n >= 2 AND usual > 0 GROUP BY analyst_id)
SELECT *, CASE WHEN n_results >= 10 THEN rank() OVER (PARTITION BY n_results >= 10 ORDER BY round(score, 6)) END AS rank FROM scored"""
