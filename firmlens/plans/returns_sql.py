"""Reference SQL (DuckDB dialect) for the return studies."""

from __future__ import annotations

from firmlens.plans import forecasts_sql, fundamentals_sql

DAILY_MEANS_CTE = """means AS (
  SELECT permno, "date", avg(ret) AS r FROM daily_returns WHERE ret IS NOT NULL AND NOT isnan(ret) GROUP BY permno, "date"
)"""

ACCRUAL_PORTFOLIO_RETURNS_SQL = f"""WITH {fundamentals_sql.PANEL_CTES},
{DAILY_MEANS_CTE},
ranked AS (
  SELECT *, CAST(1 + (10 * (rank() OVER (PARTITION BY fyear ORDER BY accruals) - 1)) // count(*) OVER (PARTITION BY fyear) AS INTEGER) AS portfolio
  FROM (SELECT fyear, permno, datadate, (ib - oancf) / "at" AS accruals FROM panel
        WHERE permno IS NOT NULL AND oancf IS NOT NULL)
),
held AS (
  SELECT p.permno, p.fyear, product(1 + m.r) - 1 AS held
  FROM ranked p JOIN means m ON p.permno = m.permno
   AND 12 * (year(m."date") - year(p.datadate)) + month(m."date") - month(p.datadate) BETWEEN 5 AND 16
  GROUP BY p.permno, p.fyear
),
grouped AS (
  SELECT p.fyear, p.portfolio, count(*) AS n, avg(accruals) AS mean_accruals, count(held) AS n_held, avg(held) AS mean_return
  FROM ranked p LEFT JOIN held h ON p.permno = h.permno AND p.fyear = h.fyear
  GROUP BY p.fyear, p.portfolio
)
SELECT *, max(CASE WHEN portfolio = 1 THEN mean_return END) OVER (PARTITION BY fyear)
        - max(CASE WHEN portfolio = 10 THEN mean_return END) OVER (PARTITION BY fyear) AS hedge_return
FROM grouped"""

ANNOUNCEMENT_RETURN_STUDY_SQL = f"""WITH {forecasts_sql.PANEL_CTE},
{DAILY_MEANS_CTE},
days AS (SELECT "date", row_number() OVER (ORDER BY "date") AS k FROM (SELECT DISTINCT "date" FROM daily_returns WHERE "date" IS NOT NULL)),
abnormal AS (
  SELECT m.permno, d.k, m.r - avg(m.r) OVER (PARTITION BY m."date") AS ar FROM means m JOIN days d ON m."date" = d."date"
),
happened AS (
  SELECT *, CASE WHEN actual > consensus THEN 'good' WHEN actual < consensus THEN 'bad' ELSE 'none' END AS news
  FROM (SELECT DISTINCT permno, datadate, anndats, actual, consensus FROM fpanel WHERE actual IS NOT NULL AND consensus IS NOT NULL)
),
placed AS (
  SELECT h.permno, h.news, z.k0 FROM happened h
  JOIN (SELECT a.anndats, min(d.k) AS k0 FROM (SELECT DISTINCT anndats FROM happened) a JOIN days d ON d."date" >= a.anndats GROUP BY a.anndats) z
    ON h.anndats = z.anndats
),
grouped AS (
  SELECT p.news, CAST(a.k - p.k0 AS INTEGER) AS day, count(*) AS n, avg(a.ar) AS mean_ar
  FROM placed p JOIN abnormal a ON p.permno = a.permno AND a.k BETWEEN p.k0 - 60 AND p.k0 + 60 GROUP BY ALL
)
SELECT *, sum(mean_ar) OVER (PARTITION BY news ORDER BY day) AS car FROM grouped"""
