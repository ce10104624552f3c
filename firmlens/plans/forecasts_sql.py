"""Reference SQL (DuckDB dialect) for the analyst forecast panel jobs."""

from __future__ import annotations


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _month_index(d: str) -> str:
    return f"(year({d}) * 12 + month({d}))"


SHARED_CTE = """id_pairs AS (SELECT DISTINCT ticker, cusip FROM analyst_ids),
multi AS (SELECT cusip FROM id_pairs GROUP BY cusip HAVING count(*) > 1),
shared AS (SELECT p.ticker, p.cusip FROM id_pairs p JOIN multi m ON p.cusip IS NOT DISTINCT FROM m.cusip)"""

BRIDGE_CTE = f"""{SHARED_CTE},
bridge AS (
  SELECT DISTINCT p.ticker, n.permno, n.namedt, n.nameenddt
  FROM id_pairs p JOIN security_names n ON p.cusip = n.ncusip
  WHERE NOT EXISTS (SELECT 1 FROM shared s WHERE s.cusip IS NOT DISTINCT FROM p.cusip)
)"""

LINK_STAGES_CTE = """d AS (SELECT DISTINCT permno, ticker, score FROM ticker_scores WHERE score <= 1),
m1 AS (SELECT * FROM d WHERE score = (SELECT min(score) FROM d d2 WHERE d2.permno = d.permno)),
s1 AS (SELECT * FROM m1 WHERE permno IN (SELECT permno FROM m1 GROUP BY permno HAVING count(*) = 1)),
m2 AS (SELECT * FROM s1 WHERE score = (SELECT min(score) FROM s1 s2 WHERE s2.ticker = s1.ticker)),
s2 AS (SELECT * FROM m2 WHERE ticker IN (SELECT ticker FROM m2 GROUP BY ticker HAVING count(*) = 1))"""

ANNUAL_CTE = f"""annual AS (
  SELECT ticker, anndats, {_nan_null('actual')} AS actual, {_nan_null('surpmean')} AS consensus,
         CASE WHEN pmon BETWEEN 1 AND 12 THEN last_day(make_date(pyear, pmon, 1)) END AS datadate
  FROM eps_surprises WHERE measure = 'EPS' AND fiscalp = 'ANN' AND usfirm = 1
)"""

_M = f"({_month_index('e.anndats')} - {_month_index('c.prdays')})"
_D = "(day(e.anndats) - day(c.prdays))"
AGE_OK = (f"(CASE WHEN {_D} < 0 THEN ({_M} - 1) * 30 + {_D} + day(last_day(c.prdays)) "
          f"ELSE {_M} * 30 + {_D} END) < 60")

ASOF_CTE = f"""{ANNUAL_CTE},
counts AS (SELECT DISTINCT ticker, prdays, {_nan_null('shout')} AS shout FROM share_counts),
ann_keys AS (SELECT DISTINCT ticker, anndats FROM annual WHERE anndats IS NOT NULL),
cnt_cand AS (
  SELECT e.ticker, e.anndats, c.prdays
  FROM ann_keys e JOIN (SELECT DISTINCT ticker, prdays FROM counts) c ON e.ticker = c.ticker
  WHERE c.prdays < e.anndats AND {AGE_OK}
),
latest_cnt AS (SELECT ticker, anndats, max(prdays) AS prdays FROM cnt_cand GROUP BY ticker, anndats),
with_shares AS (
  SELECT a.ticker, a.anndats, c.shout AS ibesshrout, a.actual, a.consensus, a.datadate
  FROM annual a
  JOIN latest_cnt l ON a.ticker = l.ticker AND a.anndats = l.anndats
  JOIN counts c ON c.ticker = l.ticker AND c.prdays = l.prdays
)"""

PANEL_CTE = f"""{ASOF_CTE},
{BRIDGE_CTE},
fpanel AS (
  SELECT b.permno, a.datadate, a.anndats, a.actual, a.consensus, a.ibesshrout, b.namedt, b.nameenddt
  FROM with_shares a JOIN bridge b ON a.ticker = b.ticker
  WHERE year(a.anndats) BETWEEN 1993 AND 2018 AND b.permno IS NOT NULL
    AND a.anndats >= b.namedt AND a.anndats < b.nameenddt
)"""

SCORED_CTE = f"""{ANNUAL_CTE},
{LINK_STAGES_CTE},
ev2 AS (SELECT a.*, k.permno FROM annual a JOIN s2 k ON a.ticker = k.ticker),
pairs2 AS (
  SELECT e.permno, e.datadate, e.anndats, e.actual, e.consensus, c.prdays,
         {_nan_null('c.shout')} AS ibesshrout
  FROM ev2 e JOIN share_counts c ON e.ticker = c.ticker
  WHERE c.prdays < e.anndats AND {_M} BETWEEN 0 AND 1
),
atmax AS (
  SELECT * EXCLUDE (mx) FROM (
    SELECT p.*, max(prdays) OVER (PARTITION BY permno, datadate) AS mx FROM pairs2 p) WHERE prdays = mx
),
scored AS (
  SELECT permno, datadate, anndats, actual, consensus, ibesshrout FROM (
    SELECT a.*, row_number() OVER (PARTITION BY permno, datadate
      ORDER BY anndats NULLS FIRST, actual NULLS FIRST, consensus NULLS FIRST, ibesshrout NULLS FIRST) AS rn
    FROM atmax a) WHERE rn = 1 AND year(anndats) BETWEEN 1993 AND 2018
)"""

SHARED_CUSIPS_SQL = f"WITH {SHARED_CTE}\nSELECT ticker, cusip FROM shared"

IDENTIFIER_BRIDGE_SQL = f"WITH {BRIDGE_CTE}\nSELECT * FROM bridge"

ONE_TO_ONE_LINKS_SQL = f"WITH {LINK_STAGES_CTE}\nSELECT permno, ticker, score FROM s2"

TICKER_LINK_ATTRITION_SQL = f"""WITH {LINK_STAGES_CTE}
SELECT 1 AS pass_no, 'distinct_best' AS pass, CAST(count(*) AS BIGINT) AS "rows" FROM d
UNION ALL SELECT 2, 'min_per_permno', count(*) FROM m1
UNION ALL SELECT 3, 'single_per_permno', count(*) FROM s1
UNION ALL SELECT 4, 'min_per_ticker', count(*) FROM m2
UNION ALL SELECT 5, 'single_per_ticker', count(*) FROM s2"""

ANNUAL_EPS_CONSENSUS_SQL = f"WITH {ANNUAL_CTE}\nSELECT * FROM annual"

ASOF_SHARE_COUNTS_SQL = f"WITH {ASOF_CTE}\nSELECT * FROM with_shares"

ASOF_SHARE_COUNTS_CALENDAR_SQL = f"""WITH {ANNUAL_CTE},
ann_keys AS (SELECT DISTINCT ticker, anndats FROM annual WHERE anndats IS NOT NULL),
cnt_cand AS (
  SELECT e.ticker, e.anndats, c.prdays FROM ann_keys e JOIN share_counts c ON e.ticker = c.ticker
  WHERE c.prdays < e.anndats AND {_M} BETWEEN 0 AND 1
),
latest_cnt AS (SELECT ticker, anndats, max(prdays) AS prdays FROM cnt_cand GROUP BY ticker, anndats)
SELECT DISTINCT a.ticker, a.anndats, {_nan_null('c.shout')} AS ibesshrout, a.actual, a.consensus, a.datadate
FROM annual a
JOIN latest_cnt l ON a.ticker = l.ticker AND a.anndats = l.anndats
JOIN share_counts c ON c.ticker = l.ticker AND c.prdays = l.prdays"""

FORECAST_PANEL_SQL = f"WITH {PANEL_CTE}\nSELECT * FROM fpanel"

FORECAST_PANEL_DUPLICATES_SQL = f"""WITH {PANEL_CTE}
SELECT permno, datadate, count(*) AS n FROM fpanel GROUP BY permno, datadate HAVING count(*) > 1"""

FORECAST_PANEL_ATTRITION_SQL = f"""WITH {PANEL_CTE}
SELECT 1 AS stage_no, 'input' AS stage, CAST(count(*) AS BIGINT) AS "rows" FROM eps_surprises
UNION ALL SELECT 2, 'annual_eps', count(*) FROM annual
UNION ALL SELECT 3, 'with_shares', count(*) FROM with_shares
UNION ALL SELECT 4, 'in_years', count(*) FROM with_shares WHERE year(anndats) BETWEEN 1993 AND 2018
UNION ALL SELECT 5, 'panel', count(*) FROM fpanel"""

FORECAST_PANEL_SCORED_SQL = f"WITH {SCORED_CTE}\nSELECT * FROM scored"

# Next-period values over distinct periods of an entity: a repeated period
# has a same-period next row (no next-year check passes); otherwise the next
# period's first row by announcement date supplies the values.
DOLLAR_ERROR_CTE = f"""{PANEL_CTE},
fe AS (SELECT *, (actual - consensus) * ibesshrout AS fe FROM fpanel),
fe_per AS (
  SELECT permno, datadate, n, fe FROM (
    SELECT permno, datadate, fe, count(*) OVER (PARTITION BY permno, datadate) AS n,
           row_number() OVER (PARTITION BY permno, datadate ORDER BY anndats NULLS FIRST, fe NULLS FIRST) AS rn
    FROM fe WHERE datadate IS NOT NULL) WHERE rn = 1
),
fe_nb AS (
  SELECT permno, datadate, n,
         lead(datadate) OVER (PARTITION BY permno ORDER BY datadate) AS dd1,
         lead(fe) OVER (PARTITION BY permno ORDER BY datadate) AS fe1
  FROM fe_per
),
fe_info AS (
  SELECT permno, datadate,
         CASE WHEN n > 1 THEN datadate ELSE dd1 END AS datadate_p1,
         CASE WHEN n > 1 THEN FALSE ELSE year(dd1) = year(datadate) + 1 END AS check_p1,
         fe1
  FROM fe_nb
),
dfe AS (
  SELECT f.permno, f.datadate, i.datadate_p1, f.anndats, f.fe,
         CASE WHEN i.check_p1 THEN i.fe1 END AS fe_p1, i.check_p1
  FROM fe f LEFT JOIN fe_info i ON f.permno = i.permno AND f.datadate = i.datadate
)"""

DOLLAR_FORECAST_ERROR_SQL = f"WITH {DOLLAR_ERROR_CTE}\nSELECT * FROM dfe"
