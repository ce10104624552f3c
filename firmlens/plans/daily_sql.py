"""Reference SQL (DuckDB dialect) for the daily security file jobs."""

from __future__ import annotations

from firmlens.plans.fundamentals_sql import PANEL_CTES

_RET = "CASE WHEN isnan(ret) THEN NULL ELSE ret END"

SLICE_CTE = f"""slice AS (
  SELECT permno, "date", {_RET} AS ret FROM daily_returns
  WHERE permno = 77 AND "date" BETWEEN DATE '2018-01-03' AND DATE '2018-01-05'
)"""

SECURITY_DATE_SLICE_SQL = f"WITH {SLICE_CTE}\nSELECT * FROM slice"


def _moments(name: str, expr: str) -> str:
    return (f"SELECT '{name}' AS variable, count({expr}) AS n, avg({expr}) AS mean, "
            f"stddev_samp({expr}) AS sd, min({expr}) AS min, max({expr}) AS max FROM slice")


SECURITY_DATE_SUMMARY_SQL = f"""WITH {SLICE_CTE}
{_moments('permno', 'CAST(permno AS DOUBLE)')}
UNION ALL {_moments('date', 'CAST("date" - DATE ' + "'1960-01-01'" + ' AS DOUBLE)')}
UNION ALL {_moments('ret', 'ret')}"""

SECURITY_RETURN_MOMENTS_SQL = f"""SELECT permno, count(*) AS n_rows, count({_RET}) AS n, avg({_RET}) AS mean_ret,
       stddev_samp({_RET}) AS sd_ret, min({_RET}) AS min_ret, max({_RET}) AS max_ret,
       min("date") AS first_date, max("date") AS last_date
FROM daily_returns GROUP BY permno"""

DISTINCT_SECURITIES_SQL = """SELECT count(*) AS n_rows, count(DISTINCT permno) AS n_permno,
       count(DISTINCT "date") AS n_dates FROM daily_returns"""

# Fiscal-window moments per distinct (permno, period end) of the panel.
WINDOW_MOMENTS_CTES = f"""{PANEL_CTES},
keys AS (SELECT DISTINCT permno, datadate FROM panel WHERE permno IS NOT NULL),
m AS (
  SELECT k.permno, k.datadate, count(d.ret) AS n, avg(d.ret) AS mean_ret, stddev_samp(d.ret) AS sd_ret
  FROM keys k
  LEFT JOIN (SELECT permno, "date", {_RET} AS ret FROM daily_returns) d
    ON d.permno = k.permno AND d."date" > k.datadate - INTERVAL 1 YEAR AND d."date" <= k.datadate
  GROUP BY k.permno, k.datadate
)"""

FIRM_YEAR_RETURN_MOMENTS_SQL = f"""WITH {WINDOW_MOMENTS_CTES}
SELECT p.gvkey, p.permno, p.datadate, p.fyear, CAST(m.n AS BIGINT) AS n, m.mean_ret,
       CASE WHEN m.n >= 2 THEN m.sd_ret END AS sd_ret
FROM panel p JOIN m ON p.permno = m.permno AND p.datadate = m.datadate"""

# Every panel column with the fiscal-window moments.
FIRM_YEAR_PANEL_WITH_RETURNS_SQL = f"""WITH {WINDOW_MOMENTS_CTES}
SELECT p.*, CAST(m.n AS BIGINT) AS n, m.mean_ret, CASE WHEN m.n >= 2 THEN m.sd_ret END AS sd_ret
FROM panel p JOIN m ON p.permno = m.permno AND p.datadate = m.datadate"""

# Exact per-security quartiles, interpolated between neighbouring order statistics.
SECURITY_RETURN_QUARTILES_EXACT_SQL = f"""SELECT permno, count(r) AS n, quantile_cont(r, 0.25) AS q1,
       quantile_cont(r, 0.5) AS median, quantile_cont(r, 0.75) AS q3
FROM (SELECT permno, {_RET} AS r FROM daily_returns) WHERE r IS NOT NULL GROUP BY permno"""

DAILY_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i} AS position, '{c}' AS column_name, count(v) AS n, count(*) - count(v) AS n_missing,
       count(DISTINCT v) AS n_distinct, avg(v) AS mean, min(v) AS min, max(v) AS max
FROM (SELECT CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM daily_returns)"""
    for i, c in enumerate(["bidlo", "askhi", "ret", "bid", "ask", "retx", "prc", "vol"], 1))
