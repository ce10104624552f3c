"""Reference SQL (DuckDB dialect) for the fundamentals panel jobs.

Each constant states, as plain SQL over the source tables registered as
views under their own names, what the matching job returns.  The tests run
both and compare them.
"""

from __future__ import annotations

from firmlens.functions.industry import INDUSTRY12_RANGES


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


STANDARD = ("datafmt = 'STD' AND popsrc = 'D' AND consol = 'C' AND curcd = 'USD' AND indfmt = 'INDL'")

SCREENED_CTE = f"""screened AS (
  SELECT gvkey, datadate, fyear, "at", sale, ib,
         {_nan_null('oancf')} AS oancf, {_nan_null('xrd')} AS xrd, {_nan_null('csho')} AS csho
  FROM firm_annual_raw
  WHERE {STANDARD}
    AND fyear BETWEEN 1980 AND 2017
    AND "at" > 0 AND NOT isnan("at") AND sale > 0 AND NOT isnan(sale)
    AND ib IS NOT NULL AND NOT isnan(ib)
)"""

LATEST_CTE = """latest AS (
  SELECT s.* FROM screened s
  JOIN (SELECT gvkey, fyear, max(datadate) AS md FROM screened GROUP BY gvkey, fyear) m
    ON s.gvkey = m.gvkey AND s.fyear = m.fyear AND s.datadate = m.md
)"""

LINKED_CTE = """linked AS (
  SELECT l.gvkey, l.datadate, l.fyear, l."at", l.sale, l.ib, l.oancf, l.xrd, l.csho,
         k.lpermno AS permno, k.linkdt, k.linkenddt
  FROM latest l JOIN permno_links k ON l.gvkey = k.gvkey
  WHERE k.usedflag = 1 AND k.linkprim IN ('P', 'C')
    AND (k.linkdt IS NULL OR k.linkdt <= l.datadate)
    AND (k.linkenddt IS NULL OR l.datadate <= k.linkenddt)
)"""

LOOKUP_CTE = f"""lookup AS (
  SELECT c.gvkey, c.sic, r.ff_ind_short_desc
  FROM (SELECT gvkey, max(sich) AS sic FROM firm_annual
        WHERE {STANDARD} AND sich IS NOT NULL GROUP BY gvkey) c
  JOIN industry_ranges r ON c.sic BETWEEN r.sic_min AND r.sic_max
)"""

PANEL_CTE = """dups AS (
  SELECT permno, fyear FROM linked WHERE permno IS NOT NULL GROUP BY permno, fyear HAVING count(*) > 1
),
panel AS (
  SELECT k.gvkey, k.datadate, k.fyear, k."at", k.sale, k.ib, k.oancf, k.xrd, k.csho,
         k.permno, k.linkdt, k.linkenddt, coalesce(lk.ff_ind_short_desc, 'Other') AS ffic12
  FROM linked k LEFT JOIN lookup lk ON k.gvkey = lk.gvkey
  WHERE NOT EXISTS (SELECT 1 FROM dups d WHERE d.permno = k.permno AND d.fyear = k.fyear)
)"""

# The whole fundamentals panel as common table expressions.
PANEL_CTES = ",\n".join([SCREENED_CTE, LATEST_CTE, LINKED_CTE, LOOKUP_CTE, PANEL_CTE])

SCREEN_FUNDAMENTALS_SQL = f"WITH {SCREENED_CTE}\nSELECT * FROM screened"

LATEST_PERIOD_END_SQL = f"WITH {SCREENED_CTE},\n{LATEST_CTE}\nSELECT * FROM latest"

LINKED_FUNDAMENTALS_SQL = f"WITH {SCREENED_CTE},\n{LATEST_CTE},\n{LINKED_CTE}\nSELECT * FROM linked"

DUPLICATE_FIRM_YEARS_SQL = f"""WITH {SCREENED_CTE},\n{LATEST_CTE},\n{LINKED_CTE}
SELECT permno, fyear, count(*) AS n FROM linked GROUP BY permno, fyear HAVING count(*) > 1"""

FIRM_INDUSTRY_LOOKUP_SQL = f"WITH {LOOKUP_CTE}\nSELECT * FROM lookup"

FUNDAMENTALS_PANEL_SQL = f"WITH {PANEL_CTES}\nSELECT * FROM panel"

FUNDAMENTALS_ATTRITION_SQL = f"""WITH {PANEL_CTES},
counts AS (
  SELECT 1 AS stage_no, 'input' AS stage, (SELECT count(*) FROM firm_annual_raw) AS n
  UNION ALL SELECT 2, 'screened', (SELECT count(*) FROM screened)
  UNION ALL SELECT 3, 'latest', (SELECT count(*) FROM latest)
  UNION ALL SELECT 4, 'linked', (SELECT count(*) FROM linked)
  UNION ALL SELECT 5, 'panel', (SELECT count(*) FROM panel)
)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(n AS BIGINT) AS "rows",
       CAST(lag(n) OVER (ORDER BY stage_no) - n AS BIGINT) AS lost
FROM counts"""

LINK_COVERAGE_BY_YEAR_SQL = f"""WITH {PANEL_CTES},
flagged AS (
  SELECT l.fyear, EXISTS (
    SELECT 1 FROM permno_links k
    WHERE k.gvkey = l.gvkey AND k.usedflag = 1 AND k.linkprim IN ('P', 'C')
      AND (k.linkdt IS NULL OR k.linkdt <= l.datadate)
      AND (k.linkenddt IS NULL OR l.datadate <= k.linkenddt)) AS has_link
  FROM latest l
),
a AS (SELECT fyear, count(*) AS n_firm_years, count(*) FILTER (WHERE has_link) AS n_linked
      FROM flagged GROUP BY fyear),
p AS (SELECT fyear, count(*) AS n_panel FROM panel GROUP BY fyear)
SELECT a.fyear, CAST(a.n_firm_years AS BIGINT) AS n_firm_years, CAST(a.n_linked AS BIGINT) AS n_linked,
       CAST(coalesce(p.n_panel, 0) AS BIGINT) AS n_panel,
       CAST(a.n_linked AS DOUBLE) / a.n_firm_years AS share_linked
FROM a LEFT JOIN p ON a.fyear = p.fyear"""


def industry12_case(code: str) -> str:
    """SQL CASE expression of the twelve-industry classification."""
    parts = []
    for label, ranges in INDUSTRY12_RANGES.items():
        cond = " OR ".join(f"{code} BETWEEN {lo} AND {hi}" for lo, hi in ranges)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE WHEN {code} IS NULL THEN NULL {' '.join(parts)} ELSE 'OTHER' END"


INDUSTRY12_LABELS_SQL = f"SELECT gvkey, datadate, sich, {industry12_case('sich')} AS ffic12 FROM firm_annual"

ENRICHED_FIRST_CTES = f"""{SCREENED_CTE},
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY gvkey, datadate
      ORDER BY fyear NULLS FIRST, "at" NULLS FIRST, sale NULLS FIRST, ib NULLS FIRST,
               oancf NULLS FIRST, xrd NULLS FIRST, csho NULLS FIRST) AS rn
    FROM screened s) WHERE rn = 1
),
latest1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.*, row_number() OVER (PARTITION BY gvkey, fyear ORDER BY datadate DESC) AS rn FROM one o
  ) WHERE rn = 1
),
typed AS (
  SELECT l.*, k.lpermno AS permno
  FROM latest1 l JOIN permno_links k ON l.gvkey = k.gvkey
  WHERE k.usedflag = 1 AND k.linkprim IN ('P', 'C') AND k.linktype IN ('LU', 'LC', 'LD', 'LN', 'LS', 'LX')
    AND (k.linkdt IS NULL OR k.linkdt <= l.datadate)
    AND (l.datadate <= k.linkenddt OR (k.linkenddt IS NULL AND k.linkenddt_tag = 'E'))
),
firstsy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, row_number() OVER (PARTITION BY permno, fyear ORDER BY gvkey, datadate) AS rn FROM typed t
  ) WHERE rn = 1
)"""

ENRICHED_FIRST_PER_SECURITY_YEAR_SQL = f"""WITH {ENRICHED_FIRST_CTES}
SELECT gvkey, permno, fyear, datadate, "at", sale, ib FROM firstsy"""

ENRICHED_INDUSTRY12_SQL = f"""WITH {ENRICHED_FIRST_CTES},
sic AS (
  SELECT f.gvkey, max(a.sich) AS sic
  FROM firstsy f JOIN firm_annual a
    ON f.gvkey = a.gvkey AND f.datadate = a.datadate AND f.fyear = a.fyear
  WHERE a.indfmt = 'INDL' AND a.datafmt = 'STD' AND a.popsrc = 'D' AND a.consol = 'C'
    AND a."at" > 0 AND NOT isnan(a."at") AND a.ib IS NOT NULL AND NOT isnan(a.ib)
  GROUP BY f.gvkey
)
SELECT gvkey, sic, {industry12_case('sic')} AS ffic12 FROM sic"""

FIRM_YEAR_NEIGHBOURS_SQL = f"""WITH {PANEL_CTES}
SELECT *, fyear = fyear_m1 + 1 AS check_m1, fyear = fyear_p1 - 1 AS check_p1
FROM (SELECT gvkey, permno, datadate, fyear, ib, "at",
             lag(fyear) OVER w AS fyear_m1, lag(ib) OVER w AS ib_m1, lag("at") OVER w AS at_m1,
             lead(fyear) OVER w AS fyear_p1, lead(ib) OVER w AS ib_p1, lead("at") OVER w AS at_p1
      FROM panel WINDOW w AS (PARTITION BY gvkey ORDER BY fyear, datadate, permno NULLS FIRST, ib, "at"))"""

FUNDAMENTALS_PANEL_RECONCILIATION_SQL = f"""WITH a AS (
  SELECT permno, fyear, gvkey, datadate FROM (WITH {PANEL_CTES} SELECT * FROM panel) WHERE permno IS NOT NULL
),
b AS (
  SELECT permno, fyear, gvkey, datadate FROM ({ENRICHED_FIRST_PER_SECURITY_YEAR_SQL}) WHERE permno IS NOT NULL
)
SELECT coalesce(a.permno, b.permno) AS permno, coalesce(a.fyear, b.fyear) AS fyear,
       CASE WHEN b.permno IS NULL THEN 'only_a' WHEN a.permno IS NULL THEN 'only_b'
            WHEN a.gvkey = b.gvkey AND a.datadate = b.datadate THEN 'same' ELSE 'differs' END AS status,
       a.gvkey AS gvkey_a, a.datadate AS datadate_a, b.gvkey AS gvkey_b, b.datadate AS datadate_b
FROM a FULL JOIN b ON a.permno = b.permno AND a.fyear = b.fyear"""

# A period begins at a link whose eve no other link of the pair covers.
MERGED_LINK_PERIODS_SQL = """WITH k AS (
  SELECT gvkey, lpermno AS permno, coalesce(linkdt, DATE '0001-01-01') AS a, coalesce(linkenddt, DATE '9999-12-30') AS b
  FROM permno_links WHERE usedflag = 1 AND linkprim IN ('P', 'C') AND lpermno IS NOT NULL
),
kept AS (SELECT * FROM k WHERE a <= b),
begun AS (
  SELECT DISTINCT gvkey, permno, a AS first_day FROM kept x WHERE NOT EXISTS (
    SELECT 1 FROM kept y WHERE y.gvkey = x.gvkey AND y.permno = x.permno AND y.a < x.a AND y.b >= x.a - 1)
),
placed AS (
  SELECT x.gvkey, x.permno, max(s.first_day) AS first_day, x.b
  FROM (SELECT *, row_number() OVER () AS i FROM kept) x
  JOIN begun s ON s.gvkey = x.gvkey AND s.permno = x.permno AND s.first_day <= x.a GROUP BY x.i, x.gvkey, x.permno, x.b
)
SELECT gvkey, permno, nullif(first_day, DATE '0001-01-01') AS first_day, nullif(max(b), DATE '9999-12-30') AS last_day,
       count(*) AS n_links
FROM placed GROUP BY gvkey, permno, placed.first_day"""
