"""Reference SQL (DuckDB dialect) for first against current figures."""

from __future__ import annotations

from firmlens.plans.events_sql import RESTATED_CTE
from firmlens.plans.fundamentals_sql import SCREENED_CTE


def _known(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"


REPORTED_FIGURE_REVISIONS_SQL = f"""WITH {SCREENED_CTE},
{RESTATED_CTE},
earliest AS (SELECT DISTINCT gvkey, datadate, fyear, "at", sale, ib FROM screened),
latest AS (
  SELECT gvkey, datadate, {_known('"at"')} AS "at", {_known('sale')} AS sale, {_known('ib')} AS ib FROM firm_annual
  WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C' AND curcd = 'USD'
),
noticed AS (SELECT DISTINCT gvkey, datadate FROM restated)
SELECT f.gvkey, f.datadate, f.fyear, f."at" AS at_first, n."at" AS at_now, f.sale AS sale_first, n.sale AS sale_now,
       f.ib AS ib_first, n.ib AS ib_now,
       CASE WHEN n.gvkey IS NULL THEN 'missing' WHEN f."at" = n."at" AND f.sale = n.sale AND f.ib = n.ib THEN 'same' ELSE 'revised' END AS status,
       (n.ib - f.ib) / f."at" AS income_change,
       CASE WHEN r.gvkey IS NOT NULL THEN 1 WHEN f.fyear BETWEEN 1999 AND 2012 THEN 0 END AS restated
FROM earliest f LEFT JOIN latest n ON f.gvkey = n.gvkey AND f.datadate = n.datadate
LEFT JOIN noticed r ON f.gvkey = r.gvkey AND f.datadate = r.datadate"""
