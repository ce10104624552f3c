"""Reference SQL (DuckDB dialect) for the audit of identifier links."""

from __future__ import annotations

from firmlens.plans.links_audit import LINKS


def _figures(source: str, target: str) -> str:
    (table, column), (other, wanted) = source.split("."), target.split(".")
    text = f"rtrim(CAST({column} AS VARCHAR))"
    if source == "enforcement_releases.cik":
        text = f"CASE WHEN {column} IS NULL THEN NULL WHEN length({text}) > 10 THEN 'number ' || {text} ELSE lpad({text}, 10, '0') END"
    held = f"(SELECT rtrim(CAST({wanted} AS VARCHAR)) FROM {other} WHERE {wanted} IS NOT NULL)"
    return f"""SELECT '{source}' AS source, '{target}' AS target, count(*) AS n_rows, count(*) - count(id) AS n_missing,
  count(CASE WHEN id NOT IN {held} THEN 1 END) AS n_unmatched, count(DISTINCT id) AS n_ids,
  count(DISTINCT CASE WHEN id NOT IN {held} THEN id END) AS n_ids_unmatched
FROM (SELECT {text} AS id FROM {table})"""


SOURCE_LINK_AUDIT_SQL = "\nUNION ALL ".join(_figures(*link) for link in LINKS)
