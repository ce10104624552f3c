"""Identifier groups and abnormal accruals against plain versions."""

from __future__ import annotations

import os

import numpy as np
import pytest

from firmlens.plans import abnormal, identifier_groups
from firmlens.plans.fundamentals import fundamentals_panel_frame
from firmlens.sources.catalog import recent_reports
from firmlens.sources.tables import read_source
from tests.conftest import source_dirs


@pytest.mark.parametrize("base", source_dirs(), ids=os.path.basename)
def test_identifier_groups_equal_a_plain_search(spark, base):
    table = lambda name: [r.asDict() for r in read_source(spark, base, name).collect()]
    names, ties = table("security_names"), set()
    for r in table("permno_links"):
        if r["usedflag"] == 1 and r["linkprim"] in ("P", "C"):
            ties.add((("firm", r["gvkey"]), ("security", r["lpermno"])))
    for r in table("analyst_ids"):
        ties |= {(("ticker", r["ticker"]), ("security", n["permno"])) for n in names if r["cusip"] and n["ncusip"] == r["cusip"]}
    ties |= {(("ticker", r["ticker"]), ("security", r["permno"])) for r in table("ticker_scores") if r["score"] <= 1}
    ties |= {(("firm", r["gvkey"]), ("regulator", r["cik"])) for r in table("firm_annual")}
    near = {}
    for a, b in ties:
        if a[1] is not None and b[1] is not None:
            a, b = (a[0], str(a[1])), (b[0], str(b[1]))
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expect, seen = set(), set()
    for start in sorted(near):
        if start not in seen:
            group, todo = {start}, [start]
            while todo:
                more = near[todo.pop()] - group
                group |= more
                todo += more
            seen |= group
            counts = [sum(k == kind for k, _ in group) for kind in ("firm", "security", "ticker", "regulator")]
            expect |= {(*node, ":".join(start), *counts) for node in group}
    got = identifier_groups.identifier_groups_job(spark, base).collect()
    assert len(got) == len(expect) and {tuple(r) for r in got} == expect
    assert recent_reports("identifier groups with several firms")[-1][1]["groups"] == len({e[2] for e in expect if e[3] > 1})


@pytest.mark.parametrize("base", source_dirs(), ids=os.path.basename)
def test_abnormal_accruals_are_residuals_of_each_industry_year(spark, base):
    got = abnormal.abnormal_accruals_job(spark, base).toPandas()
    panel = fundamentals_panel_frame(spark, base).select(*abnormal.FIRM_YEAR).distinct().toPandas()
    earlier = panel[["gvkey", "fyear", "sale"]].assign(fyear=panel["fyear"] + 1)
    pairs = panel[panel["oancf"].notna()].merge(earlier, on=["gvkey", "fyear"], suffixes=("", "_m1"))
    pairs["accruals"] = (pairs["ib"] - pairs["oancf"]) / pairs["at"]
    assert len(got) == len(pairs)
    for key, own in pairs.groupby(["fyear", "ffic12"]):
        found = got[(got["fyear"] == key[0]) & (got["ffic12"] == key[1])]
        assert (found["n"] == len(own)).all()
        if len(own) < abnormal.LEAST_PAIRS:
            assert found["abnormal"].isna().all()
            continue
        x = np.column_stack([np.ones(len(own)), 1 / own["at"], (own["sale"] - own["sale_m1"]) / own["at"]])
        x = x / np.abs(x).max(0)
        left = own["accruals"] - x @ np.linalg.lstsq(x, own["accruals"], rcond=None)[0]
        assert np.allclose(np.sort(found["abnormal"]), np.sort(left), atol=1e-9)
