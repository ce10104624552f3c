"""Each job against its reference SQL, on sf0.01 and the odd-rows folder.

Sorting differences are ignored: results are compared as multisets, floating
values with a relative tolerance.
"""

from __future__ import annotations

import pytest

from firmlens.plans import daily, daily_sql
from tests.compare import compare, duckdb_over
from tests.conftest import source_dirs


@pytest.mark.parametrize("base", source_dirs(), ids=lambda p: p.rstrip("/").split("/")[-1])
def test_window_moments_shuffle_path_matches_reference_sql(spark, base):
    # The broadcast bound set to zero forces the per-day shuffle join.
    from firmlens.plans.fundamentals import fundamentals_panel_frame
    from firmlens.sources.tables import read_source

    panel = fundamentals_panel_frame(spark, base, staged=True)
    got = daily.with_fiscal_window_moments(panel, read_source(spark, base, "daily_returns"),
                                           ["gvkey", "permno", "datadate", "fyear"], broadcast_rows=0)
    ok, why = compare(got, duckdb_over(base), daily_sql.FIRM_YEAR_RETURN_MOMENTS_SQL)
    assert ok, why
