"""Streaming moments and incremental panel maintenance: batches, restarts,
replaced batches and late rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmlens.plans.daily import security_return_moments
from firmlens.plans.fundamentals import fundamentals_panel_frame
from firmlens.sources.tables import read_source
from firmlens.streaming.daily_moments import daily_moments_stream_job, run_daily_moments
from firmlens.streaming.incremental_panel import IncrementalPanel


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_moments_with_restart_and_late_files(spark, sf001):
    daily = read_source(spark, sf001, "daily_returns")
    work = tempfile.mkdtemp(prefix="stream-")
    src, res, ck = (os.path.join(work, x) for x in ("src", "res", "ck"))
    # Arriving files: three slices by date, then the rows of the earliest
    # dates again as a late file (repeats count, as in the file itself).
    slices = [daily.where(F.col("date") < "1995-01-01"),
              daily.where((F.col("date") >= "1995-01-01") & (F.col("date") < "2010-01-01")),
              daily.where(F.col("date") >= "2010-01-01")]
    late = daily.where(F.col("date") < "1985-01-01")
    for i, part in enumerate(slices[:2]):
        part.coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    # One file per micro-batch here, so state carries across batches.
    first = run_daily_moments(spark, src + "/*", res, ck, files_per_batch=1)
    assert same_rows(first, security_return_moments(slices[0].unionByName(slices[1])))
    # A restart after more files arrived counts only the new ones.
    slices[2].coalesce(1).write.parquet(os.path.join(src, "part2"))
    late.coalesce(1).write.parquet(os.path.join(src, "part3"))
    second = run_daily_moments(spark, src + "/*", res, ck)
    expect = security_return_moments(daily.unionByName(late))
    assert second.count() == expect.count()
    got = {r["permno"]: r for r in second.collect()}
    for r in expect.collect():
        g = got[r["permno"]]
        assert (g["n_rows"], g["n"], g["first_date"], g["last_date"]) == (r["n_rows"], r["n"], r["first_date"],
                                                                          r["last_date"])
        if r["mean_ret"] is not None:
            assert abs(g["mean_ret"] - r["mean_ret"]) <= 1e-12 + 1e-9 * abs(r["mean_ret"])
    # Running again with nothing new leaves the result unchanged.
    third = run_daily_moments(spark, src + "/*", res, ck)
    assert same_rows(third, second)


def year_batches(raw, width: int):
    """Arriving batches for the test: the raw rows cut into runs of
    ``width`` fiscal years from 1980, plus the rows outside or without a year."""
    out = [(f"fy{y}", raw.where(F.col("fyear").between(y, y + width - 1))) for y in range(1980, 2020, width)]
    out.append(("other", raw.where(F.col("fyear").isNull() | ~F.col("fyear").between(1980, 2019))))
    return out


def test_incremental_panel_equals_rebuild(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = read_source(spark, base, "firm_annual_raw")
    inc = IncrementalPanel(spark, tempfile.mkdtemp(prefix="inc-"), read_source(spark, base, "firm_annual"),
                           read_source(spark, base, "permno_links"), read_source(spark, base, "industry_ranges"))
    batches = year_batches(raw, width=7)
    # Apply half, "stop", then a fresh object resumes with all batches.
    for bid, rows in batches[: len(batches) // 2]:
        assert inc.apply_batch(bid, rows)
    inc2 = IncrementalPanel(spark, inc.root, inc.firm_annual, inc.links, inc.ranges)
    applied = [inc2.apply_batch(bid, rows) for bid, rows in batches]
    assert applied[: len(batches) // 2] == [False] * (len(batches) // 2)
    full = fundamentals_panel_frame(spark, base)
    assert same_rows(inc2.panel(), full)
    # Replacing a batch with the same content changes nothing.
    assert not inc2.apply_batch(batches[0][0], batches[0][1])
    # Replacing a batch with less content, then restoring it.
    bid, rows = batches[3]
    inc2.apply_batch(bid, rows.where(F.col("gvkey") > "0"))
    smaller = raw.where(~(F.col("fyear").between(1980 + 21, 1980 + 27)) | (F.col("gvkey") > "0"))
    from firmlens.plans.fundamentals import fundamentals_stages
    expect_small = fundamentals_stages(smaller, inc.firm_annual, inc.links, inc.ranges).panel
    assert same_rows(inc2.panel(), expect_small)
    inc2.apply_batch(bid, rows)
    assert same_rows(inc2.panel(), full)


def test_interrupted_replacement_leaves_no_stale_year(spark, sf0001, monkeypatch):
    raw = read_source(spark, sf0001, "firm_annual_raw").where(F.col("fyear").between(1999, 2002))
    args = [read_source(spark, sf0001, n) for n in ("firm_annual", "permno_links", "industry_ranges")]
    inc = IncrementalPanel(spark, tempfile.mkdtemp(prefix="inc-"), *args)
    inc.apply_batch("a", raw)
    fewer = raw.where("fyear < 2001")
    with monkeypatch.context() as m:
        m.setattr(IncrementalPanel, "_rebuild_years", lambda self, years: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            inc.apply_batch("a", fewer)
    again = IncrementalPanel(spark, inc.root, *args)
    assert again.apply_batch("a", fewer)
    from firmlens.plans.fundamentals import fundamentals_stages
    assert same_rows(again.panel(), fundamentals_stages(fewer, *args).panel)


def test_rewritten_daily_file_is_counted_anew(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="rewritten-")
    path = os.path.join(folder, "daily_returns.parquet")
    table = pq.read_table(os.path.join(sf0001, "daily_returns.parquet"))
    for rows in (table.slice(0, 500), table.slice(0, 900)):
        pq.write_table(rows, path)
        assert daily_moments_stream_job(spark, folder).agg(F.sum("n_rows")).first()[0] == len(rows)
