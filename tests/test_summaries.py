"""Stored summaries and staged tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from firmlens.plans import forecasts, spans
from firmlens.session import entry_names, scratch_path
from firmlens.sources.catalog import stage_table, staging
from firmlens.sources.tables import open_library, read_source


def test_spans_of_years_count_each_security_once(spark, sf001):
    daily = read_source(spark, sf001, "daily_returns")
    got = spans.securities_by_year_span(spans.save_year_summaries(daily, "year_summaries_all")).collect()
    rows = daily.select("permno", F.year("date").alias("year")).toPandas()
    years = sorted(set(rows["year"]))
    assert len(got) == len(years) * (len(years) + 1) // 2
    for r in got:
        own = rows[rows["year"].between(r["first_year"], r["last_year"])]
        assert r["n_rows"] == len(own)
        assert abs(r["n_securities"] - own["permno"].nunique()) <= max(1, 0.05 * own["permno"].nunique())


def test_a_changed_year_changes_only_its_spans(spark):
    rows = [(p, dt.date(y, 3, 1)) for y in (2001, 2002, 2004) for p in range(y - 1990)]
    daily = spark.createDataFrame(rows, "permno long, date date")
    table = "year_summaries_changed"
    before = {(r["first_year"], r["last_year"]): tuple(r)[2:] for r in spans.securities_by_year_span(spans.save_year_summaries(daily, table)).collect()}
    changed = spark.createDataFrame([(99, dt.date(2002, 1, 1)), (98, dt.date(2002, 1, 2)), (98, dt.date(2002, 1, 2)), (1, dt.date(2004, 1, 1))], "permno long, date date")
    after = {(r["first_year"], r["last_year"]): tuple(r)[2:] for r in spans.securities_by_year_span(spans.replace_year_summary(changed, 2002, table)).collect()}
    assert before[2001, 2001] == (11, 11) and before[2001, 2004] == (37, 14)
    assert after[2002, 2002] == (3, 2) and after[2001, 2004] == (28, 16)
    assert {k for k in before if before[k] != after[k]} == {(2001, 2002), (2002, 2002), (2002, 2004), (2001, 2004)}
    emptied = spans.securities_by_year_span(spans.replace_year_summary(changed, 2001, table))
    assert sorted(r["first_year"] for r in emptied.collect()) == [2002, 2002, 2004]


def test_library_lists_tables_by_name(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "b.parquet"))
    spark.range(2).write.parquet(str(tmp_path / "a.parquet"))
    (tmp_path / "notes.txt").write_text("no table")
    library = open_library(spark, f"file://{tmp_path}")
    assert library.names() == ["a", "b"] and library["b"].count() == 3


def test_staged_tables_go_with_their_block(spark, sf001):
    kept = stage_table(spark.range(5), "kept")
    before = entry_names(spark, scratch_path(spark, "stage"))
    with staging(spark):
        rows = forecasts.forecast_panel_attrition_job(spark, sf001).count()
        with staging(spark):
            inner = stage_table(spark.range(3), "inner")
            assert inner.count() == 3
        assert len(entry_names(spark, scratch_path(spark, "stage"))) > len(before)
    assert rows == 5 and kept.count() == 5
    assert entry_names(spark, scratch_path(spark, "stage")) == before
