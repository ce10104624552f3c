"""Sources and sinks: statistical-package shards, labels, table reports,
clustered copies and JDBC options."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from firmlens.plans.daily import DAILY_COLUMNS, clustered_daily_copy, security_date_slice, security_date_summary
from firmlens.sources.catalog import (
    column_labels,
    describe_table,
    label_columns,
    layout_partitions,
    save_clustered,
    save_table,
)
from firmlens.sources.jdbc import jdbc_read_options
from firmlens.sources.statfiles import export_stat_shards, ingest_stat_files
from firmlens.sources.tables import SCHEMAS, open_library, read_source


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stat_shards_round_trip_with_odd_values(spark):
    schema = "k bigint, d date, s string, x double, i int, b boolean"
    rows = [(1, dt.date(2018, 1, 3), "a", 1.5, 3, True), (2, None, None, None, None, None),
            (3, dt.date(1960, 1, 1), "long text " * 20, -0.0, -7, False)] * 4000
    df = spark.createDataFrame(rows, schema).repartition(3)
    out = tempfile.mkdtemp(prefix="dta-")
    manifest = export_stat_shards(df, out, "odd")
    assert sum(r["rows"] for r in manifest.collect()) == df.count()
    assert all(os.path.exists(r["path"]) for r in manifest.collect())
    back = ingest_stat_files(spark, out, "k bigint, d date, s string, x double, i int")
    expect = df.select("k", "d", F.when(F.col("s") == "", None).otherwise(F.col("s")).alias("s"), "x", "i")
    assert same_rows(back, expect)


def test_labels_survive_storage(spark):
    df = spark.createDataFrame([(1, "x")], "fyear int, conm string")
    lab = label_columns(df, {"fyear": "Fiscal year"}, {"fyear": "4."})
    name = "labelled_probe"
    saved = save_table(lab, name)
    assert column_labels(saved)["fyear"] == {"label": "Fiscal year", "format": "4."}
    report = {r["column_name"]: r for r in describe_table(saved).collect()}
    assert report["fyear"]["label"] == "Fiscal year" and report["conm"]["label"] is None
    assert report["fyear"]["position"] == 1 and report["fyear"]["rows"] == 1


def test_table_report_of_daily_file(spark, sf001):
    daily = read_source(spark, sf001, "daily_returns")
    rep = describe_table(daily).collect()
    assert [r["column_name"] for r in rep] == sorted(DAILY_COLUMNS)
    by_name = {r["column_name"]: r for r in rep}
    assert by_name["cusip"]["position"] == 1 and by_name["retx"]["position"] == 20
    assert by_name["permno"]["type"] == "bigint" and by_name["date"]["type"] == "date"
    assert len({r["rows"] for r in rep}) == 1


def test_clustered_copy_answers_lookups_like_source(spark, sf001):
    daily = read_source(spark, sf001, "daily_returns")
    plain, clustered = clustered_daily_copy(spark, daily, tempfile.mkdtemp(prefix="daily-"))
    assert same_rows(clustered.select(*DAILY_COLUMNS), daily)
    for permno, lo, hi in [(77, "2001-01-01", "2001-03-31"), (1010003, "1980-01-01", "2018-12-31")]:
        a = security_date_slice(daily, permno, lo, hi)
        assert same_rows(security_date_slice(clustered, permno, lo, hi), a)
        assert same_rows(security_date_slice(plain, permno, lo, hi), a)
        got = {r["variable"]: r for r in security_date_summary(clustered, permno, lo, hi).collect()}
        for r in security_date_summary(daily, permno, lo, hi).collect():
            g = got[r["variable"]]
            assert g["n"] == r["n"] and g["min"] == r["min"] and g["max"] == r["max"]
            # Sums over a different row order may differ in the last bits.
            for k in ("mean", "sd"):
                assert (g[k] is None) == (r[k] is None)
                if r[k] is not None:
                    assert abs(g[k] - r[k]) <= 1e-12 * max(1.0, abs(r[k]))
    plan = security_date_slice(clustered)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(permno), IsNotNull(date), EqualTo(permno,77)" in plan


def test_library_views(spark, sf001):
    lib = open_library(spark, sf001)
    assert "daily_returns" in lib.names()
    lib.register_views(["industry_ranges"], prefix="lib_")
    assert spark.sql("SELECT count(*) FROM lib_industry_ranges").collect()[0][0] == 49
    assert set(SCHEMAS) <= set(lib.names())


def test_jdbc_options_partitioned_query():
    opts = jdbc_read_options("jdbc:example://host/db", query="SELECT * FROM t WHERE x > 1",
                             partition_column="id", lower_bound=0, upper_bound=100, num_partitions=4,
                             options={"user": "u"})
    assert opts["dbtable"].startswith("(SELECT") and "query" not in opts
    assert (opts["numPartitions"], opts["user"]) == ("4", "u")
    with pytest.raises(ValueError):
        jdbc_read_options("jdbc:x", table="t", query="q")
    with pytest.raises(ValueError):
        jdbc_read_options("jdbc:x", table="t", partition_column="id")


def test_layout_partitions_follow_input_splits(spark):
    # Many small files read with a small split size give more input splits
    # than shuffle partitions; a rewrite must keep at least that many.
    out = os.path.join(tempfile.mkdtemp(prefix="layout-"), "t")
    spark.range(0, 40_000).repartition(24).write.parquet(out)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = spark.read.parquet(out)
        splits = df.rdd.getNumPartitions()
        assert splits > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert layout_partitions(df) == splits
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_clustered_copy_job_saves_both_tables(spark, sf001):
    from firmlens.plans.daily import clustered_daily_copy_job

    clustered = clustered_daily_copy_job(spark, sf001, "copy_plain_t", "copy_clustered_t")
    daily = read_source(spark, sf001, "daily_returns")
    assert clustered.count() == daily.count()
    expect = security_date_slice(daily).collect()
    for name in ("copy_plain_t", "copy_clustered_t"):
        assert sorted(security_date_slice(spark.table(name)).collect()) == sorted(expect)


def test_dollar_forecast_error_is_exported(spark, sf001):
    from firmlens.plans.forecasts import dollar_forecast_error_job

    out = tempfile.mkdtemp(prefix="fe-export-")
    errors = dollar_forecast_error_job(spark, sf001, out_dir=out)
    runs = os.listdir(out)
    assert len(runs) == 1
    manifest = spark.read.parquet(os.path.join(out, runs[0], "_manifest"))
    assert manifest.agg(F.sum("rows")).collect()[0][0] == errors.count()
    back = ingest_stat_files(spark, os.path.join(out, runs[0]),
                             "permno bigint, datadate date, datadate_p1 date, anndats date, fe double, "
                             "fe_p1 double")
    assert back.count() == errors.count()


def test_bucketed_tables_join_without_shuffle(spark):
    left = spark.range(0, 2_000).select((F.col("id") % 97).alias("permno"), F.col("id").alias("a"))
    right = spark.range(0, 500).select((F.col("id") % 97).alias("permno"), F.col("id").alias("b"))
    lt = save_clustered(left, "bucketed_left_t", ["permno"], buckets=4)
    rt = save_clustered(right, "bucketed_right_t", ["permno"], buckets=4)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lt.join(rt, "permno")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == left.join(right, "permno").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_forecast_export_round_trip(spark, sf001):
    from firmlens.plans.exports import forecast_errors_frame, forecast_panel_export_job

    out = tempfile.mkdtemp(prefix="fc-export-")
    manifest = forecast_panel_export_job(spark, sf001, out_dir=out)
    frame = forecast_errors_frame(spark, sf001)
    assert manifest.agg(F.sum("rows")).collect()[0][0] == frame.count()
    runs = os.listdir(out)
    back = ingest_stat_files(spark, os.path.join(out, runs[0]),
                             "permno bigint, datadate date, anndats date, actual double, consensus double, "
                             "ibesshrout double, fe double, datadate_p1 date, fe_p1 double, check_p1 double")
    # Booleans travel as numbers (1/0), missing stays missing.
    expect = frame.withColumn("check_p1", F.col("check_p1").cast("double"))
    assert back.count() == expect.count()
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0


def test_checkpoint_dir_reads_the_session_setting(spark):
    from firmlens.session import checkpoint_dir

    assert checkpoint_dir(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir")


def test_checkpoint_dir_on_a_cluster_needs_the_setting():
    from types import SimpleNamespace

    from firmlens.session import checkpoint_dir

    # A stand-in session whose master is a cluster and which names no checkpoint folder.
    conf = SimpleNamespace(get=lambda key, default=None: default)
    sc = SimpleNamespace(master="spark://cluster:7077", getConf=lambda: conf, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=sc, conf=conf)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)


def test_interleaved_layout_serves_lookups_by_either_key(spark, tmp_path):
    """Files whose statistics rule a lookup out, by security and by day."""
    import pyarrow.parquet as pq

    days = spark.range(300).select(F.expr("date_add(date'2000-01-01', cast(id as int))").alias("date"))
    df = spark.range(200).select(F.col("id").alias("permno")).crossJoin(days)
    df = df.union(df.where("permno = 7")).union(df.where("permno = 3").withColumn("permno", F.lit(None).cast("bigint")))
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        saved = save_clustered(df, "interleaved_copy", ["permno", "date"], interleaved=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert saved.count() == df.count() and saved.exceptAll(df).count() == 0
    files = [f.removeprefix("file:") for f in saved.inputFiles()]
    for column, value in ((0, 100), (1, dt.date(2000, 6, 1))):
        stats = [pq.ParquetFile("/" + f.lstrip("/")).metadata.row_group(0).column(column).statistics for f in files]
        met = sum(s.has_min_max and s.min <= value <= s.max for s in stats)
        assert len(files) >= 32 and 1 <= met <= len(files) / 3
