"""Writing results: saved tables, clustered copies, labels and table reports."""

from __future__ import annotations

import json
import logging
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.session import remove_folder, scratch_path

log = logging.getLogger("firmlens")

# Metadata keys under which column labels and display formats are stored.
LABEL_KEY = "label"
FORMAT_KEY = "format"


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
               mode: str = "overwrite") -> DataFrame:
    """Replace a permanent catalog table and return a scan of it."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


# Folders of intermediate tables written inside the innermost ``staging`` block.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged folders", default=None)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that the block writes when it ends.

    Jobs return lazy frames that may still read such tables, so write or
    collect their results inside the block.  Without it, intermediate tables
    stay in the scratch folder until whoever owns that cleans it.
    """
    folders: list[str] = []
    before = _STAGED.set(folders)
    try:
        yield
    finally:
        _STAGED.reset(before)
        for path in folders:
            remove_folder(spark, path)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate once to the shared scratch folder and return a
    scan of it.

    Cuts the lineage (a lost executor re-reads the files rather than
    recomputing the plan) and lets every later branch read the result with
    column pruning and filter pushdown instead of re-running it.  Each call
    writes a fresh folder; :func:`staging` removes those of a block.
    """
    path = scratch_path(df.sparkSession, f"stage/{name}-{uuid.uuid4().hex[:12]}")
    folders = _STAGED.get()
    if folders is not None:
        folders.append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_clustered(df: DataFrame, name: str, keys: list[str], buckets: int | None = None,
                   mode: str = "overwrite", interleaved: bool = False) -> DataFrame:
    """Save a table laid out for lookups and joins on ``keys``.

    Rows are range-partitioned and sorted on the keys, so each file covers a
    narrow key range and Parquet min/max statistics let a lookup skip most
    row groups.  With ``interleaved`` they follow a space-filling curve over
    the keys (numbers or dates) instead, and lookups by any one of them skip
    most row groups, not only those that name the first.  With ``buckets`` the
    table is also bucketed and sorted by the first key, so joins on it need no
    shuffle.
    """
    spark = df.sparkSession
    n_parts = buckets or layout_partitions(df)
    order = [*([curve_place(df, keys)] if interleaved else []), *keys]
    laid = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    writer = laid.write.mode(mode).format("parquet")
    if buckets:
        writer = writer.bucketBy(buckets, keys[0]).sortBy(*keys)
    writer.saveAsTable(name)
    return spark.table(name)


def curve_place(df: DataFrame, keys: list[str], bits: int = 6) -> Column:
    """Place of a row on a curve that keeps rows close in every key together.

    Each key's values are dealt into ``2**bits`` cells of about as many rows,
    by one sketch of ``df``; the bits of the cells' numbers are then taken in
    turn, the highest first.  Nulls come before all values.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(k, shares, 2000).alias(k) for k in keys]).first()

    def cell(key: str, bounds: list, first: int) -> Column:
        """Number of the bounds, in ascending order, that a value reaches."""
        if not bounds:
            return F.lit(first)
        half = len(bounds) // 2
        return F.when(F.col(key) >= F.lit(bounds[half]), cell(key, bounds[half + 1 :], first + half + 1)).otherwise(cell(key, bounds[:half], first))

    place = F.lit(0).cast("bigint")
    for i, key in enumerate(keys):
        own = cell(key, cuts[key] or [], 0)
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(own, bit).bitwiseAND(1).cast("bigint"), bit * len(keys) + len(keys) - 1 - i)
    return place


def layout_partitions(df: DataFrame) -> int:
    """Output partitions for rewriting ``df``: at least the session's shuffle
    partitions, and at least as many as its input has splits
    (``spark.sql.files.maxPartitionBytes``), so output files stay near that
    size however large the table grows.

    No job runs: the splits of a plain scan are planned, and for a frame with
    exchanges they are estimated from the sizes of the files behind it.
    """
    spark, execution = df.sparkSession, df._jdf.queryExecution()
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not execution.executedPlan().toString().startswith("AdaptiveSparkPlan"):
        return max(least, df.rdd.getNumPartitions())
    leaves = execution.optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    known = sum(s for s in sizes if s < 1 << 60)  # larger: Spark doesn't know
    split = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    return max(least, -(-known // split))


def write_clustered_files(df: DataFrame, path: str, keys: list[str], n_parts: int | None = None) -> None:
    """Write Parquet files range-partitioned and sorted on ``keys``; by
    default with :func:`layout_partitions` partitions."""
    n_parts = n_parts or layout_partitions(df)
    (df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(path))


def rewrite_table(df: DataFrame, path: str, exprs: dict[str, Column]) -> None:
    """Copy a whole table with columns recomputed, keeping column order."""
    out = df.withColumns(exprs).select(*df.columns)
    out.write.mode("overwrite").parquet(path)


def label_columns(df: DataFrame, labels: dict[str, str] | None = None,
                  formats: dict[str, str] | None = None) -> DataFrame:
    """Attach labels and display formats as column metadata.

    Spark stores column metadata in the Parquet schema, so labels survive
    writing and reading back.
    """
    labels = labels or {}
    formats = formats or {}
    exprs = {}
    for c in df.columns:
        if c in labels or c in formats:
            meta = dict(df.schema[c].metadata)
            if c in labels:
                meta[LABEL_KEY] = labels[c]
            if c in formats:
                meta[FORMAT_KEY] = formats[c]
            exprs[c] = F.col(c).alias(c, metadata=meta)
    return df.withColumns(exprs) if exprs else df


def column_labels(df: DataFrame) -> dict[str, dict]:
    """Labels and formats stored on the columns of a frame."""
    out = {}
    for f in df.schema.fields:
        meta = {k: f.metadata[k] for k in (LABEL_KEY, FORMAT_KEY) if k in f.metadata}
        if meta:
            out[f.name] = meta
    return out


def describe_table(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """One row per column, ordered by lower-case name: position in the stored
    schema (1-based), name, Spark SQL type, total rows and stored label.

    The row count is a distributed count unless given.
    """
    spark: SparkSession = df.sparkSession
    n = df.count() if row_count is None else row_count
    rows = []
    for pos, f in enumerate(df.schema.fields, start=1):
        rows.append((f.name.lower(), pos, f.dataType.simpleString(), int(n), f.metadata.get(LABEL_KEY)))
    rows.sort(key=lambda r: r[0])
    schema = T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("type", T.StringType()), T.StructField("rows", T.LongType()),
        T.StructField("label", T.StringType())])
    return spark.createDataFrame(rows, schema)


def table_size_bytes(df: DataFrame) -> int:
    """Total size of the files behind a file-based frame."""
    sizes = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s")) \
        .distinct().agg(F.sum("s")).collect()[0][0]
    return int(sizes or 0)


# What job steps have reported, newest last.
_REPORTS: deque[tuple[str, dict]] = deque(maxlen=1000)


def report(label: str, df: DataFrame | None = None, **figures) -> None:
    """Keep and log a figure about a job step (row counts, duplicate keys,
    columns); :func:`recent_reports` returns them."""
    payload = dict(figures)
    if df is not None:
        payload.setdefault("columns", df.columns)
    _REPORTS.append((label, payload))
    log.info("%s %s", label, json.dumps(payload, default=str))


def recent_reports(label: str | None = None) -> list[tuple[str, dict]]:
    """(label, figures) of the last thousand reports of this process, newest
    last; only those of one ``label`` if given."""
    return [r for r in _REPORTS if label is None or r[0] == label]
