"""Statistical-package files (Stata ``.dta``) as Spark sources and sinks.

Export writes one file per Arrow batch of every partition, in parallel on the
executors, and returns a manifest of file paths and row counts; no panel is
ever pulled into one process.  Ingest distributes the file paths and has each
task read its files in chunks with pandas, so file count and size only change
how many tasks run.

Files are written and read through the file system that their path names
(local or mounted disks, HDFS, and the object stores PyArrow knows); a path on
any other is refused before a task starts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = "path string, rows bigint"


# File systems that tasks can open, by the scheme Spark knows them under.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI for the tasks' file system; an error for a
    scheme that they can't open."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    scheme = hpath.toUri().getScheme()
    if scheme is None:
        hpath = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath)
        scheme = hpath.toUri().getScheme()
    if scheme not in ARROW_SCHEMES:
        raise ValueError(f"statistics-package files can't be kept on {scheme}: {path}")
    rest = hpath.toString()[len(scheme) + 1:]
    return f"{ARROW_SCHEMES[scheme]}:{rest if rest.startswith('//') else '//' + rest}"


def _writer(out_dir: str, prefix: str, name: str, run: str, dates: list[str], bools: list[str], strings: list[str]):
    """The per-partition export function.  It is self-contained (imports and
    helpers inside) so executors need nothing but pandas to run it."""

    def write(batches):
        import io as _io
        import uuid as _uuid

        import pandas as _pd
        from pyarrow.fs import FileSystem as _FileSystem
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        store, folder = _FileSystem.from_uri(out_dir)
        store.create_dir(folder, recursive=True)
        for i, pdf in enumerate(batches):
            if pdf.empty:
                continue
            frame = pdf.copy()
            convert = {}
            for c in dates:
                frame[c] = _pd.to_datetime(frame[c])
                convert[c] = "td"
            for c in bools:
                frame[c] = frame[c].astype("float64")
            for c in strings:
                frame[c] = frame[c].astype(object).where(frame[c].notna(), "")
            file = f"{name}-{run}-{pid:05d}-{i:04d}.dta"
            tmp = f"{folder}/{file}.tmp-{_uuid.uuid4().hex[:6]}"
            content = _io.BytesIO()
            frame.to_stata(content, write_index=False, convert_dates=convert, version=118)
            with store.open_output_stream(tmp) as out:
                out.write(content.getbuffer())
            store.move(tmp, f"{folder}/{file}")
            yield _pd.DataFrame({"path": [prefix + file], "rows": [len(pdf)]})

    return write


def export_stat_shards(df: DataFrame, out_dir: str, name: str = "part") -> DataFrame:
    """Write ``df`` as Stata files under ``out_dir``; return the manifest.

    Each task writes its Arrow batches (at most
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows each) to uniquely
    named temporary files and renames them into place, so a retried task
    replaces its own output and memory per task stays bounded.  Strings are
    written with empty text for missing values (the format has no missing
    string).  The manifest, one row ``(path, rows)`` per shard, is itself
    written by the executors as Parquet under ``out_dir/_manifest`` (that
    write runs the export, exactly once) and returned as a scan, so the
    driver never holds it, however many shards there are.
    """
    schema = df.schema
    dates = [f.name for f in schema.fields if isinstance(f.dataType, T.DateType)]
    bools = [f.name for f in schema.fields if isinstance(f.dataType, T.BooleanType)]
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    write = _writer(shared_uri(df.sparkSession, out_dir), f"{out_dir.removeprefix('file:').rstrip('/')}/", name, uuid.uuid4().hex[:8], dates, bools, strings)
    manifest_path = f"{out_dir.rstrip('/')}/_manifest"
    df.mapInPandas(write, MANIFEST_SCHEMA).write.mode("errorifexists").parquet(manifest_path)
    return df.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)


def _reader(fields: list[tuple[str, str]], chunk_rows: int):
    """The per-partition ingest function (self-contained, like the writer).
    ``fields`` lists (column, kind) with kind one of date, int, long,
    double, string or other."""

    def read(batches):
        import numpy as _np
        import pandas as _pd
        from pyarrow.fs import FileSystem as _FileSystem

        def coerce(pdf):
            out = {}
            for name, kind in fields:
                col = pdf[name] if name in pdf.columns else _pd.Series([None] * len(pdf))
                if kind == "date":
                    days = _pd.to_datetime(col, errors="coerce")
                    out[name] = days.dt.date.astype(object).where(days.notna(), None)
                elif kind in ("int", "long"):
                    number = _pd.Series(_np.trunc(_pd.to_numeric(col, errors="coerce").astype("float64")))
                    out[name] = number.astype("Int64" if kind == "long" else "Int32")
                elif kind == "double":
                    out[name] = _pd.to_numeric(col, errors="coerce").astype("float64")
                elif kind == "string":
                    text = col.astype(object)
                    out[name] = text.where(text.notna() & (text != ""), None)
                else:
                    out[name] = col
            return _pd.DataFrame(out)

        for pdf in batches:
            for uri in pdf["path"]:
                store, path = _FileSystem.from_uri(uri)
                with store.open_input_file(path) as file, \
                        _pd.read_stata(file, chunksize=chunk_rows, convert_categoricals=False) as chunks:
                    yield from map(coerce, chunks)

    return read


def _kind(t: T.DataType) -> str:
    if isinstance(t, T.DateType):
        return "date"
    if isinstance(t, T.LongType):
        return "long"
    if isinstance(t, (T.IntegerType, T.ShortType)):
        return "int"
    if isinstance(t, T.DoubleType):
        return "double"
    if isinstance(t, T.StringType):
        return "string"
    return "other"


def ingest_stat_files(spark: SparkSession, path: str, schema: str | T.StructType,
                      pattern: str = "*.dta", chunk_rows: int = 50_000) -> DataFrame:
    """Load every Stata file under ``path`` into one table of ``schema``.

    Only file paths travel through Spark (the binary content column is
    pruned); each task opens its files and reads them ``chunk_rows`` rows at
    a time.  Empty text is read as missing, the inverse of the export.
    """
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    own = shared_uri(spark, path).split(":")[0]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("path"))
    # Spark lists full paths; tasks open them under their file system's own scheme.
    rest = F.expr("substr(path, instr(path, ':') + 1)")
    rest = F.when(F.startswith(rest, F.lit("//")), rest).otherwise(F.concat(F.lit("//"), rest))
    files = files.select(F.concat(F.lit(own + ":"), rest).alias("path"))
    n_files = max(1, files.count())
    files = files.repartition(n_files, "path")
    read = _reader([(f.name, _kind(f.dataType)) for f in struct.fields], chunk_rows)
    return files.mapInPandas(read, struct)


def stat_date(value) -> dt.date | None:
    """A Stata daily date (days since 1960-01-01) as a date."""
    if value is None:
        return None
    return dt.date(1960, 1, 1) + dt.timedelta(days=int(value))


def manifest_total(manifest: DataFrame) -> int:
    return int(manifest.agg(F.sum("rows")).collect()[0][0] or 0)
