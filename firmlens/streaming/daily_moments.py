"""Per-security return moments kept current while daily files arrive.

A Structured Streaming aggregation over the daily file source.  There is no
watermark: a late row for an old date is simply another input row, so it
updates its security's figures and nothing is dropped for lateness.  The
aggregation state and the source offsets live in the query's checkpoint, so a
stopped and restarted query resumes where it left off without counting a file
twice.  Each micro-batch writes the complete current result, replacing the
previous one, so re-running a batch after a failure leaves the same table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.util import null_if_nan
from firmlens.session import file_version, is_directory, scratch_path
from firmlens.sources.tables import SCHEMAS, table_path

MOMENT_COLUMNS = ["permno", "n_rows", "n", "mean_ret", "sd_ret", "min_ret", "max_ret", "first_date", "last_date"]


def moments_of(stream: DataFrame) -> DataFrame:
    """The per-security moments aggregation (valid on a stream or a batch)."""
    ret = null_if_nan("ret")
    return stream.groupBy("permno").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(ret).alias("n"), F.avg(ret).alias("mean_ret"),
        F.stddev_samp(ret).alias("sd_ret"), F.min(ret).alias("min_ret"), F.max(ret).alias("max_ret"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


# Files per micro-batch: each batch rewrites the complete per-security
# result, so batches should be large (about a hundred GB of daily files
# at the usual file size) rather than one file each.
FILES_PER_BATCH = 1000


def run_daily_moments(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                      files_per_batch: int = FILES_PER_BATCH, schema: str | None = None,
                      file_pattern: str | None = None) -> DataFrame:
    """Process every daily file now available under ``source`` and return
    the current result read back from ``result_path``.

    ``files_per_batch`` splits the arrival into micro-batches in file order.
    Run it again after more files arrive (or after a stop) to bring the
    result up to date.
    """
    reader = (spark.readStream.format("parquet").schema(schema or SCHEMAS["daily_returns"])
              .option("maxFilesPerTrigger", files_per_batch))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    stream = reader.load(source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*MOMENT_COLUMNS).write.mode("overwrite").parquet(result_path)

    query = (moments_of(stream).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(publish)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.parquet(result_path)


def daily_moments_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the daily file of a source folder into running moments.

    A table stored as a folder of files streams file by file; a table
    stored as one file is picked out of its folder by name.  State and result
    live under the session's shared scratch folder, keyed by the source, so
    repeated runs on the same source resume rather than recount.  A table of
    one file is counted anew when the file has been rewritten; files of a
    folder must not change once they have arrived.
    """
    source = table_path(base_dir, "daily_returns")
    key = hashlib.sha1(file_version(spark, source).encode()).hexdigest()[:12]
    root = scratch_path(spark, f"daily_moments-{key}")
    if is_directory(spark, source):
        folder, pattern = source, None
    else:
        folder, pattern = os.path.dirname(source), os.path.basename(source)
    return run_daily_moments(spark, folder, os.path.join(root, "result"), os.path.join(root, "checkpoint"),
                             file_pattern=pattern)
