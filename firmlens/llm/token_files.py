"""Token files: the ids of all documents as one compact, ordered sequence.

A token folder holds Parquet files whose rows are *segments*: runs of whole
documents in ascending order of their id, packed by Simple-8b.  A segment
names its documents, how many ids each has, and the word at which each block
of numbers begins, so it can be read by itself.  ``shard`` numbers the
segments' tasks in order, and ``before`` counts the ids of a shard's earlier
segments; ids before a document are those of earlier shards, these, and those
of earlier documents in its own segment.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.llm import simple8b
from firmlens.llm.chunks import text_slices
from firmlens.llm.tokenization import encode_array

SEGMENT_SCHEMA = (
    "shard int, segment int, before long, n_tokens long, doc_ids array<bigint>, doc_tokens array<bigint>, block_words array<int>, words binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode every whole text and write the token folder ``path``.

    ``end_id`` closes each document.  A null text counts as empty and leaves
    just the end.  Documents are ordered by id, those without one first;
    repeated rows are all kept, next to each other.  Texts are exchanged by
    ranges of the id once and encoded where they are written.
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in text_slices(batch, 1):
                ids, offsets = encode_array(part.column(1), tokenizer_file, end_id)
                words, begins = simple8b.pack(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard], pa.int32()),
                        pa.array([segment], pa.int32()),
                        pa.array([before], pa.int64()),
                        pa.array([len(ids)], pa.int64()),
                        pa.ListArray.from_arrays([0, len(part)], part.column(0)),
                        pa.ListArray.from_arrays([0, len(part)], pa.array(np.diff(offsets), pa.int64())),
                        pa.ListArray.from_arrays([0, len(begins)], pa.array(begins, pa.int32())),
                        pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    ],
                    names=["shard", "segment", "before", "n_tokens", "doc_ids", "doc_tokens", "block_words", "words"],
                )
                segment, before = segment + 1, before + len(ids)

    rows.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments with ``start``, the number of ids before each.  Only the
    shards' totals are exchanged, one row for each task that wrote."""
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("shard_start"))
    return files.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("before"))


def _read(spark: SparkSession, path: str, last: str, make) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                counts = batch["doc_tokens"][i].values.to_numpy()
                begins = batch["block_words"][i].values.to_numpy(zero_copy_only=False)
                ids = simple8b.unpack(np.frombuffer(batch["words"][i].as_buffer(), "<u8"), begins, int(counts.sum())).astype("<u4")
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, pa.array(ends - counts + batch["start"][i].as_py()), pa.array(counts), make(ids, np.append(0, ends))],
                    names=["doc_id", "start", "n_tokens", last.split()[0]],
                )

    columns = ["start", "doc_ids", "doc_tokens", "block_words", "words"]
    return _segments(spark, path).select(columns).mapInArrow(run, f"doc_id bigint, start bigint, n_tokens bigint, {last}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start, n_tokens and ``ids``."""

    def lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int64()))

    return _read(spark, path, "ids array<bigint>", lists)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start, n_tokens and ``ids_crc32``,
    the unsigned CRC-32 of the ids as little-endian 32-bit numbers."""

    def sums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        raw = memoryview(ids).cast("B")
        return pa.array([zlib.crc32(raw[a * 4 : b * 4]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())

    return _read(spark, path, "ids_crc32 bigint", sums)
