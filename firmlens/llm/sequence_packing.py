"""Pack documents into as few token sequences of fixed capacity as possible.

Only the number of pieces of each length matters for how sequences are filled,
so a plan is made from that histogram, whose size is the capacity and doesn't
follow the input.  Pieces above a third of the capacity fit at most twice into
a sequence and are matched greedily, the longest with the longest partner that
fits; shorter pieces then go, longest first, into the tightest gaps.  The plan
names ranges of pieces of one length; each piece finds its place by its rank
among its equals, which is counted in parts, so no length is gathered in one
task however common it is.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.llm.chunks import text_slices
from firmlens.llm.storage import staged
from firmlens.llm.tokenization import encode_array, piece_table

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
SLICE_BYTES = 2 << 20  # text encoded at once in a task


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, doc_id: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most
    ``capacity``: only longer documents are cut, and only their first piece
    may be shorter.  A null text counts as empty and leaves just the end.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids_crc32 (of the ids as little-endian 32-bit numbers).
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encode_array(part.column(1), tokenizer_file, end_id)
        sizes = np.diff(offsets)
        pieces = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), pieces)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = sizes - (pieces - 1) * capacity
        begin = np.where(number == 0, 0, first[row] + (number - 1) * capacity)
        length = np.where(number == 0, first[row], capacity)
        raw = memoryview(ids.astype("<u4")).cast("B")
        at = (offsets[row] + begin) * 4
        crc = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
        return pa.RecordBatch.from_arrays(
            [part.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(begin, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
            names=["doc_id", "piece", "start", "length", "ids_crc32"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            table = piece_table(tokenizer_file)
            yield from map(cut, text_slices(batch, 1, SLICE_BYTES))
        if table:
            table.clear()  # the worker stays for other work, which needs the memory

    return rows.mapInArrow(run, PIECE_SCHEMA)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, from their numbers.

    Returns ranges (length, first_rank, n, sequence_id, offset, per_sequence):
    the i-th piece of the range goes to sequence ``sequence_id + i //
    per_sequence``, at ``offset + length * (i % per_sequence)``.
    """
    left = {k: v for k, v in counts.items() if v}
    used = dict.fromkeys(left, 0)
    plan = []

    def put(length: int, n: int, sequence: int, offset: int, per: int = 1) -> None:
        plan.append((length, used[length], n, sequence, offset, per))
        used[length] += n
        left[length] -= n
        if not left[length]:
            del left[length]
            order.pop(bisect.bisect_left(order, length))

    # Large pieces: groups of sequences (gap, first sequence, number of sequences).
    sequences, groups = 0, []
    order = sorted(k for k in left if 3 * k > capacity)
    while order:
        big = order[-1]
        at = bisect.bisect_right(order, capacity - big) - 1
        partner = order[at] if at >= 0 else None
        if partner == big:
            pairs = left[big] // 2
            if pairs:
                put(big, 2 * pairs, sequences, 0, 2)
                groups.append((capacity - 2 * big, sequences, pairs))
                sequences += pairs
                continue
            partner = order[at - 1] if at > 0 else None
        n = min(left[big], left[partner]) if partner is not None else left[big]
        put(big, n, sequences, 0)
        if partner is not None:
            put(partner, n, sequences, big)
        groups.append((capacity - big - (partner or 0), sequences, n))
        sequences += n

    # Small pieces: longest first, each into the tightest gap that takes it.
    order = sorted(left)
    groups.sort()
    while order:
        length = order[-1]
        at = bisect.bisect_left(groups, (length, -1, -1))
        if at == len(groups):
            per = capacity // length
            n = -(-left[length] // per)
            groups.append((capacity, sequences, n))
            sequences += n
        gap, first, n = groups.pop(at)
        per = gap // length
        if left[length] < per:  # a last sequence takes what is left
            take, full, rest = left[length], 1, gap - left[length] * length
            per = take
        else:
            full = min(n, left[length] // per)
            take, rest = full * per, gap % length
        put(length, take, first, capacity - gap, per)
        if rest:
            bisect.insort(groups, (rest, first, full))
        if full < n:
            bisect.insort(groups, (gap, first + full, n - full))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, per_part: int = 1000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` ids.

    ``pieces`` has the columns that ``tokenized_pieces`` returns and is read
    more than once.  Pieces of one length are ranked in parts of about
    ``per_part``.  No pieces give no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most one row per length
    parts = spark.createDataFrame([(k, -(-n // per_part)) for k, n in counts.items()], "length long, parts long")
    dealt = pieces.join(F.broadcast(parts), "length")  # at most ``capacity`` rows
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "parts")).drop("parts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = dealt.withColumn("rank", rank).join(sizes, ["length", "part"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))

    plan = np.array(sorted(packing_plan(counts, capacity)), np.int64).reshape(-1, 6)
    most = max(counts.values(), default=0) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] * most + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, _, sequence, offset, per = plan[np.searchsorted(keys, length * most + rank, "right") - 1].T
            place = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + place // per), pa.array(offset + length * (place % per))],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.mapInArrow(run, PIECE_SCHEMA + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Tokenize whole documents and place their pieces in sequences of at most
    ``capacity`` ids: the pieces of ``tokenized_pieces`` with ``sequence_id``
    and ``offset``.  Repeated rows are packed as often as they occur."""
    pieces = staged(tokenized_pieces(docs, tokenizer_file, capacity, doc_id, text, end_id), "pieces")
    return pack_pieces(pieces, capacity)
