"""Exact top-k search by inner product over vertically stored vectors.

Vectors are dealt into cells of bounded size; every query block meets every
cell once.  A cell holds its vectors dimension by dimension.  For each query,
scores are accumulated over blocks of dimensions, the first for the longest
vectors, whose exact scores give a first bar; a candidate stays only while its
score so far plus the most that the remaining dimensions can add (the product
of both remaining norms) reaches the bar, and the candidates that stay are
moved together.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_BLOCK = 16
RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantized(vector: Column, scale: int = 256) -> Column:
    """Each component x as the integer floor(scale * x), x as double; null for
    a null vector and for one with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("bigint")))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones count as ending in zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    found = np.zeros((len(lists), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return found


def search_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a cell for each query other than itself, as
    (query id, vector id, score), ties to the smaller id."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if most < 2**52 else np.int64  # doubles are exact there, and fast
    norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    order = np.lexsort((ids, -norms))
    ids, columns = ids[order], np.ascontiguousarray(vectors[order].T.astype(kind))
    queries = queries.astype(kind)
    blocks = [slice(i, i + DIMENSION_BLOCK) for i in range(0, columns.shape[0], DIMENSION_BLOCK)]

    def rest(squares: np.ndarray) -> np.ndarray:
        """Norm over the dimensions after each block, rounded up."""
        sums = np.array([squares[b.stop :].sum(0) for b in blocks])
        return np.sqrt(sums) * (1 + 1e-9)

    far, query_far = rest(columns.astype(np.float64) ** 2), rest(queries.T.astype(np.float64) ** 2)
    seeds = min(len(ids), max(4 * k, 64))
    first = queries @ columns[:, :seeds]
    found = []
    for q, query_id in enumerate(query_ids):
        other = ids[:seeds] != query_id
        scores = first[q][other]
        bar = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        places, sums = np.arange(seeds, len(ids)), None
        for b, dimensions in enumerate(blocks):
            part = queries[q, dimensions] @ (columns[dimensions, seeds:] if sums is None else columns[dimensions][:, places])
            sums = part if sums is None else sums + part
            if dimensions.stop < len(columns):
                stay = sums + query_far[b, q] * far[b, places] + 1e-6 * (1 + abs(bar)) * (bar > -np.inf) >= bar
                if not stay.all():
                    places, sums = places[stay], sums[stay]
        at = np.concatenate([np.flatnonzero(other), places])
        scores = np.concatenate([scores, sums if sums is not None else scores[:0]])
        keep = ids[at] != query_id
        at, scores = at[keep], scores[keep]
        if len(at) > k:
            near = scores >= np.partition(scores, -k)[-k]
            at, scores = at[near], scores[near]
        best = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[at[best]], scores[best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def top_k(vectors: DataFrame, queries: DataFrame, k: int, vector: str = "embedding", vec_id: str = "vec_id", cell_size: int = 16_384, query_block: int = 4_096) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, exactly.

    Both inputs have ``vec_id`` and ``vector``, an array of integers (see
    ``quantized``) whose sums of products fit 64 bits.  Null ids and vectors
    take no part.  An id that occurs several times counts once, with its
    smallest vector; a vector isn't its own neighbour.  Of two vectors the
    shorter counts as ending in zeros.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query has fewer rows where there are fewer vectors.
    """

    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col(f"`{vec_id}`").cast("bigint").alias("id"), F.col(f"`{vector}`").cast("array<bigint>").alias("v"))
        return df.where("id IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(F.min("v").alias("v"))

    base, asked = clean(vectors), clean(queries)
    n, m = base.count(), asked.count()
    spark = vectors.sparkSession
    least = max(1, min(spark.sparkContext.defaultParallelism, n // 1024))  # cells enough to keep a small input's tasks busy
    cells, blocks = max(least, -(-n // cell_size)), max(1, -(-m // query_block))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    base = base.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(cells))).withColumn("block", every(blocks))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("cell", every(cells))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        ids, query_ids = right["id"].to_numpy(), left["id"].to_numpy()
        width = max(1, *(pc.max(pc.list_value_length(t["v"])).as_py() for t in (left, right)))
        found = search_cell(query_ids, _matrix(left["v"], width), ids, _matrix(right["v"], width), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    best = asked.groupBy("cell", "block").cogroup(base.groupBy("cell", "block")).applyInArrow(run, RESULT_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
