"""Documents ranked by the terms they share with short query texts.

Only terms of the queries matter, so each document is reduced to how often it
holds them, its bag, and to a measure of its length.  Documents alike in both
score alike for every query: such a class is scored once, and its documents
are listed in order of their ids afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.llm.chunks import text_slices, value_offsets
from firmlens.llm.storage import staged
from firmlens.llm.words import LETTERS_AND_DIGITS, word_codes

QUERIES_AT_ONCE = 2_000
TERMS_AT_ONCE = 4_096
SCORES_AT_ONCE = 1 << 22


def query_terms(texts: list[str | None]) -> tuple[dict[str, int], list[np.ndarray]]:
    """Number of each distinct term, and the numbers of each text's terms."""
    words, codes, bounds = word_codes(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
    return {w: i for i, w in enumerate(words)}, [np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])]


def with_bags(docs: DataFrame, terms: dict[str, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ``length`` (terms of the whole text, repeats included) and
    ``bag``, the pairs (term, occurrences) of the given terms in ascending
    order as 32-bit integers, of documents with any term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for part in text_slices(batch, 1):
                words, codes, bounds = word_codes(part.column(1), LETTERS_AND_DIGITS)
                known = np.fromiter((number(w, -1) for w in words), np.int64, len(words))[codes]
                row = np.repeat(np.arange(len(part)), np.diff(bounds))[known >= 0]
                width = max(1, len(shared.value))
                pairs, times = np.unique(row * width + known[known >= 0], return_counts=True)
                entries = np.stack([pairs % width, times], 1).astype("<i4")
                ends = np.searchsorted(pairs, np.arange(len(part) + 1) * width).astype(np.int32) * 8
                bags = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(entries)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(bounds)), bags], names=["doc_id", "length", "bag"])

    rows = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, length bigint, bag binary").where("length > 0")


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and occurrences of every entry of some bags."""
    offsets = value_offsets(bags)
    values = np.frombuffer(bags.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].copy().view("<i4").reshape(-1, 2)
    return np.repeat(np.arange(len(bags)), np.diff(offsets) // 8), values[:, 0], values[:, 1].astype(np.int64)


def term_documents(bags: DataFrame, terms: int) -> np.ndarray:
    """Number of documents that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(_entries(batch.column(0))[1], minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], names=["term", "n"])

    found = np.zeros(terms, np.int64)
    for r in bags.select("bag").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[r["term"]] = r["n"]
    return found


def bag_classes(bags: DataFrame, k: int) -> DataFrame:
    """One row for each distinct ``bag`` and ``m``, with its ``k`` smallest ids
    as ``members``.  Rows meet by a hash of both and are then compared whole."""
    keys = ["hash", "m", "bag"]
    rows = bags.where((F.length("bag") > 0) & F.col("doc_id").isNotNull()).withColumn("hash", F.xxhash64("m", "bag"))
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id"))
    return rows.withColumn("place", first).where(F.col("place") <= k).groupBy(*keys).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("hash")


def _best(query: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best, equal scores by their first id."""
    order = np.lexsort((first, -score, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query: str = "text") -> DataFrame:
    """The ``k`` documents of highest score for each query, as query_id, rank
    (from 1), doc_id and score; equal scores by ascending doc_id, and only
    scores above 0.

    Terms are runs of ASCII letters, digits and other than ASCII characters,
    A-Z in lower case.  Of N documents with a term, df hold a query's term; it
    then weighs floor(1000 * ln((2 * N + 2) / (2 * df + 1))), times
    10**9 * tf div (1000 * tf + 20 * m) for tf occurrences in a document.
    m is 50, plus 50 for a document of average length and in proportion for
    others.  A null text has no terms; documents with a null id count in these
    figures but aren't returned, and queries with a null id are skipped.
    Repeated ids of queries count as one query with the terms of all.
    Queries are taken in blocks, so that what is broadcast stays bounded.
    """
    asked = queries.select(F.col(f"`{query_id}`").cast("bigint").alias("q"), F.col(f"`{query}`").cast("string").alias("t"))
    asked = asked.where("q IS NOT NULL").groupBy("q").agg(F.concat_ws(" ", F.collect_list("t")).alias("t"))
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = [_rank_block(docs, asked.where(F.pmod(F.xxhash64("q"), F.lit(blocks)) == i).collect(), k, doc_id, text) for i in range(blocks)]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query_id").alias(query_id), "rank", "doc_id", "score")


def _rank_block(docs: DataFrame, asked: list, k: int, doc_id: str, text: str) -> DataFrame:
    """Candidates for some queries: query_id, score and doc_id."""
    terms, of_query = query_terms([r["t"] for r in asked])
    ids = np.array([r["q"] for r in asked], np.int64)
    bags = staged(with_bags(docs, terms, doc_id, text), "bags")
    n, total = bags.agg(F.count("*"), F.sum("length")).first()
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in term_documents(bags, len(terms))], np.int64)
    kind = np.float64 if weights.sum() * 10**6 < 2**53 else np.int64  # doubles are exact there, and fast
    holds = np.array(sorted((t, i) for i, own in enumerate(of_query) for t in own.tolist()), np.int64).reshape(-1, 2).T
    shared = docs.sparkSession.sparkContext.broadcast((ids, weights, holds))
    classes = bag_classes(bags.withColumn("m", F.expr(f"50 + (50 * length * {n}) div {max(1, total or 0)}")), k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weights, (held_term, held_by) = shared.value
        bar = np.ones(len(ids), np.int64)
        query = score = first = np.zeros(0, np.int64)
        members: list[np.ndarray] = []
        width = min(TERMS_AT_ONCE, len(weights))
        size = max(1, SCORES_AT_ONCE // max(1, width, len(ids)))
        for batch in batches:
            for i in range(0, len(batch), size):
                part = batch.slice(i, size)
                row, term, tf = _entries(part.column(1))
                m = part.column(0).to_numpy()
                value = weights[term] * (10**9 * tf // (1000 * tf + 20 * m[row]))
                scores = np.zeros((len(part), len(ids)), kind)
                for low in range(0, len(weights), width or 1):
                    a, b = np.searchsorted(held_term, (low, low + width))
                    own = (term >= low) & (term < low + width)
                    worth, held = np.zeros((len(part), width), kind), np.zeros((width, len(ids)), kind)
                    worth[row[own], term[own] - low] = value[own]
                    held[held_term[a:b] - low, held_by[a:b]] = 1
                    scores += worth @ held
                scores = scores.astype(np.int64)
                at, q = np.nonzero(scores >= bar)
                bounds, values = value_offsets(part.column(2)), part.column(2).values.to_numpy()
                query, score = np.append(query, q), np.append(score, scores[at, q])
                first = np.append(first, values[bounds[at]])
                members += [values[a:b] for a, b in zip(bounds[at], bounds[at + 1])]
                best = _best(query, score, first, k)
                query, score, first, members = query[best], score[best], first[best], [members[b].copy() for b in best]
                last = np.flatnonzero(np.bincount(query, minlength=len(ids)) == k)
                bar[last] = score[np.searchsorted(query, last, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(score), pa.array(members, pa.list_(pa.int64()))], names=["query_id", "score", "members"])

    best = classes.select("m", "bag", "members").mapInArrow(run, "query_id bigint, score bigint, members array<bigint>")
    return best.select("query_id", "score", F.explode("members").alias("doc_id"))
