"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every bit of the 64-bit fingerprint gets a code of ``max_distance + 1`` bits.
A table for each non-zero vector over these codes masks out the bits whose
code is orthogonal to it.  For any ``max_distance`` bits there is a vector
orthogonal to all their codes, so two fingerprints within that distance
always agree in some table.  Inside a table, fingerprints that agree are
linked through the values that lie half-way between them instead of pair by
pair, so the work grows with the number of fingerprints in a bucket, not with
its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.llm.chunks import text_slices
from firmlens.llm.storage import staged
from firmlens.operators.components import connected_components

BITS = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text over shingles of ``words`` words, repeats included.

    A-Z are lower-cased; words are runs without ASCII white space.  A shingle
    counts through its XXH64 with seed 42; a bit is set if more than half the
    shingles have it.  A text of fewer words is one shingle, and a text
    without words, or null, has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """doc_id and ``fingerprint``, the SimHash as a signed 64-bit number."""
    rows = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                prints = np.array([fingerprint(t.as_py(), words) for t in part.column(1)], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints)], names=["doc_id", "fingerprint"])

    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def covering_masks(max_distance: int) -> list[int]:
    """Masks such that any two fingerprints within ``max_distance`` bits agree
    under at least one of them."""
    vectors = range(1, 2 ** (max_distance + 1))
    codes = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _half_ways(value: Column, mask: int, max_distance: int) -> Column:
    """Values within half the distance, reached by bits outside the mask."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    flips = [0] + [sum(1 << i for i in some) for n in range(1, (max_distance + 1) // 2 + 1) for some in combinations(free, n)]
    return F.transform(F.lit([_signed(f) for f in flips]), lambda f: value.bitwiseXOR(f))


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints that chains of at most
    ``max_distance`` bits a step connect.

    ``prints`` has one column, distinct fingerprints.  ``max_distance`` must
    be even: two values share a half-way value exactly if they are that close.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = covering_masks(max_distance)
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key")) for t, m in enumerate(masks)])
    dealt = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    shared = dealt.groupBy("table", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high").select("table", "key")
    met = dealt.join(shared, ["table", "key"])
    middles = F.coalesce(*[F.when(F.col("table") == t, _half_ways(F.col("fingerprint"), m, max_distance)) for t, m in enumerate(masks)])
    middles = met.select("fingerprint", F.explode(middles).alias("middle")).distinct()
    first = middles.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("high")).where("b < high").select("middle", "b")
    return middles.join(first, "middle").select(F.col("fingerprint").alias("a"), "b").where("a <> b").distinct()


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = 2) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns doc_id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that links of at most
    ``max_distance`` differing bits reach from the document, itself included.
    Texts without words share fingerprint 0 and are linked like any other.
    Repeated rows are returned as often as they occur; a null doc_id is never
    a component's id unless no other document is in it.
    """
    prints = staged(with_fingerprints(docs, doc_id, text, words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = staged(connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance)), "fingerprint-groups")
    joined = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
    joined = joined.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    first = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = joined.join(first, "component").select("fingerprint", "component_id")
    found = prints.join(by_print, "fingerprint")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
