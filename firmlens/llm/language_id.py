"""Language of documents by the nearest of several centroids per language.

A text is a vector of hashed character trigrams weighted by TF-IDF.  Each
language is described by a few centroids, found by spherical k-means, so that
its kinds of text needn't look alike.  The nearest centroid by cosine names
the language; a text farther from it than that language's own texts is marked
as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.llm.chunks import text_bytes, text_slices

GRAMS = 4096
UNKNOWN = "und"
SLICE_BYTES = 2 << 20

# Bytes as they count: ASCII letters in lower case, other ASCII as a space.
_BYTES = np.arange(256, dtype=np.uint32)
_BYTES[:128] = 0x20
_BYTES[0x61:0x7B] = np.arange(0x61, 0x7B)
_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """How often each trigram bucket occurs in each text (null counts as
    empty); runs of spaces don't count."""
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", texts.cast("string").fill_null(""), " ", ""))
    if len(data) < 3:
        return np.zeros((len(texts), GRAMS), np.float32)
    codes = _BYTES[data]
    codes[1:][(data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] >= 0x80)] += 0x20  # capital letters of Latin-1
    keys = ((codes[:-2] * 0x10000 + codes[1:-1] * 0x100 + codes[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.ones(len(keys), np.float32)
    counts[(codes[1:-1] == 0x20) & ((codes[:-2] == 0x20) | (codes[2:] == 0x20))] = 0
    ends = offsets[1:-1]
    counts[ends - 2] = counts[ends - 1] = 0  # these reach into the next text
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(keys)]
    return np.bincount(row * GRAMS + keys, counts, len(texts) * GRAMS).astype(np.float32).reshape(len(texts), GRAMS)


def counted_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that both the texts and their counts, 16 KB each, stay small."""
    for part in text_slices(batch, column, SLICE_BYTES):
        for i in range(0, len(part), 1000):
            yield part.slice(i, 1000)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """Centroids (rows of unit length), the language of each, and the least
    cosine at which a text is accepted as that language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accepted: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        found = np.log1p(counts) * self.idf
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and acceptance of each text."""
        known = np.array([has_letter(t.as_py()) for t in texts], bool)
        if not len(self.languages):
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        cosines = self.vectors(gram_counts(texts)) @ self.centroids.T
        best = cosines.argmax(1)
        score = np.where(known, cosines[np.arange(len(best)), best].clip(0, 1), 0).astype(np.float64)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score, known & (score >= self.accepted[best])


def _centroids(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, begun at vectors far from each other."""
    found = vectors.mean(0, keepdims=True)
    while len(found) < min(k, len(vectors)):
        found = np.vstack([found, vectors[(vectors @ found.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ found.T).argmax(1)
        sums = np.array([vectors[nearest == i].sum(0) for i in range(len(found))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        found = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return found


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 4, max_documents: int = 4000) -> LanguageModel:
    """Learn languages from documents whose ``lang`` isn't null.

    Document frequencies are those of all given documents.  Centroids are
    fitted on a sample of about ``max_documents``, the same number for each
    language as far as it has them, picked by a hash of ``key``.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(GRAMS, np.int64), 0
        for batch in batches:
            for part in counted_slices(batch, 0):
                found += (gram_counts(part.column(0)) > 0).sum(0)
                n += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, GRAMS)), pa.array(np.append(n, found))], names=["gram", "n"])

    counted = rows.select("text").mapInArrow(frequencies, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    seen = {r["gram"]: r["n"] for r in counted.collect()}  # one row per bucket
    idf = np.array([np.log((1 + seen.get(-1, 0)) / (1 + seen.get(i, 0))) for i in range(GRAMS)], np.float32) + 0.1

    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = max_documents / max(1, len(sizes))
    picked = F.create_map(*[F.lit(x) for pair in sizes.items() for x in (pair[0], share / pair[1])]) if sizes else F.create_map()
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in counted_slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([c.tobytes() for c in gram_counts(part.column(1))], pa.binary())], names=["lang", "counts"])

    sample = rows.where(place < picked[F.col("lang")]).select("lang", "text").mapInArrow(sampled, "lang string, counts binary").limit(2 * max_documents).toPandas() if sizes else None
    model = LanguageModel(idf, np.zeros((0, GRAMS), np.float32), [], np.zeros(0))
    if sample is None or not len(sample):
        return model
    vectors = model.vectors(np.frombuffer(b"".join(sample["counts"]), np.float32).reshape(-1, GRAMS))
    centroids, accepted = [], []
    for name in sorted(set(sample["lang"])):
        own = vectors[(sample["lang"] == name).to_numpy()]
        found = _centroids(own, per_language)
        centroids.append(found)
        accepted += [0.8 * np.quantile((own @ found.T).max(1), 0.001)] * len(found)
        model.languages += [name] * len(found)
    model.centroids, model.accepted = np.vstack(centroids).astype(np.float32), np.array(accepted)
    return model


def with_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, ``score`` (cosine, 0 to 1) and ``accepted`` in place of ``text``.

    A null text and one without letters are "und" with score 0; of equally
    near languages the first in alphabetical order is taken.
    """
    made = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    others = [c for c in df.columns if c != text and c not in [f.name for f in made]]
    df = df.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{text}`"))
    schema = T.StructType([*df.schema.fields[:-1], *made])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in counted_slices(batch, len(others)):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, model.predict(part.column(len(others))))], names=names)

    return df.mapInArrow(run, schema)
