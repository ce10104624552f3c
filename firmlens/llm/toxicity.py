"""Toxicity of documents, by a recurrent network over overlapping windows.

Every window of a text is scored by a bidirectional gated recurrent network
with attention pooling; a text is as toxic as its most toxic window.  The
network learns from labels of whole documents: in every round, a document is
represented by the window that currently scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.llm.chunks import distinct_chunks, ragged_take, text_slices
from firmlens.llm.gru import PAD, AttentionGru, word_grams

WINDOW = 48
STRIDE = 40
LONGEST = 30  # characters of a word; longer runs are cut into overlapping pieces
PIECE = 8
SLICE_BYTES = 2 << 20  # text scored at once in a task


def _words(chunk: str) -> list[str]:
    """Words of a chunk: runs without Unicode white space, and pieces of runs
    too long for a word, as in scripts that are written without spaces.  Half
    of each piece is in the next one, too."""
    runs = chunk.split()
    if len(runs) < 2 and len(chunk) <= LONGEST:
        return [chunk]
    step = PIECE // 2
    return [w for r in runs for w in ([r] if len(r) <= LONGEST else [r[i : i + PIECE] for i in range(0, len(r) - step, step)])]


def _distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the word at each place, and where each text's begin."""
    chunks, places, bounds = distinct_chunks(texts)
    words = [_words(c) for c in chunks]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    if (sizes == 1).all():
        return [w[0] for w in words], places, bounds
    numbers: dict[str, int] = {}
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for some in words for w in some), np.int64, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    return list(numbers), ragged_take(flat, starts[places], sizes[places]), np.append(0, np.cumsum(sizes[places]))[bounds]


def word_windows(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of the texts, windows of their numbers, and the text of
    each window.  Windows overlap by a sixth and cover every word; a text's
    last one ends with it.  A text without letters has none."""
    chunks, places, bounds = _distinct_words(texts)
    spelled = np.fromiter((c.strip().isalpha() or any(map(str.isalpha, c)) for c in chunks), bool, len(chunks))
    numbers = np.cumsum(spelled) - 1
    word = spelled[places]
    bounds = np.append(0, np.cumsum(word))[bounds]
    flat = np.append(numbers[places[word]], np.full(WINDOW, PAD))
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(number * STRIDE, np.maximum(0, sizes[owner] - WINDOW))
    at = (bounds[:-1][owner] + start)[:, None] + np.arange(WINDOW)
    windows = np.where(at < bounds[1:][owner][:, None], flat[np.minimum(at, len(flat) - 1)], PAD)
    return [c for c, s in zip(chunks, spelled) if s], windows.astype(np.int32), owner


@dataclass
class ToxicityModel:
    network: AttentionGru
    base: float  # score of a text without words
    known: dict[str, int] = field(default_factory=dict)  # words met so far, in a task
    vectors: np.ndarray | None = None

    def word_vectors(self, words: list[str], limit: int = 500_000) -> np.ndarray:
        """Vectors of distinct words, which are kept between calls."""
        if self.vectors is None or len(self.known) > limit:
            self.known, self.vectors = {}, self.network.word_vectors(*word_grams([]))
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.vectors = np.concatenate([self.vectors, self.network.word_vectors(*word_grams(new))])
        return self.vectors[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, windows, owner = word_windows(texts)
        found = np.full(len(texts), -np.inf)
        if len(owner):
            logits = self.network.logits(self.word_vectors(words), windows)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            found[owner[first]] = np.maximum.reduceat(logits, first)
        return np.where(np.isinf(found), self.base, 1 / (1 + np.exp(-np.clip(found, -30, 30))))


def fit_windows(texts: pa.Array, labels: np.ndarray, rounds: int = 8, steps: int = 200, seed: int = 1) -> ToxicityModel:
    """Fit the network on whole texts and their labels (1: toxic), in at least
    ``rounds`` rounds and about ``steps`` steps."""
    words, windows, owner = word_windows(texts)
    network, r = AttentionGru(seed=seed), np.random.default_rng(seed)
    grams, starts = word_grams(words)
    ends = np.append(starts[1:], len(grams))
    if not len(owner):
        network.p["b"][:] = -30  # nothing learned: nothing is toxic
    batch = min(256, max(32, len(texts) // 8))
    rounds = max(rounds, -(-steps * batch // max(1, 2 * len(texts)))) if len(owner) else 0
    for i in range(rounds):
        network.rate = 0.01 if i < rounds // 2 else 0.003
        # The highest window of each text; at first any, and always another one of the clean texts.
        if i < 2:
            logits = r.random(len(windows))
        elif i % 2 == 0:
            logits = network.logits(network.word_vectors(grams, starts), windows)
        order = np.lexsort((logits, owner))
        last = order[np.append(owner[order][1:] != owner[order][:-1], True)]
        clean = np.flatnonzero(labels[owner] == 0)
        chosen = np.concatenate([last, r.choice(clean, min(len(clean), len(last)), replace=False)]) if len(clean) else last
        chosen = r.permutation(chosen)
        for j in range(0, len(chosen), batch):
            part = windows[chosen[j : j + batch]]
            used, at = np.unique(part, return_inverse=True)
            at = at.reshape(part.shape)
            if used[0] == PAD:
                used, at = used[1:], at - 1
            sizes = ends[used] - starts[used]
            own = np.concatenate([grams[a:b] for a, b in zip(starts[used], ends[used])])
            network.fit_batch(own, np.cumsum(sizes) - sizes, at, labels[owner[chosen[j : j + batch]]].astype(np.float32))
    network.moments.clear()  # only fitting needs them; the model goes to every task
    return ToxicityModel(network, float(np.mean(labels)) / 2 if len(labels) else 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic", max_documents: int = 2000, max_chars: int = 10_000) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic 0 or 1) marks.

    The sample is bounded: up to ``max_documents`` toxic and as many clean
    ones, picked by a hash of their id, of which those of over ``max_chars``
    characters are left out.  Null labels don't count; a document with
    several is toxic if one says so.  Without labels every score is next to 0.
    """
    marks = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{toxic}`").cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL")
    marks = marks.groupBy("id").agg(F.max("toxic").alias("toxic"))
    some = [marks.where(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(max_documents) for t in (0, 1)]
    rows = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")).where(F.length("text") <= max_chars)
    sample = rows.join(F.broadcast(some[0].union(some[1])), "id").dropDuplicates(["id"])  # at most 2 * max_documents rows
    found = sample.select("text", "toxic", "id").toArrow().sort_by("id")
    texts = found["text"].combine_chunks() if len(found) else pa.array([], pa.string())
    return fit_windows(texts, found["toxic"].to_numpy())


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``score``, the toxicity from 0 to 1, to every row.

    The text itself is dropped unless ``keep_text``.  Whole texts count; one
    without words, or null, has half the sample's share of toxic documents.
    """
    others = [c for c in df.columns if c not in (text, "score")]
    df = df.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{text}`"))
    schema = T.StructType([*df.schema.fields[: None if keep_text else -1], T.StructField("score", T.DoubleType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, len(others), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns[: len(names) - 1], pa.array(model.scores(part.column(len(others))))], names=names)

    return df.mapInArrow(run, schema)
