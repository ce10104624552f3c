"""Log-probability of texts by an n-gram model held in a Bloom filter.

A log-frequency Bloom filter stores how often an n-gram occurs as a level,
one more for each doubling of its count: an n-gram of level L is entered L
times, with the numbers 1 to L.  Its level is read back by probing for 1, 2, 3
and so on until a probe misses.  A level is never too low, and rarely too high.

The filter holds every n-gram of the corpus, in segments of about equal size.
A small filter is broadcast.  A larger one stays a table: texts send the
n-grams they hold to its segments, and get their levels back.  Both ways find
the same levels, so scores don't depend on which one is taken.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.llm.chunks import text_slices
from firmlens.llm.storage import staged
from firmlens.llm.words import word_codes, word_hashes

BROADCAST_BYTES = 2**28  # filters up to this size are broadcast
FREQUENT_SHARE = 2.0**-21  # words from this frequency on: their exact counts are broadcast, at most 2**21 of them
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and before its first word
PROBES = 4
BITS_PER_ENTRY = 10
TOKENS_PER_SEGMENT = 2**20
GRAMS_AT_ONCE = 4_000_000
TEXT_BYTES_PER_PART = 2**24  # texts whose n-grams are looked up together in a filter that isn't broadcast


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences between keys over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _followed(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of an n-gram followed by one more word."""
    return _mixed(first * np.uint64(0xD1342543DE82EF95) + word)


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segment that a key's first bits name; ``segments`` is a power of 2."""
    return ((keys >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return np.frexp(counts.astype(np.float64))[1]


@dataclass
class CountFilter:
    """Levels of n-gram counts; ``least`` is the count at which level 1 begins.

    A key's first bits choose its segment, of ``sizes`` words of 64 bits from
    ``starts`` on.  Each entry sets ``PROBES`` bits of one word.
    """

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    least: int

    @staticmethod
    def entries(keys: np.ndarray, level: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word within the key's segment, and the bits set there."""
        entry = _mixed(keys + np.array([level], np.uint64) * END)
        bits = np.zeros(len(entry), np.uint64)
        for i in range(PROBES):
            bits |= np.uint64(1) << (entry >> np.uint64(6 * i) & np.uint64(63))
        return ((entry >> np.uint64(32)) * sizes) >> np.uint64(32), bits

    @classmethod
    def built(cls, keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Words of one segment that holds the keys at their levels."""
        words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, np.uint64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            np.bitwise_or.at(words, *cls.entries(keys, level, np.uint64(len(words))))
        return words

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, 0 for one that isn't held."""
        found = np.zeros(len(keys), np.int64)
        segments = _segment(keys, len(self.sizes))
        starts, sizes = self.starts[segments], self.sizes[segments]
        at, level = np.arange(len(keys)), 0
        while len(at):
            level += 1
            place, bits = self.entries(keys[at], level, sizes[at])
            at = at[self.words[starts[at] + place] & bits == bits]
            found[at] = level
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Middle of the counts that a key's level stands for."""
        return _middle(self.levels(keys), self.least)


@dataclass
class FoundLevels:
    """Levels that a filter has given for ``keys``, which ascend."""

    keys: np.ndarray
    found: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return _middle(self.found[np.searchsorted(self.keys, keys)], 1)


def _middle(levels: np.ndarray, least: int) -> np.ndarray:
    """Middle of the counts that a level stands for."""
    return np.where(levels > 0, (3 * least * 2.0 ** (levels - 1) - 1) / 2, 0)


def _grams(words: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """Keys of the n-grams that end at each word, for n from 1 to ``order``;
    ``first`` marks the words that begin a text."""
    found, start = [words], END
    for _ in range(order - 1):
        before = np.concatenate([[start], found[-1][:-1]])
        before[first] = start
        found.append(_followed(before, words))
        start = _followed(np.array([start]), np.array([END]))[0]
    return found


@dataclass
class NgramModel:
    """What scoring needs of a corpus: its tokens and distinct tokens, counts
    of all words as a table (word, n) and of the frequent ones as arrays, and
    the filter of n-gram counts up to ``order``: the table of its ``segments``
    and, if it is small, the whole."""

    order: int
    tokens: int
    distinct: int
    texts: int
    word_counts: DataFrame | None
    frequent: np.ndarray
    frequent_counts: np.ndarray
    segments: DataFrame | None
    n_segments: int
    filter: CountFilter | FoundLevels | None
    prior: float

    def log_probabilities(self, words: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each token, given those before it.

        Each order's estimate is drawn towards that of the next lower one by
        ``prior`` imagined tokens.  An n-gram counts at most as often as what
        comes before it and as its last word.
        """
        first = _begins(bounds)
        seen = self.filter.counts(words)
        chance = np.minimum((seen + 1) / (self.tokens + self.distinct + 1), 1)[codes]
        grams = _grams(words[codes], first, self.order)
        most = before = seen[codes]
        for keys in grams[1:]:
            before = np.concatenate([[0], before[:-1]])
            before[first] = self.texts
            most = np.minimum(np.minimum(self._counts_where(keys, (most > 0) & (before > 0)), most), before)
            chance = (most + self.prior * chance) / (before + self.prior)
            before = most
        return np.log10(chance)

    def _counts_where(self, keys: np.ndarray, possible: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys))
        found[possible] = self.filter.counts(keys[possible])
        return found


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens, the token at each place, and where each
    text's tokens begin; the end of a text is the last of its tokens."""
    words, codes, bounds = word_codes(texts)
    codes = np.insert(codes, bounds[1:], len(words))
    return np.append(word_hashes(words), END), codes, bounds + np.arange(len(bounds))


def _begins(bounds: np.ndarray) -> np.ndarray:
    """Marks the first token of each text."""
    first = np.zeros(bounds[-1], bool)
    first[bounds[:-1]] = True
    return first


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each token occurs: its hash ``key``, and n.  Tasks add up
    their own texts before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> pa.RecordBatch:
            keys, counts = _summed(*map(np.concatenate, zip(*held)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

        for batch in batches:
            for part in text_slices(batch, 0):
                hashes, codes, _ = _hashed(part.column(0))
                counts = np.bincount(codes, minlength=len(hashes))
                held.append((hashes[counts > 0], counts[counts > 0]))
                if sum(len(k) for k, _ in held) > GRAMS_AT_ONCE:
                    yield summed()
        if held:
            yield summed()

    rows = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(run, "key bigint, n bigint")
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _by_segment(keys: np.ndarray, segments: int, *values: np.ndarray) -> list[pa.Array]:
    """Segments that hold some of the ascending keys, and for each, as bytes,
    its keys and what belongs to them."""
    own, starts = np.unique(_segment(keys, segments), return_index=True)
    ends = np.append(starts, len(keys))
    lists = [pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(ends * x.itemsize), pa.py_buffer(x)]).cast(pa.binary()) for x in (keys, *values)]
    return [pa.array(own.view(np.int64)), *lists]


def filter_segments(docs: DataFrame, text: str, order: int, segments: int) -> DataFrame:
    """The filter of all n-grams of up to ``order`` tokens: a row (segment,
    words) for each segment that holds any.

    Tasks count the n-grams of their texts and send each segment its own,
    packed; a task adds one segment up and makes its bits.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays(_by_segment(keys, segments, counts.astype(np.uint32)), names=["segment", "keys", "counts"])

        for batch in batches:
            for part in text_slices(batch, 0):
                hashes, codes, bounds = _hashed(part.column(0))
                held += _grams(hashes[codes], _begins(bounds), order)
                if sum(map(len, held)) > GRAMS_AT_ONCE:
                    yield packed()
        if held:
            yield packed()

    def built(group: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in (("keys", np.uint64), ("counts", np.uint32)))
        keys, counts = _summed(keys, counts.astype(np.int64))
        return pa.table({"segment": group["segment"][:1], "words": pa.array([CountFilter.built(keys, _levels(counts)).tobytes()], pa.binary())})

    rows = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(dealt, "segment bigint, keys binary, counts binary")
    return staged(rows.groupBy("segment").applyInArrow(built, "segment bigint, words binary"), "ngram-filter")


def count_filter(table: DataFrame, segments: int) -> CountFilter | None:
    """The whole filter from the table of its segments; None if it is too
    large to be broadcast."""
    if (table.agg(F.sum(F.length("words"))).first()[0] or 0) > BROADCAST_BYTES:
        return None
    sizes = np.ones(segments, np.uint64)
    for r in table.select("segment", (F.length("words") / 8).cast("bigint").alias("size")).collect():
        sizes[r["segment"]] = r["size"]
    starts = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    for r in table.toLocalIterator():  # a few segments at once, so that the driver holds the filter only once
        own = np.frombuffer(r["words"], np.uint64)
        words[int(starts[r["segment"]]) :][: len(own)] = own
    return CountFilter(words, starts, sizes, 1)


def fit_ngrams(docs: DataFrame, text: str = "text", order: int = 2, prior: float = 300.0) -> NgramModel:
    """Learn from whole texts; a null text counts as empty.

    Tokens are words without ASCII white space, A-Z in lower case, and one end
    for each text.  Words are told apart by 64-bit hashes.
    """
    counts = staged(word_counts(docs, text), "word-counts")
    sums = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("key") == int(END.view(np.int64)), F.col("n")))).first()
    tokens, distinct, texts = (int(x or 0) for x in sums)
    frequent = counts.where(F.col("n") >= max(1, math.ceil(tokens * FREQUENT_SHARE))).toPandas().sort_values("key")
    # As many segments as keep each to about a million tokens' n-grams.
    segments = 1 << max(0, math.ceil(math.log2(max(1, tokens) * order / TOKENS_PER_SEGMENT)))
    table = filter_segments(docs, text, order, segments)
    return NgramModel(order, tokens, distinct, texts, counts, frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64),
                      table, segments, count_filter(table, segments), prior)


def _held_grams(texts: pa.RecordBatch, column: int, order: int) -> np.ndarray:
    """Distinct keys, in ascending order, of the n-grams of all texts."""
    found = [np.zeros(0, np.uint64)]
    for part in text_slices(texts, column):
        hashes, codes, bounds = _hashed(part.column(column))
        found.append(np.unique(np.concatenate([hashes, *_grams(hashes[codes], _begins(bounds), order)[1:]])))
    return np.unique(np.concatenate(found))


def _whole(group: pa.Table) -> pa.RecordBatch:
    """A group's rows in one batch."""
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c.chunks) for c in group.columns], names=group.column_names)


def _scored_in_parts(rows: DataFrame, model: NgramModel, scored: Callable[[pa.RecordBatch, FoundLevels], Iterator[pa.RecordBatch]], schema: T.StructType) -> DataFrame:
    """Score ``rows`` (row, text) by a filter that stays a table.

    Rows are dealt into parts by what they hold, so a part has the same
    n-grams however often it is made.  Levels come back in the order of a
    part's distinct n-grams, which is also that of their segments.
    """
    order, segments = model.order, model.n_segments
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_BYTES_PER_PART
    plain = [f"row.`{f.name}`" for f in rows.schema["row"].dataType if "map<" not in f.dataType.simpleString()]
    rows = rows.withColumn("part", F.pmod(F.xxhash64("text", *plain), F.lit(parts)))

    def asked(group: pa.Table) -> pa.Table:
        own, keys = _by_segment(_held_grams(_whole(group.select(["text"])), 0, order), segments)
        return pa.table({"part": pa.array([group["part"][0].as_py()] * len(own), pa.int64()), "segment": own, "keys": keys})

    def answered(questions: pa.Table, held: pa.Table) -> pa.Table:
        if not len(questions):
            return pa.table({"part": pa.array([], pa.int64()), "segment": pa.array([], pa.int64()), "levels": pa.array([], pa.binary())})
        words = np.frombuffer(held["words"][0].as_py(), np.uint64) if len(held) else np.zeros(1, np.uint64)
        segment = CountFilter(words, np.zeros(1, np.uint64), np.array([len(words)], np.uint64), 1)
        keys = questions["keys"].to_pylist()
        levels = segment.levels(np.frombuffer(b"".join(keys), np.uint64)).astype(np.int8)
        ends = np.cumsum([0, *map(len, keys)]) // 8
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(levels)]).cast(pa.binary())
        return pa.table({"part": questions["part"], "segment": questions["segment"], "levels": found})

    def joined(group: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _whole(group.select(["row", "text"]))
        levels = b"".join(answers.sort_by("segment")["levels"].to_pylist())
        found = FoundLevels(_held_grams(texts, 1, order), np.frombuffer(levels, np.int8).astype(np.int64))
        return pa.Table.from_batches(scored(texts, found))

    questions = rows.groupBy("part").applyInArrow(asked, "part bigint, segment bigint, keys binary")
    answers = questions.groupBy("segment").cogroup(model.segments.groupBy("segment")).applyInArrow(answered, "part bigint, segment bigint, levels binary")
    return rows.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(joined, schema)


def with_log_probability(df: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by n_tokens, n_known, base_score and score.

    n_known counts the tokens that the model has learned from.  ``score`` is
    the log10 probability of the whole text by the n-gram model.
    ``base_score`` is that by single tokens with exact counts, one added to
    each and one more kept for unseen tokens.  A null or empty text has one
    token, its end; a model that has learned from nothing scores every text 0.
    Columns with the names of the results are replaced.
    """
    spark = df.sparkSession
    made = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    others = [c for c in df.columns if c != text and c not in made]
    kept = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(0).alias("none"))
    rows = df.select(kept.alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("n_tokens bigint, n_known bigint, known double, score double, rare array<bigint>, times array<bigint>").fields])
    shared = spark.sparkContext.broadcast(NgramModel(**vars(model) | {"word_counts": None, "segments": None}))

    def run(batches: Iterator[pa.RecordBatch], found: FoundLevels | None = None) -> Iterator[pa.RecordBatch]:
        m = replace(shared.value, filter=found or shared.value.filter)
        for batch in batches:
            for part in text_slices(batch, 1):
                hashes, codes, bounds = _hashed(part.column(1))
                place = np.minimum(np.searchsorted(m.frequent, hashes.view(np.int64)), max(0, len(m.frequent) - 1))
                frequent = m.frequent[place] == hashes.view(np.int64) if len(m.frequent) else np.zeros(len(hashes), bool)
                logs = np.zeros(len(hashes))
                logs[frequent] = np.log10(m.frequent_counts[place[frequent]] + 1)
                total = lambda x: np.add.reduceat(x, bounds[:-1])
                scores = total(m.log_probabilities(hashes, codes, bounds)) if m.tokens else np.zeros(len(part))
                # Other words wait for their counts, once for each text.
                row = np.repeat(np.arange(len(part)), np.diff(bounds))
                rest = ~frequent[codes]
                pairs, times = np.unique(row[rest] * len(hashes) + codes[rest], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(hashes)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (hashes.view(np.int64)[pairs % len(hashes)], times.astype(np.int64))]
                columns = [part.column(0), pa.array(np.diff(bounds)), pa.array(total(frequent[codes].astype(np.int64))), pa.array(total(logs[codes])), pa.array(scores), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    if model.filter:
        scored = rows.mapInArrow(run, schema)
    else:
        scored = _scored_in_parts(rows, model, lambda texts, found: run(iter([texts]), found), schema)
    scored = staged(scored.withColumn("id", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("id", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("id", F.col("w.rare").alias("key"), "w.times")
    found = rare.join(model.word_counts, "key").groupBy("id").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("added"))
    base = F.col("known") + F.coalesce("added", F.lit(0.0)) - F.col("n_tokens") * math.log10(model.tokens + model.distinct + 1)
    return scored.drop("rare", "times").join(found, "id", "left").select(
        *[F.col(f"row.`{c}`") for c in others], "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), base.alias("base_score"), "score")
