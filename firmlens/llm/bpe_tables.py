"""Byte-level BPE as joins: encoding and decoding with DuckDB inside tasks.

A text is split by the tokenizer's word pattern.  The distinct words of a
batch become rows (word, position, token) of a table in an in-process DuckDB
database; a recursive query joins each token and its successor to the merge
table and contracts every word's leftmost pair of the lowest rank, until no
pair can be merged.  Decoding joins ids to the vocabulary and aggregates the
bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.llm.chunks import PieceTable, distinct_chunks, distinct_values, text_slices, value_offsets

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_BYTES = 192  # whole characters of 2, 3 and 4 bytes in a run of the same one
SEAM_TOKENS = 8

# State: one row per token, with the place and id of its successor and the
# rank at which both merge.  Each step replaces the first token of the word's
# best pair, drops the second and looks up the ranks of the new neighbours.
MERGE_SQL = """
WITH RECURSIVE state(step, word, pos, token, next_pos, next_token, rank) AS (
    SELECT 0, word, pos, token, next_pos, next_token, merges.rank
    FROM tokens LEFT JOIN merges ON pair = token::BIGINT * 1048576 + next_token
    UNION ALL
    SELECT step, word, pos, token, next_pos, next_token, merges.rank
    FROM (
        SELECT s.step + 1 AS step, s.word, s.pos,
            CASE WHEN s.pos = best.pos THEN best.rank ELSE s.token END AS token,
            CASE WHEN s.pos = best.pos THEN after.next_pos ELSE s.next_pos END AS next_pos,
            CASE WHEN s.pos = best.pos THEN after.next_token
                 WHEN s.next_pos = best.pos THEN best.rank ELSE s.next_token END AS next_token
        FROM state s
        JOIN (
            SELECT word, min(rank) AS rank, arg_min(pos, rank::BIGINT * 4294967296 + pos) AS pos,
                arg_min(next_pos, rank::BIGINT * 4294967296 + pos) AS gone
            FROM state WHERE rank IS NOT NULL AND step < $steps GROUP BY word
        ) best ON s.word = best.word AND s.pos <> best.gone
        LEFT JOIN state after ON s.pos = best.pos AND after.word = s.word AND after.pos = best.gone
    ) LEFT JOIN merges ON pair = token::BIGINT * 1048576 + next_token
)
SELECT word, token, bool_or(rank IS NOT NULL) OVER () AS open
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY word, pos
"""

DECODE_SQL = """
SELECT unhex(string_agg(piece, '' ORDER BY pos)) AS bytes
FROM ids LEFT JOIN vocabulary USING (token) GROUP BY item ORDER BY item
"""


class BpeTables:
    """Merge table, vocabulary and the results so far, one per worker."""

    def __init__(self, path: str):
        import duckdb
        import regex

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        halves = [
            (ranks[token[:i]] * 1048576 + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pair, rank = np.array(halves, np.int64).reshape(-1, 2).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self._create("merges", pair=pair, rank=rank.astype(np.int32))
        self._create("vocabulary", token=np.array(list(ranks.values()), np.int32), piece=pa.array([t.hex() for t in ranks]))
        self.words = regex.compile(WORD_PATTERN)
        self.pieces = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        # Where runs of ids are cut for decoding: before a leading space, and around ids without a letter.
        self.leads, self.marks = np.zeros((2, max(ranks.values()) + 2), bool)
        self.leads[[r for t, r in ranks.items() if t[:1] == b" "]] = True
        self.marks[[r for t, r in ranks.items() if t.isascii() and not any(65 <= x < 128 for x in t)]] = True
        self.by_chunk = PieceTable(self._split)
        self.by_run = PieceTable(self._decode, np.uint8)

    def _create(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _split(self, chunks: list[str]) -> list[np.ndarray]:
        """Ids of chunks, from those of their words."""
        words = [self.words.findall(c) for c in chunks]
        distinct = list(dict.fromkeys(chain.from_iterable(words)))
        ids = dict(zip(distinct, self._merge(distinct)))
        return [ids[one[0]] if len(one) == 1 else np.concatenate([ids[w] for w in one]) for one in words]

    def _merge(self, words: list[str]) -> list[np.ndarray]:
        """Ids of words.

        A long word is cut into blocks, and the ids around each cut are made
        anew.  A row of ids is that of its bytes if every two neighbours in it
        are those of their own bytes, so only the seams need a look; where one
        fails, the word is tried again in larger blocks.
        """
        raw = [w.encode() for w in words]
        found: list = [None] * len(raw)
        todo, size = list(range(len(raw))), BLOCK_BYTES
        while todo:
            blocks = [[raw[i][a : a + size if a + 2 * size <= len(raw[i]) else None] for a in range(0, max(1, len(raw[i]) - size + 1), size)] for i in todo]
            ids = iter(self._contracted(list(chain.from_iterable(blocks))))
            for i, joined in zip(todo, self._joined([[next(ids) for _ in own] for own in blocks])):
                found[i] = joined
            todo, size = [i for i in todo if found[i] is None], 4 * size
        return found

    def _joined(self, words: list[list[np.ndarray]]) -> list[np.ndarray | None]:
        """Ids of words from those of their blocks; None where that fails."""
        text = lambda ids: b"".join(self.pieces[i] for i in ids.tolist())
        reach = [min(SEAM_TOKENS, (min(map(len, own)) - 1) // 2) for own in words]
        cut = [len(own) > 1 and k > 0 for own, k in zip(words, reach)]
        made = iter(self._contracted([text(a[-k:]) + text(b[:k]) for own, k, c in zip(words, reach, cut) if c for a, b in zip(own, own[1:])]))
        found: list = []
        edges: list[list[tuple[int, int]]] = []
        for own, k, c in zip(words, reach, cut):
            edges.append([])
            found.append(own[0] if len(own) == 1 else None)
            if c:
                seams = [next(made) for _ in own[1:]]
                edges[-1] = [pair for a, s, b in zip(own, seams, own[1:]) for pair in ((int(a[-k - 1]), int(s[0])), (int(s[-1]), int(b[k])))]
                inner = [own[0][:-k], *[x for s, b in zip(seams, own[1:]) for x in (s, b[k:-k])]]
                found[-1] = np.concatenate([*inner, own[-1][-k:]])
        pairs = list(dict.fromkeys(chain.from_iterable(edges)))
        whole = {p for p, ids in zip(pairs, self._contracted([self.pieces[a] + self.pieces[b] for a, b in pairs])) if tuple(ids.tolist()) == p}
        return [ids if whole.issuperset(own) else None for ids, own in zip(found, edges)]

    def _contracted(self, raw: list[bytes]) -> list[np.ndarray]:
        """Ids of byte strings by the recursive query, some 200,000 bytes at a time."""
        order = sorted(range(len(raw)), key=lambda i: len(raw[i]))
        found: list = [None] * len(raw)
        first = 0
        while first < len(order):
            last, size = first, 0
            while last < len(order) and (last == first or size + len(raw[order[last]]) <= 200_000):
                size += len(raw[order[last]])
                last += 1
            part = order[first:last]
            for i, ids in zip(part, self._contract([self.byte_ids[np.frombuffer(raw[i], np.uint8)] for i in part])):
                found[i] = ids
            first = last
        return found

    def _contract(self, tokens: list[np.ndarray]) -> list[np.ndarray]:
        """Merge until no pair is left.  The query keeps all its steps, so
        very long words take it several times, a bounded number of steps each."""
        still = True
        while still:
            lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            ends = np.cumsum(lengths)
            flat = np.concatenate(tokens)
            pos = np.arange(len(flat)) - np.repeat(ends - lengths, lengths)
            after = np.append(flat[1:], -1)
            after[ends - 1] = -1
            self.db.register("tokens", pa.table({
                "word": np.repeat(np.arange(len(tokens), dtype=np.int32), lengths),
                "pos": pos.astype(np.int32), "token": flat,
                "next_pos": (pos + 1).astype(np.int32), "next_token": after,
            }))
            state = self.db.execute(MERGE_SQL, {"steps": max(8, 3_000_000 // len(flat))}).fetchnumpy()
            self.db.unregister("tokens")
            tokens = np.split(state["token"], np.flatnonzero(np.diff(state["word"])) + 1)
            still = bool(state["open"][0])
        return tokens

    def _decode(self, runs: list[bytes]) -> list[bytes]:
        """Bytes of runs of ids, each given as its 32-bit numbers."""
        found: list[bytes] = []
        for i in range(0, len(runs), 50_000):
            part = runs[i : i + 50_000]
            lengths = np.fromiter(map(len, part), np.int64, len(part)) // 4
            flat = np.frombuffer(b"".join(part), np.int32)
            self.db.register("ids", pa.table({
                "item": np.repeat(np.arange(len(part), dtype=np.int32), lengths), "pos": np.arange(len(flat), dtype=np.int32), "token": flat,
            }))
            found += [x or b"" for (x,) in self.db.execute(DECODE_SQL).fetchall()]
            self.db.unregister("ids")
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.by_chunk.expand(*distinct_chunks(texts))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, lists: pa.Array) -> pa.Array:
        lists = pa.concat_arrays([lists.fill_null([])])
        offsets = value_offsets(lists).astype(np.int64)
        ids = np.ascontiguousarray(lists.values.fill_null(-1).to_numpy()[offsets[0] : offsets[-1]], np.int32)
        offsets = offsets - offsets[0]
        known = np.where((ids >= 0) & (ids < len(self.leads)), ids, -1)
        cut, marks = self.leads[known], self.marks[known]
        cut |= marks
        cut[1:] |= marks[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        places = (np.append(starts, len(ids)) * 4).astype(np.int32)
        runs = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(ids)])
        data, ends = self.by_run.expand(*distinct_values(runs), np.searchsorted(starts, offsets))
        return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


@lru_cache(maxsize=2)
def bpe_tables(path: str) -> BpeTables:
    return BpeTables(path)


def _replace(df: DataFrame, column: str, made: list[T.StructField], make, slice_size: int) -> DataFrame:
    """Put the columns ``made`` in the place of ``column``; ``make`` turns an
    Arrow array of its values into theirs."""
    others = [c for c in df.columns if c != column and c not in [f.name for f in made]]
    df = df.select(*[df[f"`{c}`"] for c in others], df[f"`{column}`"])
    schema = T.StructType([*df.schema.fields[:-1], *made])
    names, last = schema.names, len(others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, last, slice_size):
                yield pa.RecordBatch.from_arrays([*part.columns[:last], *make(part.column(last))], names=names)

    return df.mapInArrow(run, schema)


def _ids_field(name: str) -> T.StructField:
    return T.StructField(name, T.ArrayType(T.IntegerType()))


def encode_texts(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by ``ids``, its token ids (array of int).

    ``rank_file`` lists base64 tokens and their ranks, which are the ids.  No
    special tokens are recognised.  A null or empty text has no ids; a column
    that is already called ``ids`` gives way; rows and other columns stay as
    they are, repeated rows included.
    """
    return _replace(df, text, [_ids_field(ids)], lambda x: [bpe_tables(rank_file).encode(x)], 4 << 20)


def decode_ids(df: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace the array column ``ids`` by ``decoded``, the bytes it stands for.

    A null or empty array gives no bytes, and so does an id, null included,
    that the vocabulary lacks.
    """
    df = df.withColumn(ids, F.col(ids).cast("array<int>"))
    made = [T.StructField(decoded, T.BinaryType())]
    return _replace(df, ids, made, lambda x: [bpe_tables(rank_file).decode(x)], 1 << 20)


def encode_and_decode(df: DataFrame, rank_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encode_texts``, then ``decode_ids`` on its ids, which stay, in one
    pass: a check of the vocabulary against the texts at hand."""

    def make(texts: pa.Array) -> list[pa.Array]:
        encoded = bpe_tables(rank_file).encode(texts)
        return [encoded, bpe_tables(rank_file).decode(encoded)]

    return _replace(df, text, [_ids_field(ids), T.StructField(decoded, T.BinaryType())], make, 4 << 20)
