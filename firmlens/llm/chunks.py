"""Encode texts through their distinct chunks.

Byte-level BPE splits a text into words before it merges bytes.  Cutting a
text where such a word always begins leaves its ids unchanged, while the few
distinct chunks of a batch are encoded once instead of each time they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

# Kinds of bytes.  Visible bytes begin a character that is never white space:
# printable ASCII and the UTF-8 lead bytes other than those of U+0085, U+00A0,
# U+1680, U+2000 and above, and U+3000.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False
_LETTER, _MARK, _QUOTE = 1, 2, 4
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(0x21, 0x30), *range(0x3A, 0x7F)]] = _MARK
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[0x27] = _QUOTE  # may begin a contraction

SLICE_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose values in ``column`` hold up to
    ``max_bytes`` bytes or list items (a larger value forms a slice of its own)."""
    if not batch.num_rows:
        return
    offsets = value_offsets(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def value_offsets(values: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type) or pa.types.is_large_list(values.type)
    kind = np.int64 if wide else np.int32
    raw = values.buffers()[1]
    if raw is None or not len(values):
        return np.zeros(len(values) + 1, kind)
    return np.frombuffer(raw, kind)[values.offset : values.offset + len(values) + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    texts = pa.concat_arrays([texts.fill_null("")])
    offsets = value_offsets(texts).astype(np.int64)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 ``data`` where a word of the byte-level split pattern
    begins whatever surrounds it: at a space before a visible character,
    between ASCII letters and marks, and around a line end between visible
    characters.  Other words may begin elsewhere."""
    start = np.zeros(len(data), bool)
    if len(data) > 1:
        start[:-1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
        kind = _KIND[data]
        before, here = kind[:-1], kind[1:]
        start[1:] |= ((before == _LETTER) & (here >= _MARK)) | ((before == _MARK) & (here == _LETTER))
        ends = np.flatnonzero(data[1:-1] == 0x0A) + 1
        ends = ends[(kind[ends - 1] > 0) & _VISIBLE[data[ends + 1]]]
        start[ends] = start[ends + 1] = True
    return start


def distinct_chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct chunks of the texts, the chunk at each place, and where each
    text's chunks begin (one more entry than texts)."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return [], np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    filled = np.diff(offsets) > 0
    cut = word_starts(data)
    last = offsets[1:][filled] - 1  # the next byte belongs to another text
    cut[last] &= (data[last] != 0x20) & (data[last] != 0x0A)
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    places = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data)))
    return *distinct_values(pieces), np.searchsorted(starts, offsets)


def distinct_values(values: pa.Array) -> tuple[list, np.ndarray]:
    """Distinct values as Python objects, and the one at each place."""
    coded = values.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s : s + n]`` of every (s, n), one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, len(values)) < 2**31 else np.int64
    shift = np.repeat((starts - (ends - lengths)).astype(kind), lengths)
    shift += np.arange(total, dtype=kind)
    return values[shift]


class PieceTable:
    """Values of distinct keys, kept between the batches of a worker.

    ``resolve`` turns a list of new keys into one sequence of numbers (or
    bytes) each.  The table starts anew when it holds ``limit`` keys, so its
    size doesn't follow the input.
    """

    def __init__(self, resolve: Callable[[list], Sequence], dtype: type = np.int32, limit: int = 600_000):
        self.resolve, self.dtype, self.limit = resolve, dtype, limit
        self.clear()

    def clear(self) -> None:
        """Forget all keys."""
        self.codes: dict = {}
        self.values = np.zeros(0, self.dtype)
        self.starts = np.zeros(1, np.int64)

    def find(self, keys: list) -> np.ndarray:
        """The place of each key in the table, after adding the new ones."""
        if len(self.codes) > self.limit:
            self.clear()
        codes = self.codes
        new = [k for k in keys if k not in codes]
        if new:
            found = self.resolve(new)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            if self.dtype is np.uint8:
                flat = np.frombuffer(b"".join(found), np.uint8)
            else:
                flat = np.fromiter(chain.from_iterable(found), self.dtype, int(lengths.sum()))
            base = len(codes)
            codes.update(zip(new, range(base, base + len(new))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.values = np.concatenate([self.values, flat])
        return np.fromiter(map(codes.__getitem__, keys), np.int64, len(keys))

    def expand(self, keys: list, indices: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values at each place of ``indices`` (into ``keys``), joined, and
        the offset at which each row's values begin; ``bounds`` has the rows'
        places."""
        places = self.find(keys)
        if not len(indices):
            return np.zeros(0, self.dtype), np.zeros(len(bounds), np.int64)
        at = places[indices]
        starts, lengths = self.starts[at], self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ragged_take(self.values, starts, lengths), ends[bounds]
