"""Words of texts as codes into the distinct words of a batch."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from firmlens.llm.chunks import text_bytes

# What each byte counts as: A-Z in lower case, everything else itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] = np.arange(0x61, 0x7B)

# The same, but every ASCII character other than a letter or digit parts words.
LETTERS_AND_DIGITS = LOWER.copy()
LETTERS_AND_DIGITS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def word_codes(texts: pa.Array, table: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of the texts, the word at each place, and where each
    text's words begin (one more entry than texts).

    Words are runs without ASCII white space after ``table`` has replaced each
    byte; it may change ASCII only.  A null text has none.  The distinct words may
    include an empty one that is at no place.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, object), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(table[data]))
    parts = pc.ascii_split_whitespace(plain)
    coded = parts.flatten().dictionary_encode()
    words, codes = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
    bounds = parts.offsets.to_numpy().astype(np.int64)
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty part
        filled = codes != empty
        bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
        codes = codes[filled]
    return words, codes, bounds


def word_hashes(words: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, the same on every machine."""
    return pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
