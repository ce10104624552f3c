"""Ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from firmlens.llm.chunks import PieceTable, distinct_chunks

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """The chunk table of one byte-level tokenizer file, one per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def resolve(chunks: list[str]) -> list[list[int]]:
        found: list[list[int]] = []
        for i in range(0, len(chunks), 4096):  # an encoding holds far more than its ids
            found += [x.ids for x in tokenizer.encode_batch_fast(chunks[i : i + 4096], add_special_tokens=False)]
        return found

    return PieceTable(resolve)


def encode_array(texts: pa.Array, path: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array and the offset of each text's ids.

    ``end_id``, if given, follows the ids of every text.  A null text counts
    as empty.
    """
    ids, offsets = piece_table(path).expand(*distinct_chunks(texts))
    if end_id is None:
        return ids, offsets
    ids = np.insert(ids, offsets[1:], end_id)
    return ids, offsets + np.arange(len(offsets))
