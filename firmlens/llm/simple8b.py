"""Simple-8b: word-aligned packing of unsigned integers, vectorised.

Every 64-bit word has a 4-bit selector and 60 bits of payload, which hold as
many of the next numbers as the selector's width allows.  A number of more
than 60 bits follows an escape word as a word of its own.  Numbers are packed
in blocks of ``BLOCK``; the word at which each block begins is kept, so blocks
are packed and unpacked side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
# Selector -> how many numbers a word holds, and their bits; selector 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1], np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60, 64], np.uint8)
ESCAPE = 15


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each number needs (0 for 0)."""
    if not len(values) or int(values.max()) < 2**53:
        return np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    high, low = (values >> np.uint64(32)).astype(np.float64), (values & np.uint64(0xFFFFFFFF)).astype(np.float64)
    return np.where(high > 0, np.frexp(high)[1] + 32, np.frexp(low)[1]).astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For each place of the rows of ``bits``: the selector whose word takes
    the most numbers from there on.  Rows end in enough zeros."""
    best = np.full(bits.shape, ESCAPE, np.uint8)
    widest = {1: bits}  # the widest of the next 2^k numbers
    span = 1
    while span < 32:
        last, step = widest[span], span
        span *= 2
        both = last.copy()
        np.maximum(both[:, :-step], last[:, step:], out=both[:, :-step])
        widest[span] = both
    for selector in range(13, -1, -1):
        count, width = int(COUNTS[selector]), WIDTHS[selector]
        part = 1 << (count.bit_length() - 1)
        fits = widest[part] <= width
        if count > part:
            fits[:, : part - count] &= fits[:, count - part :]
        best[fits] = selector
    return best


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all numbers, and the word at which each block begins."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    blocks = -(-n // BLOCK)
    padded = np.zeros((blocks, BLOCK + 64), np.uint64)
    whole = n // BLOCK
    padded[:whole, :BLOCK] = values[: whole * BLOCK].reshape(whole, BLOCK)
    if blocks > whole:
        padded[whole, : n - whole * BLOCK] = values[whole * BLOCK :]
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = n - (blocks - 1) * BLOCK
    choice = _selectors(_bits(padded.ravel()).reshape(padded.shape))

    # Follow the words of all blocks at once: each step takes one word of every block.
    at, row = np.zeros(blocks, np.int64), np.arange(blocks)
    rows, places = [], []
    while len(row):
        rows.append(row)
        places.append(at)
        at = at + COUNTS[choice[row, at]]
        left = at < sizes[row]
        row, at = row[left], at[left]
    row, place = np.concatenate(rows), np.concatenate(places)
    order = np.argsort(row * np.int64(BLOCK) + place)
    row, place = row[order], place[order]
    selector = choice[row, place]

    words = selector.astype(np.uint64) << np.uint64(60)
    for kind in np.unique(selector):
        if kind != ESCAPE:
            mine = np.flatnonzero(selector == kind)
            held = words[mine]
            for i in range(COUNTS[kind]):
                held |= padded[row[mine], place[mine] + i] << np.uint64(i * int(WIDTHS[kind]))
            words[mine] = held
    begins = np.searchsorted(row, np.arange(blocks))
    escaped = np.flatnonzero(selector == ESCAPE)
    if len(escaped):
        words = np.insert(words, escaped + 1, padded[row[escaped], place[escaped]])
        begins = begins + np.searchsorted(escaped, begins)
    return words, begins.astype(np.int32)


def unpack(words: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` put into ``words``."""
    if not n:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.uint8)
    raw = np.zeros(len(words), bool)
    if (selector == ESCAPE).any():
        # A raw word may look like an escape: in a run of such words, every second one is raw.
        raw = _raw_words(selector)
    coded = ~raw
    counts = np.where(coded, COUNTS[selector], 0)
    block = np.searchsorted(begins, np.arange(len(words)), "right") - 1
    ends = np.cumsum(counts)
    base = np.append(0, ends)[begins]  # numbers before each block, padding included
    within = ends - counts - base[block]
    sizes = np.full(len(begins), BLOCK)
    sizes[-1] = n - (len(begins) - 1) * BLOCK
    counts = np.minimum(counts, sizes[block] - within)
    counts[raw] = 0
    ends = np.cumsum(counts)
    found = np.repeat(words, counts)
    step = np.arange(len(found)) - np.repeat(ends - counts, counts)
    width = np.repeat(WIDTHS[selector], counts)
    found >>= step.astype(np.uint64) * width
    found &= (np.uint64(1) << np.minimum(width, 60).astype(np.uint64)) - np.uint64(1)
    if raw.any():
        found[(ends - counts)[np.flatnonzero(raw) - 1]] = words[raw]
    return found


def _raw_words(selector: np.ndarray) -> np.ndarray:
    """Which words are the raw numbers that follow escapes."""
    raw = np.zeros(len(selector), bool)
    for i in np.flatnonzero(selector == ESCAPE):
        if not raw[i]:
            raw[i + 1] = True
    return raw
