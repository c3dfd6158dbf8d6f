"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

Inside an Arrow batch the texts of a column lie back to back in one buffer.
Finding and hashing words there costs a few vector operations per byte and
no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: True for the bytes that separate words: space, tab, LF, VT, FF and CR.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

#: A random odd number for each byte; capital A-Z count as small letters.
FOLDED_CODES = (np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * 2 + 1)[_LOWER]


class TextBlock(NamedTuple):
    """Some consecutive rows: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word ``w`` is ``data[starts[w]:ends[w]]``; row ``i`` has the words
    ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's rows in order, nulls as empty texts, in blocks of at most
    ``max_bytes`` (a longer text is a block of its own)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(block: TextBlock, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Longest runs of bytes that are no separators; no word spans two rows."""
    inside = ~separators[block.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    if len(known.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known[base] = np.cumprod(steps, dtype=np.uint64)
    return known[base]


def hash_words(block: TextBlock, words: Words, codes: np.ndarray = FOLDED_CODES) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands.

    Differences of one running polynomial sum give the sum of each word;
    long texts are summed in pieces, so memory follows the block size."""
    out = np.empty(len(words.starts), np.uint64)
    first = 0
    while first < len(out):
        base = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, base + BLOCK_BYTES, "right")))
        piece = codes[block.data[base : words.ends[last - 1]]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _powers(_BASE, len(piece))[: len(piece)], out=sums[1:])
        starts, ends = words.starts[first:last] - base, words.ends[first:last] - base
        out[first:last] = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(piece))[starts]
        first = last
    return mix(out)


def sum_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values[rows[i]:rows[i + 1]]`` for each row, 0 for empty rows."""
    sums = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[rows[1:]] - sums[rows[:-1]]
