"""Texts of Arrow batches as byte arrays, and vectorised hashes of their words and strings.

All hashes are fixed functions of the bytes, so every task of every run gives equal strings
equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _RANDOM.integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


class Block:
    """Some consecutive rows of a batch: their bytes back to back, and where each row begins.

    ``data`` holds the UTF-8 bytes of rows ``first`` to ``first + len(bounds) - 2`` of the
    batch; row i of the block is ``data[bounds[i]:bounds[i + 1]]``. Null texts are empty.
    """

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes, so that arrays with a number
    for each byte stay small. A longer text is a block of its own."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield Block(row, whole[ends[row] : ends[end]], ends[row : end + 1] - ends[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= _B
    x ^= x >> np.uint64(27)
    x *= _C
    x ^= x >> np.uint64(31)
    return x


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A name for each ordered pair of names."""
    return mix(left * _A + (right ^ (right >> np.uint64(32))) * _C + np.uint64(1))


class Words:
    """The words of a block: runs of bytes that ``separators`` doesn't mark.

    ``starts`` and ``ends`` are byte positions, ``rows`` the row of each word, ``names`` its
    hash, ``first`` the index of each row's first word (with one closing entry).
    """

    def __init__(self, block: Block, separators: np.ndarray = WHITE, lower: bool = False):
        data = LOWER[block.data] if lower else block.data
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = ~separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        inner = block.bounds[1:-1]
        begins[inner] |= inside[inner]  # a word doesn't go on from one row into the next
        self.starts = np.flatnonzero(begins)
        stops = np.zeros(len(data) + 1, dtype=bool)
        stops[1:] = inside[:-1] & (~inside[1:] | begins[1:])
        self.ends = np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, block.bounds)
        self.rows = np.repeat(np.arange(len(block)), np.diff(self.first))
        self.names = _word_names(data, self.starts, self.ends)
        self.data = data

    def __len__(self) -> int:
        return len(self.starts)


def _word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    codes = _BYTE_CODES[data[place + np.repeat(starts, lengths)]]
    longest = int(lengths.max())
    places = _PLACES if longest <= len(_PLACES) else np.concatenate([_PLACES, mix(np.arange(len(_PLACES), longest, dtype=np.uint64)) | np.uint64(1)])
    codes *= places[place]
    return mix(np.add.reduceat(codes, firsts) + lengths.astype(np.uint64))


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """A name for each ``width`` consecutive names, from names of spans that double in length."""
    if len(names) < width:
        return np.zeros(0, np.uint64)
    span = 1
    while span * 2 <= width:
        names = pair(names[:-span], names[span:])
        span *= 2
    return names if span == width else pair(names[: len(names) - (width - span)], names[width - span :])


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == width else np.minimum(values[: len(values) - (width - span)], values[width - span :])


def signed(names: np.ndarray) -> np.ndarray:
    """64-bit names as Spark's ``bigint``."""
    return names.view(np.int64)


def texts_of(column: pa.Array) -> list[str]:
    """The texts of a column, null as empty."""
    return ["" if x is None else x for x in column.to_pylist()]
