"""Vectorised hashing of byte spans in Arrow string columns.

Texts are hashed where they lie in the Arrow buffer, so a batch costs a few
numpy passes over its bytes instead of a Python loop over its words. Every
span hash depends on the bytes of the span only, never on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(
    1, 1 << 63, 256, dtype=np.uint64)

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        base = np.full(size, _BASE, np.uint64)
        inverse = np.full(size, _INVERSE, np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverses = np.cumprod(base), np.cumprod(inverse)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can pick a bucket."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values


class SpanHasher:
    """Polynomial hashes of any span of one byte array in constant time."""

    def __init__(self, data: np.ndarray):
        _grow_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[:len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverses[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position."""
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:count]) * _inverses[:count])


def text_blocks(texts: pa.Array, max_bytes: int = 1 << 20
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows in blocks of about ``max_bytes``: first row, bytes, offsets.

    ``offsets`` has one entry more than the block has rows. A null text has no
    bytes; a text longer than ``max_bytes`` makes a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the number of words before each text."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[:1], before[1:] = False, solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1:], after[:-1] = False, solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values[start:end]`` for each start and end."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=totals[1:])
    return totals[ends] - totals[starts]


def repeats(keys: np.ndarray) -> np.ndarray:
    """Marks each value that occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    marks = np.zeros(len(keys), bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks
