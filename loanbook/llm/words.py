"""Hashed words and shingles of whole texts, taken from Arrow string columns without Python strings.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Its hash is a
polynomial over its bytes modulo 2**64, read off running sums, so that the work per
text is a few passes over its bytes however long the text or its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROOT = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_PIECE = 1 << 19
_BLOCK = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _ROOT, np.uint64)
    down = np.full(size, pow(_ROOT, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64 bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array | pa.ChunkedArray, size: int = _BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into the bytes) for runs of rows of some ``size`` bytes; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut bytes into short pieces without cutting a word; one word longer than a piece stays whole."""
    at = 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        while end < len(data):
            spaces = np.flatnonzero(SPACE[data[at:end]])
            row = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            cut = max(row, at + int(spaces[-1]) + 1 if len(spaces) else at)
            if cut > at:
                end = cut
                break
            end = min(at + 2 * (end - at), len(data))
        yield at, end
        at = end


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word in reading order, its first byte's place, and the offsets of the rows into the words.

    With ``lower``, letters A to Z count as lower case.
    """
    values = _LOWER if lower else _EXACT
    hashes, places = [], []
    for at, end in _pieces(data, offsets):
        part = data[at:end]
        space = SPACE[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:] = np.append(space[:-1], True) if len(part) else True
        rows = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        edge[rows] = True
        starts = np.flatnonzero(edge[:-1] & ~space)
        after = np.append(space[1:], True)
        after[rows[rows > 0] - 1] = True
        ends = np.flatnonzero(after & ~space) + 1
        up, down = _powers(max(_PIECE, 1 << (len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    place = np.concatenate(places)
    return np.concatenate(hashes), place, np.searchsorted(place, offsets)


def joined(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of so many neighbouring words; rows are not told apart."""
    count = max(0, len(hashes) - length + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(_ROOT) + hashes[i : i + count]
    return mix(runs)


def shingles(column: pa.Array | pa.ChunkedArray, length: int = 5) -> Iterator[np.ndarray]:
    """The shingle hashes of each row in reading order, repeats kept.

    Words are compared in lower case. A text of fewer words than a shingle has one shingle of all its words; a text
    without words has none.
    """
    for _, data, offsets in text_blocks(column):
        hashes, _, rows = words(data, offsets)
        runs = joined(hashes, length)
        for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            if end - start >= length:
                yield runs[start : end - length + 1]
            else:
                yield joined(hashes[start:end], end - start) if end > start else runs[:0]
