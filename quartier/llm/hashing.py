"""Vectorised hashing of the words of Arrow string columns.

Texts are handled as one UTF-8 buffer per batch: the word separators are
ASCII, so no character is ever split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a longer single text is hashed on its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SEEDS = mixed(np.arange(1, 513, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)

_space = np.zeros(256, bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
_letters = np.arange(256)
_letters[ord("A"):ord("Z") + 1] += 32
_values = mixed((_letters.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as ``(first row, bytes, offsets)``; nulls must be filled before."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], width, len(column) + 1 + column.offset)[column.offset:]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], (offsets[row:end + 1] - offsets[row]).astype(np.int64)
        row = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, at least ``n`` of them."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, CHUNK_BYTES)
        steps = [np.full(n, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.cumprod(s, dtype=np.uint64) for s in steps)
    return _powers


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word (A-Z as a-z) and the position of each text's first word.

    The second array has one entry more than there are texts.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _space[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after)
    up, down = powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_values[data] * up[:n], out=total[1:])
    hashes = mixed((total[ends + 1] - total[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one element, its whole sequence; one without
    words has none.
    """
    words, first = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size if len(runs) else 0):
        runs += words[j:j + len(runs)] * SEEDS[j]
    runs = mixed(runs)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            short = (words[a:b] * SEEDS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mixed(np.array([short], np.uint64))
        else:
            yield np.empty(0, np.uint64)
