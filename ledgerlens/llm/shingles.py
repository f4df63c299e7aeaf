"""Hashes of words and word shingles, computed over whole Arrow batches at once.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Each word gets a 64-bit polynomial hash from running sums over the batch's
text buffer, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlens.llm.workers import free_models

WIDTH = 5
_SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    size = max(_SLICE_BYTES, 1 << (n - 1).bit_length()) if n else _SLICE_BYTES
    if size not in _powers:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > _SLICE_BYTES:
            return tables[0], tables[1]
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data``, and each text's first word."""
    space = _SPACES[data]
    before = np.empty(len(data), dtype=bool)
    before[:1] = True
    before[1:] = space[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = True
    starts = np.flatnonzero(before & ~space)
    after = np.empty(len(data), dtype=bool)
    after[-1:] = True
    after[:-1] = before[1:] | space[1:]
    ends = np.flatnonzero(after & ~space)
    forward, back = _power_tables(len(data))
    sums = np.cumsum(_CODES[data] * forward[: len(data)], dtype=np.uint64)
    head = np.where(starts > 0, sums[np.maximum(starts - 1, 0)], np.uint64(0))
    return mix((sums[ends] - head) * back[starts]), np.searchsorted(starts, offsets)


def batch_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a string column, slice by slice.

    Yields (first row, hashes, bounds): row ``first + i`` owns
    ``hashes[bounds[i]:bounds[i + 1]]``. Null and blank texts own none.
    """
    free_models()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, side="right")) - 1)
        part = offsets[row : stop + 1]
        hashes, bounds = _hash_words(data[part[0] : part[-1]], part - part[0])
        yield row, hashes, bounds
        row = stop


def shingle_hashes(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Hashes of the ``width``-word shingles of one text, in order; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    n = max(1, len(words) - width + 1)
    total = np.full(n, min(len(words), width), dtype=np.uint64)
    for k in range(min(width, len(words))):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)
