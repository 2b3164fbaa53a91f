"""Vectorised words and word n-grams of Arrow text columns.

A batch of texts is one byte array with document offsets. Words, their 64-bit
hashes and the hashes of word sequences are computed for all its documents at
once, in segments of bounded size, so that one very long text needs little
more memory than its own bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 19

#: Texts that are worked on at once have so many bytes, or are one text.
SLICE_BYTES = 1 << 21

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document offsets and bytes of a text column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of bounded size, measured by a text column."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        lo = 0
        while lo < batch.num_rows:
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def hashed_words(offsets: np.ndarray, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each document the number of words before it.

    ``breaks`` marks the bytes that separate words. A-Z hash as a-z. Words do not
    span documents.
    """
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    hashes, starts, lo = [], [], 0
    while lo < n:
        hi = min(n, lo + SEGMENT_BYTES)
        while hi < n:
            stop = np.flatnonzero(breaks[data[hi : hi + 4096]] | edge[hi : min(n, hi + 4096)])
            hi += int(stop[0]) if len(stop) else min(4096, n - hi)
            if len(stop):
                break
        inside = ~breaks[data[lo:hi]]
        before, after = np.zeros(hi - lo, bool), np.zeros(hi - lo, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        first = np.flatnonzero(inside & (edge[lo:hi] | ~before))
        lengths = np.flatnonzero(inside & (edge[lo + 1 : hi + 1] | ~after)) + 1 - first
        if len(first):
            at = np.flatnonzero(inside)
            powers = np.cumprod(np.full(int(lengths.max()), _BASE))
            values = _BYTE_CODES[data[lo:hi][at]] * powers[at - np.repeat(first, lengths)]
            hashes.append(mixed(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64)))
            starts.append(first + lo)
        lo = hi
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(offsets: np.ndarray, data: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each document the sorted distinct hashes of its ``width``-word sequences.

    A document with fewer words has its whole sequence as the only one; a document
    without words has none.
    """
    words, bounds = hashed_words(offsets, data, byte_set(WHITE_SPACE))
    windows = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for place in range(width):
        windows += words[place : place + len(windows)] * _PLACES[place]
    windows = mixed(windows)
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= width:
            own = np.sort(windows[lo : hi - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif hi > lo:
            whole = (words[lo:hi] * _PLACES[: hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
            yield mixed(np.array([whole], np.uint64))
        else:
            yield words[:0]
