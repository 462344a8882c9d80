"""Words of many texts at once: where they stand in the UTF-8 bytes, and their hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1 << 20

_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


class Words(NamedTuple):
    """Words in reading order: row of the text, first byte and size in ``data``, and a 64-bit hash."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    hash: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all of them."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


_UP, _DOWN = powers(_STEP, 2 * BYTES_AT_ONCE), powers(_BACK, 2 * BYTES_AT_ONCE)


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(_STEP, len(values)))])
    return mixed((total[width:] - total[:n]) * powers(_BACK, n) + np.uint64(width))


def text_slices(batches: Iterable[pa.RecordBatch], column: int, most: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``most`` bytes of text, or one row: rows, bytes, edges of the texts.

    A null text counts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        lo = 0
        while lo < len(texts):
            hi = max(lo + 1, int(np.searchsorted(edges, edges[lo] + most, "right")) - 1)
            yield batch.slice(lo, hi - lo), data[edges[lo] : edges[hi]], edges[lo : hi + 1] - edges[lo]
            lo = hi


def find_words(data: np.ndarray, edges: np.ndarray, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """The words between ``separators`` (ASCII) of the texts whose bytes ``edges`` delimits.

    ``lower`` hashes A-Z as a-z. Long texts are worked through in parts of
    about ``BYTES_AT_ONCE`` that end between words.
    """
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    value = _BYTE.copy()
    if lower:
        value[65:91] = value[97:123]
    opens = edges[:-1][edges[:-1] < edges[1:]]
    found, lo = [], 0
    while lo < len(data):
        hi = min(len(data), lo + BYTES_AT_ONCE)
        while hi < len(data) and not apart[data[hi]]:
            near = np.flatnonzero(apart[data[hi : hi + 4096]])
            hi = min(len(data), hi + (int(near[0]) if len(near) else 4096))
        part = data[lo:hi]
        inside = ~apart[part]
        first = np.zeros(hi - lo + 1, bool)
        first[opens[np.searchsorted(opens, lo) : np.searchsorted(opens, hi)] - lo] = True
        first[-1] = True
        starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])))
        ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
        up, down = (_UP, _DOWN) if len(part) <= len(_UP) else (powers(_STEP, len(part)), powers(_BACK, len(part)))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value[part] * up[: len(part)])])
        found.append((starts + lo, ends - starts, mixed((total[ends] - total[starts]) * down[starts])))
        lo = hi
    start, size, hashes = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(data, np.searchsorted(edges, start, "right") - 1, start, size, hashes)


def texts_at(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The texts that stand at the given places in ``data``."""
    edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    taken = data[np.arange(edges[-1]) + np.repeat(start - edges[:-1], size)]
    large = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(taken)))
    return large.cast(pa.string())
