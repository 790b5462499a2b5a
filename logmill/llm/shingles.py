"""Hashed word shingles of whole texts, computed on columns of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Texts hashed at once; bounds the working memory unless one text is longer.
_SLICE_BYTES = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word; ``bounds`` are the texts' limits in ``data``."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE | np.uint64(1), np.uint64))
    values = _BYTE[data[starts[0]:]] * powers[place]
    values[~inside[starts[0]:]] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(bounds, starts, "right") - 1


def _sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    words, text = _word_hashes(data, bounds)
    ends = np.searchsorted(text, np.arange(len(bounds)))
    weights = mix(np.arange(1, width + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    n = max(0, len(words) - width + 1)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows += words[k : k + n] * weights[k]
    windows = mix(windows)
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= width:
            s = np.sort(windows[a : b - width + 1])
            out.append(s[np.append(True, s[1:] != s[:-1])])
        elif b > a:
            out.append(mix((words[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(words[:0])
    return out


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as a sorted array of 64-bit hashes.

    A text of fewer words has one shingle, all its words; NULL or no word
    gives an empty array.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield from _sets(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], width)
        at = to
