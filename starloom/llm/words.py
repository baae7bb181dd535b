"""Whole texts as arrays of word hashes, straight from Arrow's buffers.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. A word's
64-bit hash depends on its bytes alone, so it is the same in every process. Long texts
are hashed a few megabytes at a time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starloom.session import bound_batches as bound_batches

#: Words in a shingle.
SHINGLE = 5
_STEP = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (one more at the end).
    A null text counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = offsets[0] if len(offsets) else 0
    return raw[first : offsets[-1] if len(offsets) else 0], offsets - first


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(1 << 12)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, starts``: the words of text ``i`` are ``hashes[starts[i]:starts[i + 1]]``."""
    global _POWERS
    raw, offsets = buffers(texts)
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]  # a text's first word never continues the text before
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    longest = int((ends - begins).max(initial=1))
    if longest > len(_POWERS):
        _POWERS = _powers(longest)
    hashes = np.empty(len(begins), np.uint64)
    k = 0
    while k < len(begins):
        top = max(k + 1, int(np.searchsorted(ends, begins[k] + _STEP, "right")))
        a, b = begins[k], ends[top - 1]
        own, lengths = begins[k:top] - a, ends[k:top] - begins[k:top]
        part = _LOWER[raw[a:b]].astype(np.uint64) + np.uint64(1)
        part *= inside[a:b]
        first = np.zeros(b - a, np.int64)
        first[own[1:]] = np.diff(own)
        place = np.arange(b - a) - np.cumsum(first)
        part *= _POWERS[np.minimum(place, longest - 1)]
        hashes[k:top] = mix(np.add.reduceat(part, own) + lengths.astype(np.uint64))
        k = top
    return hashes, np.searchsorted(begins, offsets)


def shingles(
    hashes: np.ndarray, starts: np.ndarray, size: int = SHINGLE
) -> tuple[np.ndarray, np.ndarray]:
    """``shingles, starts`` of every run of ``size`` words within a text; a shorter text
    with any word has one shingle, its words together."""
    counts = np.diff(starts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_starts = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(out_starts[-1]) + np.repeat(starts[:-1] - out_starts[:-1], made)
    last = np.repeat(starts[1:], made)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k
        word = hashes[np.minimum(there, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = np.where(there < last, out * _BASE + word, out)
    return mix(out), out_starts


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Return freed memory to the system. Spark keeps Python workers for later jobs, and they
    would keep all that they once needed."""
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def slices(texts: pa.Array, most: int = 1 << 19, rows: int = 1 << 14) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` of at most ``rows`` texts and ``most`` bytes, or of one
    longer text, each with the index of its first text. Memory is released after the last."""
    _, offsets = buffers(texts)
    k = 0
    while k < len(texts):
        top = max(k + 1, int(np.searchsorted(offsets, offsets[k] + most, "right")) - 1)
        top = min(top, k + rows)
        yield k, texts.slice(k, top - k)
        k = top
    release_memory()
