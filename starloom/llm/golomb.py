"""Sorted lists of hashes as Golomb-coded gaps, cut into one list for each owner."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def golomb_encode(values: np.ndarray, width: int) -> bytes:
    """Sorted distinct integers as Golomb-Rice coded gaps: the remainders of ``width``
    bits, then the quotients in unary."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    low = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - width :]
    high = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    return np.packbits(np.concatenate([low.ravel(), unary])).tobytes()


def golomb_decode(coded: bytes, count: int, width: int) -> np.ndarray:
    """The integers that ``golomb_encode`` was given."""
    bits = np.unpackbits(np.frombuffer(coded, np.uint8))
    low = np.zeros((count, 64), np.uint8)
    low[:, 64 - width :] = bits[: count * width].reshape(count, width)
    low = np.packbits(low, axis=1).view(">u8").ravel().astype(np.uint64)
    stops = np.flatnonzero(bits[count * width :])[:count]
    high = np.diff(stops, prepend=-1) - 1
    return np.cumsum((high.astype(np.uint64) << np.uint64(width)) + low, dtype=np.uint64)


def golomb_width(count: int, span: int) -> int:
    """Bits of a remainder for ``count`` values spread over ``span``."""
    return max(0, (span // max(int(count), 1)).bit_length() - 1)


def coded_parts(
    values: np.ndarray, owners: int, bits: int
) -> Iterator[tuple[int, int, int, int, bytes, slice]]:
    """Sorted distinct hashes of ``bits`` bits, cut into equal ranges, one for each owner:
    ``owner, base, count, width, coded`` and where the part lies in ``values``. The coded
    numbers are relative to ``base``."""
    owner = (values >> np.uint64(bits - 24)) * np.uint64(owners) >> np.uint64(24)
    starts = np.flatnonzero(np.diff(owner, prepend=np.uint64(owners)))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(values)]):
        width = golomb_width(b - a, (1 << bits) // owners)
        coded = golomb_encode(values[a:b] - values[a], width)
        yield int(owner[a]), int(values[a]), b - a, width, coded, slice(a, b)
