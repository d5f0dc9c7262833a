"""64-bit digests of many byte windows at once, computed with array operations."""

from __future__ import annotations

import numpy as np

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)


def scatter(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers to well-mixed 64-bit integers, one to one."""
    h = values * _A
    h ^= h >> np.uint64(31)
    h *= _B
    h ^= h >> np.uint64(29)
    h *= _A
    h ^= h >> np.uint64(32)
    return h


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Digest of two digests; the order matters."""
    h = left * _A
    h += right
    h ^= h >> np.uint64(29)
    h *= _B
    return h


BYTE_DIGESTS = scatter(np.arange(1, 257, dtype=np.uint64))


def window_digests(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the digest of ``data[i:i + length]`` for every ``i`` where it fits.

    Digests of doubling widths are built from each other, so a window of any length
    costs about ``log2(length)`` passes.
    """
    out: dict[int, np.ndarray] = {}
    digests, width = BYTE_DIGESTS[data], 1
    for length in sorted(lengths):
        if len(data) < length:
            out[length] = np.empty(0, np.uint64)
            continue
        while width * 2 <= length:
            digests, width = combine(digests[:-width], digests[width:]), width * 2
        gap = length - width
        out[length] = combine(digests[:-gap], digests[gap:]) if gap else digests
    return [out[length] for length in lengths]
