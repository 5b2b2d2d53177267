"""Hashes of many ranges of one array, read off running sums."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        powers = [np.cumprod(np.full(size, base, np.uint64)) for base in (MIX, _INVERSE)]
    return powers[0], powers[1]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes_at`` reads the hash of any range of ``values``."""
    powers, _ = _powers(1 << max(0, len(values) - 1).bit_length())
    with np.errstate(over="ignore"):
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[:len(values)])))


def range_hashes_at(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``range_hashes`` of the values behind some running sums."""
    _, inverse = _powers(1 << max(0, len(sums) - 2).bit_length())
    with np.errstate(over="ignore"):
        hashes = (sums[ends] - sums[starts]) * inverse[starts]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for each range; equal contents hash alike.

    The hash is a polynomial in the values, which should be well-mixed 64-bit numbers.
    """
    return range_hashes_at(running_sums(values), starts, ends)
