"""Words of many texts at once, as 64-bit hashes in numpy."""

from __future__ import annotations

import numpy as np

from starforge.llm.hashing import range_hashes


def _byte_values() -> np.ndarray:
    """A random value per byte, equal for both letter cases; zero for what parts words."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    for byte in range(128):
        if not chr(byte).isalnum():
            values[byte] = 0
    return values


_VALUES = _byte_values()


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the n + 1 word offsets of the texts.

    A word is a run of ASCII letters and digits or non-ASCII characters; ASCII case and
    everything between words are ignored. ``data`` and ``offsets`` are as given by
    ``texts.flat_bytes``. With ``stem``, only the first so many bytes of a word count, and shorter
    words hash to zero.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = _VALUES[data]
    inside = values > 0
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    words = np.searchsorted(starts, offsets)
    whole = ends - starts >= stem
    if stem:
        ends = np.minimum(ends, starts + stem)
    return np.where(whole, range_hashes(values, starts, ends), np.uint64(0)), words
