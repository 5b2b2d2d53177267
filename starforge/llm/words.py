"""Split texts into the words that byte-level tokenizers encode one by one.

Splitting and looking up words is done for a whole piece of a batch at once in numpy. Each
distinct word is encoded once per worker.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import regex

from starforge.llm.hashing import range_hashes

#: Split pattern of the byte-level vocabularies. White space is the Unicode property, without
#: the ASCII separators 1C to 1F. ``word_starts`` finds the same words.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@cache
def _classes() -> np.ndarray:
    """Class of every Unicode character."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        every = "".join(map(chr, range(first, last)))
        for name, kind in (("White_Space", _SPACE), ("L", _LETTER), ("N", _NUMBER)):
            for run in regex.finditer(rf"\p{{{name}}}+", every):
                classes[first + run.start():first + run.end()] = kind
    return classes


def word_starts(points: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Where words start in the characters of joined texts; ``edge`` marks each text's start.

    A run of letters, numbers or other signs takes along a space before it. Of the white space
    before a run, the last character stands apart from the rest. After an apostrophe that no
    space precedes, the endings s, t, m, d, re, ve and ll make a word with it.
    """
    kind = _classes()[points]
    run = edge.copy()
    run[1:] |= kind[1:] != kind[:-1]
    inner = np.flatnonzero(run[1:] & ~edge[1:] & (kind[1:] != _SPACE)) + 1
    start = run
    start[inner[points[inner - 1] == 32]] = False
    start[inner[kind[inner - 1] == _SPACE] - 1] = True
    quote = np.flatnonzero((points == 39) & start)
    padded = np.concatenate((points, np.zeros(3, points.dtype)))
    closed = np.concatenate((edge, np.ones(3, bool)))
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~closed[quote + 1]
    long = (((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e")))
            | ((one == ord("l")) & (two == ord("l")))) & ~closed[quote + 1] & ~closed[quote + 2]
    start[quote[short | long] + 1] = False
    follow = np.concatenate((quote[short] + 2, quote[long] + 3))
    start[follow[follow < len(start)]] = True
    return start


class WordTable:
    """What each word encodes to: its token ids and the bytes that these stand for.

    ``encode`` gets a list of new words and returns a pair of bytes for each: the ids as
    little-endian 32-bit integers, and the decoded bytes. Words are known by a 64-bit hash of
    their characters. The table is emptied when it has grown beyond ``limit`` words.
    """

    def __init__(self, encode: Callable[[list[str]], list[tuple[bytes, bytes]]],
                 limit: int = 2_000_000):
        self.encode = encode
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.entries = np.zeros(0, np.int32)
        self.bounds = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self.data = [np.zeros(0, np.uint8), np.zeros(0, np.uint8)]
        #: The entry last seen for each leading part of a hash: answers most look-ups at once.
        self.recent_keys = np.zeros(1 << 20, np.uint64)
        self.recent = np.full(1 << 20, -1, np.int32)

    def _entries(self, hashes: np.ndarray, word: Callable[[int], str]) -> np.ndarray:
        slot = hashes >> np.uint64(44)
        entry = self.recent[slot]
        missed = np.flatnonzero((self.recent_keys[slot] != hashes) | (entry < 0))
        if not len(missed):
            return entry
        wanted, first, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, wanted)
        there = np.flatnonzero(at < len(self.keys))
        there = there[self.keys[at[there]] == wanted[there]]
        found = np.full(len(wanted), -1, np.int32)
        found[there] = self.entries[at[there]]
        fresh = np.flatnonzero(found < 0)
        if len(fresh):
            values = self.encode([word(int(missed[first[k]])) for k in fresh])
            found[fresh] = len(self.keys) + np.arange(len(fresh))
            for k in (0, 1):
                sizes = np.cumsum([len(value[k]) for value in values]) + self.bounds[k][-1]
                self.bounds[k] = np.concatenate((self.bounds[k], sizes))
                joined = np.frombuffer(b"".join([value[k] for value in values]), np.uint8)
                self.data[k] = np.concatenate((self.data[k], joined))
            self.keys = np.insert(self.keys, at[fresh], wanted[fresh])
            self.entries = np.insert(self.entries, at[fresh], found[fresh])
        entry[missed] = found[back]
        self.recent_keys[slot[missed]] = hashes[missed]
        self.recent[slot[missed]] = entry[missed]
        return entry

    def _join(self, entries: np.ndarray, k: int, unit: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Values of the entries side by side, and the running sums of their lengths."""
        bounds = self.bounds[k] // unit.itemsize
        size = bounds[entries + 1] - bounds[entries]
        ends = np.concatenate(([0], np.cumsum(size)))
        place = np.arange(ends[-1]) + np.repeat(bounds[entries] - ends[:-1], size)
        return self.data[k].view(unit)[place], ends

    def look_up(self, texts: list[str | None], decode: bool = True) -> tuple[np.ndarray, ...]:
        """Ids of all texts side by side and the n + 1 offsets of the texts in them.

        With ``decode`` the decoded bytes and their offsets follow. A null text has no words.
        """
        if len(self.keys) > self.limit:
            self._clear()
        texts = [text or "" for text in texts]
        joined = "".join(texts)
        offsets = np.concatenate(([0], np.cumsum([len(text) for text in texts], dtype=np.int64)))
        if not joined:
            none = np.zeros(len(offsets), np.int64)
            return np.zeros(0, "<i4"), none, np.zeros(0, np.uint8), none
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        edge = np.zeros(len(points), bool)
        edge[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(word_starts(points, edge))
        ends = np.concatenate((starts[1:], [len(points)]))
        value = (points + np.uint64(0x51ED27)) * np.uint64(0xD6E8FEB86659FD93)
        hashes = range_hashes(value ^ (value >> np.uint64(32)), starts, ends)
        entries = self._entries(hashes, lambda k: joined[starts[k]:ends[k]])
        words = np.searchsorted(starts, offsets)
        ids, id_ends = self._join(entries, 0, np.dtype("<i4"))
        if not decode:
            return ids, id_ends[words]
        text, text_ends = self._join(entries, 1, np.dtype(np.uint8))
        return ids, id_ends[words], text, text_ends[words]
