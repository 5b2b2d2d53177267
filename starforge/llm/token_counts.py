"""Token counts of whole texts by finite-state transducers, without building any tokens.

Two transducers are compiled from a byte-level BPE tokenizer. The first reads characters and
says where words start. All chunks of a batch run it side by side from every state; the state
maps of the chunks are composed by a parallel prefix scan, which gives each chunk its entry
state. The second reads the bytes of a word, and each of its transitions says by how many tokens
the count changes. Its states are compiled when a text first reaches them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import unicodedata
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.hashing import range_hashes
from starforge.llm.texts import bound_batches, pieces

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Characters that no text can hold: the end of a text, and a special token inside it.
TEXT_END, SPECIAL = "\ud800", "\ud801"

#: Character classes. The letters that can end a contraction have their own.
SPACE, BLANK, LETTER, NUMBER, SIGN, QUOTE, STMD, R, V, L, E, END = range(12)
#: States of the word transducer: what the current word consists of so far.
FRESH, LETTERS, NUMBERS, SIGNS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L, AFTER_SPACE, AFTER_BLANK = range(10)
#: Outputs, which add up: a word starts at this character, or at the one before.
HERE, BEFORE = 1, 2

#: Characters per chunk, and words whose counts a worker remembers.
CHUNK = 64
REMEMBERED = 1 << 20
#: Transitions kept before the byte transducer is compiled anew.
MOVES = 400_000


def _word_transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and output for every state and character class.

    A space belongs to the run of letters, numbers or other signs after it; of longer white space
    only the last character can. An apostrophe that starts a word makes one with a following s, t,
    m, d, re, ve or ll.
    """
    run = {SPACE: AFTER_SPACE, BLANK: AFTER_BLANK, NUMBER: NUMBERS, SIGN: SIGNS, QUOTE: SIGNS, END: FRESH}
    run |= dict.fromkeys((LETTER, STMD, R, V, L, E), LETTERS)
    follow = np.zeros((10, 12), np.uint8)
    output = np.zeros((10, 12), np.uint8)
    for state in range(10):
        for kind, target in run.items():
            out = HERE
            if kind == END:
                pass
            elif state in (AFTER_SPACE, AFTER_BLANK):
                if kind in (SPACE, BLANK):
                    out = 0
                else:
                    out = BEFORE if state == AFTER_SPACE else BEFORE + HERE
            elif state == target:
                out = 0
            # An apostrophe inside a run of signs, or after a space, belongs to that run.
            if kind == QUOTE and state not in (SIGNS, QUOTED, AFTER_SPACE):
                target = QUOTED
            if state == QUOTED:
                if kind in (SIGN, QUOTE):
                    out = 0
                target, out = {STMD: (FRESH, 0), R: (QUOTED_R, 0), V: (QUOTED_V, 0),
                               L: (QUOTED_L, 0)}.get(kind, (target, out))
            elif state in (QUOTED_R, QUOTED_V, QUOTED_L):
                if kind == (L if state == QUOTED_L else E):
                    target, out = FRESH, 0
                else:  # no contraction: the letter after the apostrophe began a word
                    out = BEFORE + (0 if target == LETTERS else out)
            follow[state, kind], output[state, kind] = target, out
    return follow, output


_FOLLOW, _OUTPUT = _word_transducer()


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Class of every character, as this tokenizer's version of Unicode has it.

    Characters about which two Unicode tables disagree are new; the tokenizer itself is asked.
    """
    classes = np.full(0x110000, SIGN, np.uint8)
    older = np.zeros(0x110000, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        every = "".join(map(chr, range(first, last)))
        older[first:last] = [{"L": LETTER, "N": NUMBER}.get(unicodedata.category(c)[0], SIGN) for c in every]
        for name, kind in (("White_Space", BLANK), ("L", LETTER), ("N", NUMBER)):
            for run in regex.finditer(rf"\p{{{name}}}+", every):
                classes[first + run.start():first + run.end()] = kind
    unsure = np.flatnonzero((classes != older) & (older > 0) & (classes != BLANK))
    asked = "".join(f"\na{chr(c)}\n1{chr(c)}" for c in unsure)
    starts = {span[0] for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(asked)}
    for k, c in enumerate(unsure):
        classes[c] = (LETTER if 6 * k + 2 not in starts else
                      NUMBER if 6 * k + 5 not in starts else SIGN)
    for kind, letters in ((SPACE, " "), (QUOTE, "'"), (STMD, "stmd"), (R, "r"), (V, "v"), (L, "l"), (E, "e"),
                          (END, TEXT_END + SPECIAL)):
        classes[[ord(c) for c in letters]] = kind
    return classes


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Where words start in a row of character classes; text ends count as words of their own."""
    lanes = -(-len(kinds) // CHUNK)
    padded = np.full(lanes * CHUNK, END, np.uint8)
    padded[:len(kinds)] = kinds
    steps = np.ascontiguousarray(padded.reshape(lanes, CHUNK).T)
    states = len(_FOLLOW)
    by_kind = np.ascontiguousarray(_FOLLOW.T)
    maps = by_kind[steps[0]]
    for step in steps[1:]:
        maps = by_kind[step[:, None], maps]
    # After each round a map covers twice as many chunks; in the end, all chunks up to its own.
    reach = 1
    while reach < lanes:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.concatenate(([FRESH], maps[:-1, FRESH])).astype(np.uint8)
    outputs = np.empty_like(steps)
    for k, step in enumerate(steps):
        at = step.astype(np.intp) * states + state
        outputs[k] = _OUTPUT.T.ravel()[at]
        state = by_kind.ravel()[at]
    found = outputs.T.ravel()[:len(kinds)]
    starts = (found & HERE) > 0
    starts[:-1] |= (found[1:] & BEFORE) > 0
    return starts


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted({*range(256)} - {*visible})
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTransducer:
    """Counts the BPE tokens of a word while it reads the word's bytes.

    What the tokens of a longer word will be depends on the last bytes that may still begin a
    token, and on the last token and the count at each place among them. That is a state; there
    are finitely many. The vocabulary's merges must each make a token of their own.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {left + right: (left, right) for left, right in merges}
        if len(self.parts) != len(merges):
            raise ValueError("two merges make the same token")
        self.tokens = {bytes([b]) for b in range(256)} | set(self.parts)
        self.beginnings = {token[:k] for token in self.tokens for k in range(len(token))}
        self._clear()

    def _clear(self) -> None:
        #: A state: open bytes, last token and relative count at each place among them.
        self.states = [(b"", (None,), (0,))]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stood at one edge of a token while it grew, each with the rank of the merge
        that took it in."""
        edge = [(token, float("inf"))]
        while token in self.parts:
            rank = self.ranks[self.parts[token]]
            token = self.parts[token][side]
            edge.append((token, rank))
        return edge[::-1]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens side by side stay as they are: no merge joins them on the way."""
        if (left, right) in self.pairs:
            return self.pairs[left, right]
        ends, heads = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        apart = True
        while apart:
            (end, end_until), (head, head_until) = ends[i], heads[j]
            rank = self.ranks.get((end, head))
            if rank is not None and rank < end_until and rank <= head_until:
                apart = False
            elif end_until == head_until == float("inf"):
                break
            elif end_until <= head_until:
                i += 1
            else:
                j += 1
        self.pairs[left, right] = apart
        return apart

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from a state by a byte: next state and change of the count."""
        text, last, counts = self.states[state]
        text += bytes([byte])
        for start in range(len(text)):
            token = text[start:]
            if token in self.tokens and (last[start] is None or self.stay_apart(last[start], token)):
                break
        change = counts[start] + 1
        last, counts = (*last, token), (*[count - change for count in counts], 0)
        cut = next(k for k in range(len(text) + 1) if text[k:] in self.beginnings)
        key = text[cut:], last[cut:], counts[cut:]
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        self.moves[state << 8 | byte] = number, change
        return number, change

    def count(self, word: bytes) -> int:
        """Tokens of a word."""
        if len(self.moves) > MOVES:
            self._clear()
        state = total = 0
        moves = self.moves
        for byte in word:
            move = moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total


class TokenCounter:
    """Counts the tokens of many texts at once; remembers the counts of recent words."""

    def __init__(self, description: str, classes: np.ndarray):
        model = json.loads(description)
        values = _byte_characters()
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["model"]["merges"]]
        self.words = ByteTransducer([tuple(bytes(values[c] for c in part) for part in pair) for pair in pairs])
        special = sorted((token["content"] for token in model["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.classes = classes
        self.keys = np.zeros(REMEMBERED, np.uint64)
        self.counts = np.full(REMEMBERED, -1, np.int64)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; null has none."""
        texts = [text or "" for text in texts]
        if self.special:
            texts = [self.special.sub(SPECIAL, text) for text in texts]
        joined = TEXT_END.join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.classes[points]
        starts = np.flatnonzero(word_starts(kinds))
        ends = np.concatenate((starts[1:], [len(points)]))
        mixed = (points + np.uint64(0x51ED27)) * np.uint64(0xD6E8FEB86659FD93)
        hashes = range_hashes(mixed ^ (mixed >> np.uint64(32)), starts, ends)
        slots = hashes >> np.uint64(64 - REMEMBERED.bit_length() + 1)
        counts = np.where(self.keys[slots] == hashes, self.counts[slots], -1)
        marks = kinds[starts] == END
        counts[marks] = points[starts[marks]] == ord(SPECIAL)
        missed = np.flatnonzero(counts < 0)
        if len(missed):
            fresh, first, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            found = np.array([self.words.count(joined[starts[k]:ends[k]].encode()) for k in missed[first]])
            counts[missed] = found[back]
            kept = slots[missed[first]]
            self.keys[kept], self.counts[kept] = fresh, found
        total = np.cumsum(counts)[points[starts] == ord(TEXT_END)]
        return np.diff(total, prepend=0)


@lru_cache(maxsize=1)
def _counter(description: str, classes: bytes) -> TokenCounter:
    return TokenCounter(description, np.frombuffer(classes, np.uint8))


def count_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Size of every whole text in bytes and in tokens of a byte-level BPE tokenizer.

    ``tokenizer_path`` names a tokenizer file in JSON, by default ``byte_bpe_50k.json`` in the folder
    ``TOKENIZER_DIR``. No begin or end tokens are added; the string of a special token inside a text
    counts as that one token. Returns the id, ``n_bytes``, ``n_tokens`` and ``over_limit``, whether there
    are more than ``limit`` tokens. Null and empty texts have neither bytes nor tokens. Repeated rows each
    get a row, a null id stays, an empty table gives no rows, and other columns are not read.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        description = file.read()
    classes = character_classes(Tokenizer.from_str(description)).tobytes()
    model = docs.sparkSession.sparkContext.broadcast((description, classes))
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*model.value)
        for piece in pieces(batches, "text"):
            sizes = pa.compute.fill_null(pa.compute.binary_length(piece.column("text")), 0)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), sizes.cast(pa.int64()),
                 pa.array(counter.count(piece.column("text").to_pylist()), pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_column))
