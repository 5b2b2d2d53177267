"""Toxicity of texts, scored after disguised spellings are restored.

Letters replaced by look-alike signs, letters set apart and letters repeated are seen as the
output of a noisy channel. For each such stretch a lattice holds the letters that every sign may
stand for, and the Viterbi algorithm picks the reading that is likeliest under a character
language model of the corpus. A logistic model over words and word beginnings scores the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import bound_batches, bounded_sample, flat_bytes, pieces
from starforge.llm.tokens import word_hashes

#: Letters that a sign may stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
              "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}

#: Log probability that the channel writes a letter once more, or something between letters.
REPEAT_COST = math.log(0.05)
BREAK_COST = math.log(0.05)

#: Labelled texts per class that the model is fitted to.
SAMPLE_PER_CLASS = 3000
#: Lengths of word beginnings, in bytes, that count as features beside whole words.
STEMS = (4, 5, 6)
MAX_FEATURES = 400

_SYMBOLS = 28  # between words, a to z, any other letter
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[128:] = 27
for _k in range(26):
    _SYMBOL[ord("a") + _k] = _SYMBOL[ord("A") + _k] = _k + 1
_SIGN = np.zeros(256, bool)
_SIGN[[ord(sign) for sign in LOOKALIKES]] = True
_GAP = re.compile(f"(?:[^\\w{re.escape(''.join(LOOKALIKES))}]|_)+")
_MORE = re.compile(r"(.)\1{3,}")
#: Longer stretches are read each time, to bound the memory.
_REMEMBERED = 100


def character_model(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log probabilities of a letter after two others, ``[28, 28, 28]``, from all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 3, np.int64)
        for piece in pieces(batches, "text"):
            symbols = _SYMBOL[flat_bytes(piece.column("text"))[0]]
            if len(symbols) > 2:
                total += np.bincount((symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS
                                     + symbols[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["three", "n"])

    bound_batches(docs.sparkSession)
    rows = (docs.select(F.col(text_column).alias("text")).mapInArrow(count, "three long, n long")
            .groupBy("three").agg(F.sum("n").alias("n")).collect())
    counts = np.full(_SYMBOLS ** 3, 0.1)
    for three, n in rows:
        counts[three] += n
    counts = counts.reshape((_SYMBOLS,) * 3)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Restores disguised stretches of text; remembers those it has seen."""

    def __init__(self, chances: np.ndarray):
        self.chances = chances.tolist()
        self.known: dict[bytes, bytes] = {}

    def read(self, stretch: str) -> str:
        """Likeliest words behind a stretch of letters, look-alikes and signs between them.

        All signs between two letters count as one gap, which may also part two words. A sign
        that stands more than three times in a row counts like three.
        """
        # A state is the last two symbols, and whether the last sign was passed over as a gap.
        best = {(0, 0, False): (0.0, "")}
        before = settled = ""
        for place, sign in enumerate(_MORE.sub(r"\1\1\1", _GAP.sub(" ", stretch.lower())), 1):
            options = sign if sign.isalpha() else LOOKALIKES.get(sign, "")
            after: dict[tuple[int, int, bool], tuple[float, str]] = {}
            for (a, b, gap), (score, text) in best.items():
                ways = [((b, c, False), score + self.chances[a][b][c], text + letter)
                        for letter in options
                        for c in [ord(letter) - 96 if "a" <= letter <= "z" else 27]
                        # No word has a letter three times in a row.
                        if not a == b == c < 27]
                if not sign.isalnum():
                    ways.append(((a, b, True), score + (0 if gap else BREAK_COST), text))
                    if b and not options:
                        ways.append(((b, 0, True), score + self.chances[a][b][0], text + " "))
                elif sign == before or not ways:
                    ways.append(((a, b, False), score + REPEAT_COST, text))
                for state, value, word in ways:
                    if state not in after or value > after[state][0]:
                        after[state] = value, word
            best, before = after, sign
            if place % 256 == 0:
                # What all readings share is certain and need not be copied on.
                shared = commonprefix([text for _, text in best.values()])
                settled += shared
                best = {state: (score, text[len(shared):]) for state, (score, text) in best.items()}
        return settled + max((score + self.chances[a][b][0], text)
                             for (a, b, _), (score, text) in best.items())[1]

    def restore(self, stretch: bytes) -> bytes:
        """The reading of a stretch; a single word also stays itself, as it may be plain."""
        if stretch in self.known:
            return self.known[stretch]
        text = stretch.decode("utf-8", "replace")
        reading = self.read(text).encode()
        if not _GAP.search(text):
            reading = stretch + b" " + reading
        if len(stretch) <= _REMEMBERED:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[stretch] = reading
        return reading


def disguised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches that may hide a word, in ascending order, without overlaps.

    These are words with a look-alike beside a letter or a letter three times in a row, and runs
    of three or more single letters or look-alikes, whatever signs stand between them.
    """
    size = len(data)
    if size < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letter, sign = _SYMBOL[data] > 0, _SIGN[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    word = letter | sign
    odd = np.zeros(size, bool)
    odd[:-1] = (sign[:-1] & letter[1:] | letter[:-1] & sign[1:]) & ~edge[1:-1]
    odd[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:]) & ~edge[1:-2] & ~edge[2:-1]
    starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate(([False], word[:-1]))))
    ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate((word[1:], [False])))) + 1
    total = np.concatenate(([0], np.cumsum(odd)))
    letters = np.concatenate(([0], np.cumsum(letter)))
    # Bytes that go on with a character are not counted.
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    single = characters[ends] - characters[starts] == 1
    chosen = (total[ends] > total[starts]) & (ends - starts > 2) & ~single
    alone = np.flatnonzero(single)
    text = np.searchsorted(offsets, starts[alone], side="right")
    heads = np.flatnonzero(np.concatenate(([True], (np.diff(alone) > 1) | (np.diff(text) > 0)))[:len(alone)])
    tails = np.concatenate((heads[1:], [len(alone)]))[:len(heads)] - 1
    first, last = starts[alone[heads]], ends[alone[tails]]
    run = (tails - heads >= 2) & (letters[last] > letters[first])
    first = np.concatenate((starts[chosen], first[run]))
    order = np.argsort(first)
    return first[order], np.concatenate((ends[chosen], last[run]))[order]


def restore_texts(data: np.ndarray, offsets: np.ndarray,
                  restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """The texts with the likeliest reading of every disguised stretch."""
    first, last = disguised(data, offsets)
    if not len(first):
        return data, offsets
    raw, parts, at = data.tobytes(), [], 0
    growth = np.zeros(len(first), np.int64)
    for k, (a, b) in enumerate(zip(first.tolist(), last.tolist(), strict=True)):
        reading = restorer.restore(raw[a:b])
        parts += [raw[at:a], reading]
        growth[k] = len(reading) - (b - a)
        at = b
    parts.append(raw[at:])
    moved = np.concatenate(([0], np.cumsum(growth)))
    return (np.frombuffer(b"".join(parts), np.uint8),
            offsets + moved[np.searchsorted(last, offsets, side="right")])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text number of each."""
    values, owners = [], []
    for salt, length in enumerate((0, *STEMS)):
        hashes, ends = word_hashes(data, offsets, length)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
        values.append(hashes ^ np.uint64(salt * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        owners.append(owner)
    return np.concatenate(values), np.concatenate(owners)


class ToxicityModel:
    """Logistic regression over the words and beginnings that tell the two classes apart."""

    def __init__(self, found: list[np.ndarray], toxic: np.ndarray, prior: float):
        every, index = np.unique(np.concatenate(found), return_inverse=True)
        row = np.repeat(np.arange(len(found)), [len(x) for x in found])
        pos, neg = (np.bincount(index[toxic[row] == k], minlength=len(every)) for k in (1, 0))
        n_pos, n_neg = max(1, toxic.sum()), max(1, (1 - toxic).sum())
        share = (pos + neg) / len(toxic)
        error = np.sqrt(share * (1 - share) * (1 / n_pos + 1 / n_neg)) + 1e-9
        strength = np.abs(pos / n_pos - neg / n_neg) / error
        strength[pos + neg < 4] = 0
        chosen = np.argsort(-strength, kind="stable")[:MAX_FEATURES]
        chosen = np.sort(chosen[strength[chosen] > 4.5])
        self.keys = every[chosen]
        column = np.searchsorted(chosen, index)
        inside = np.flatnonzero(column < len(chosen))
        inside = inside[chosen[column[inside]] == index[inside]]
        x = np.zeros((len(found), len(chosen) + 1))
        x[row[inside], column[inside]] = 1
        x[:, -1] = 1
        weights = np.zeros(x.shape[1])
        penalty = np.full(x.shape[1], 0.1)
        penalty[-1] = 1e-3
        for _ in range(25):
            chance = 1 / (1 + np.exp(-x @ weights))
            slope = x.T @ (toxic - chance) - penalty * weights
            bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(bend, slope)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        self.weights = weights[:-1]
        # The sample holds the classes in other proportions than the labelled texts.
        self.bias = weights[-1] + math.log(prior / (1 - prior)) - math.log(n_pos / n_neg)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each text to be toxic."""
        total = np.full(len(offsets) - 1, self.bias)
        if len(self.keys):
            slots = np.zeros(1 << 16, bool)
            slots[self.keys >> np.uint64(48)] = True
            hashes, owner = features(data, offsets)
            likely = np.flatnonzero(slots[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
            same = self.keys[at] == hashes[likely]
            pairs = np.unique(owner[likely[same]] * len(self.keys) + at[same])
            total += np.bincount(pairs // len(self.keys), self.weights[pairs % len(self.keys)],
                                 len(total))
        return 1 / (1 + np.exp(-total))


def learn_toxicity(docs: DataFrame, labels: DataFrame, chances: np.ndarray,
                   id_column: str = "doc_id", text_column: str = "text",
                   sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel | None:
    """Fit the model to a bounded sample of ``labels(id, toxic 0/1)``; None without both classes."""
    labels = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("int")).where(
        "id IS NOT NULL AND toxic IN (0, 1)")
    counts = dict(labels.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return None
    picked = bounded_sample(labels, "toxic", "id", sample_per_class)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(chances)
        for piece in pieces(batches, "text"):
            hashes, owner = features(*restore_texts(*flat_bytes(piece.column("text")), restorer))
            own = [np.unique(hashes[owner == k]).view(np.int64) for k in range(len(piece))]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("toxic"), pa.array(own, pa.list_(pa.int64()))],
                ["id", "toxic", "found"])

    # The sample has a bounded number of ids.
    rows = (texts.join(F.broadcast(picked), "id")
            .mapInArrow(extract, f"id {kind}, toxic int, found array<long>").toArrow())
    toxic = np.asarray(rows["toxic"], dtype=np.float64)
    if len(set(toxic)) < 2:
        return None
    found = [np.asarray(x.values, dtype=np.int64).view(np.uint64) for x in rows["found"]]
    return ToxicityModel(found, toxic, counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, chances: np.ndarray,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and ``score``, the probability that the text is toxic.

    Null and empty texts get the score of a text without any telling word; if nothing was
    learned, all scores are zero. Repeated rows each get a row. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if model is None:
        return texts.select(F.col("id").alias(id_column), F.lit(0.0).alias("score"))
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model, chances))
    kind = texts.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value[1])
        for piece in pieces(batches, "text"):
            restored = restore_texts(*flat_bytes(piece.column("text")), restorer)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(shared.value[0].scores(*restored))], ["id", "score"])

    return (texts.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column))
