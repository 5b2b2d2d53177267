"""Language of texts by piece probabilities, summed over all segmentations of each word.

Every language has a probability for each piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, worked out letter by letter by
the forward algorithm; the probability of a text is the product over its words. Each distinct word
of a batch is worked out once.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.hashing import range_hashes, range_hashes_at, running_sums
from starforge.llm.texts import bound_batches, bounded_sample, pieces

#: Labelled texts per language that the piece probabilities are learned from.
SAMPLE_PER_LANGUAGE = 1000
#: Letters from which a run without any break is cut. Words are far shorter.
RUN_LETTERS = 1024
#: The same for learning, where long runs count in parts.
LEARNED_LETTERS = 32
#: Letters after which probabilities are scaled, so that long words don't shrink them to zero.
SCALE_LETTERS = 16
LEARNING_ROUNDS = 4
UNKNOWN = "und"

_BEGIN = ord("\u2581")
#: Size of the table in which pieces are looked up by the leading bits of their hash.
_SLOTS = 1 << 20


def _small_letters() -> np.ndarray:
    """Each letter's or mark's small form as a number, zero for all other characters."""
    letters = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if unicodedata.category(chr(point))[0] in "LM":
            small = chr(point).lower()
            letters[point] = ord(small) if len(small) == 1 else point
    return letters


_LETTERS = _small_letters()


def _mixed(letters: np.ndarray) -> np.ndarray:
    mixed = (letters + np.uint64(0x51ED27)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


class Words:
    """The different runs of letters in some texts, in descending order of length.

    ``letters`` holds the texts' characters; a run begins with the mark of a word's beginning. Each
    distinct run is kept once: ``start`` and ``length`` say where. ``owner`` and ``word`` give text and
    distinct run of every run.
    """

    def __init__(self, texts: list[str], run_letters: int = RUN_LETTERS):
        joined = "\n" + "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        self.letters = _LETTERS[points]
        inside = self.letters > 0
        begins = np.flatnonzero(inside[1:] & ~inside[:-1])
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        self.letters[begins] = _BEGIN
        size = ends - begins
        parts = -(-size // run_letters)
        which = np.repeat(np.arange(len(size)), parts)
        part = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = begins[which] + run_letters * part
        length = np.minimum(run_letters, ends[which] - start)
        limits = np.cumsum([1] + [len(text) + 1 for text in texts])
        self.owner = np.searchsorted(limits, start + 1, side="right") - 1
        self.sums = running_sums(_mixed(self.letters))
        _, first, back = np.unique(range_hashes_at(self.sums, start, start + length),
                                   return_index=True, return_inverse=True)
        order = np.argsort(-length[first], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.start, self.length, self.word = start[first[order]], length[first[order]], place[back]


class PieceModel:
    """Piece probabilities of several languages, learned by expectation-maximisation."""

    def __init__(self, vocabulary: list[str], labelled: dict[str, list[str]]):
        self.languages = sorted(labelled)
        known = {piece for piece in (piece.lower() for piece in vocabulary)
                 if piece and all(_LETTERS[ord(c)] or (c == chr(_BEGIN) and k == 0) for k, c in enumerate(piece))}
        # Every letter seen is a piece, so that each word can be cut into pieces in some way.
        seen = set().union(*[set(text.lower()) for texts in labelled.values() for text in texts])
        known |= {c for c in seen if len(c) == 1 and _LETTERS[ord(c)]} | {chr(_BEGIN)}
        #: Piece k has number k + 2.
        self.pieces = sorted(known)
        self.reach = max(map(len, self.pieces))
        letters = np.frombuffer("".join(self.pieces).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(piece) for piece in self.pieces])
        self.hashes = range_hashes(_mixed(letters), np.concatenate(([0], ends[:-1])), ends)
        self._slots: tuple[np.ndarray, np.ndarray] | None = None
        total = sum(map(len, labelled.values()))
        self.prior = np.log([len(labelled[name]) / total for name in self.languages])
        #: By piece number; 0 stands for no piece, 1 for a letter that no labelled text holds.
        self.chances = np.zeros((len(self.hashes) + 2, len(self.languages)))
        for k, name in enumerate(self.languages):
            self.chances[:, k] = self._learn(Words(labelled[name], LEARNED_LETTERS))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_slots": None}

    def _numbers(self, words: Words) -> Iterator[list[np.ndarray]]:
        """For each letter place, the numbers of the pieces ending there, by their length.

        Words are in descending order of length, so that those which reach a place come first.
        """
        if self._slots is None:
            # Pieces whose hashes share a slot are found in the next free one.
            keys, numbers = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
            for number, key in enumerate(self.hashes.tolist(), 2):
                slot = key >> 44
                while numbers[slot]:
                    slot = (slot + 1) % _SLOTS
                keys[slot], numbers[slot] = key, number
            self._slots = keys, numbers
        keys, numbers = self._slots
        for place in range(int(words.length[0]) if len(words.length) else 0):
            alive = int(np.searchsorted(-words.length, -place, side="left"))
            end = words.start[:alive] + place + 1
            found = []
            for size in range(1, min(place + 1, self.reach) + 1):
                wanted = range_hashes_at(words.sums, end - size, end)
                slot = (wanted >> np.uint64(44)).astype(np.int64)
                own = np.where(keys[slot] == wanted, numbers[slot], 0)
                open_ = np.flatnonzero((own == 0) & (numbers[slot] > 0))
                while len(open_):
                    slot[open_] = (slot[open_] + 1) % _SLOTS
                    hit = keys[slot[open_]] == wanted[open_]
                    own[open_[hit]] = numbers[slot[open_[hit]]]
                    open_ = open_[~hit & (numbers[slot[open_]] > 0)]
                if size == 1:
                    own[own == 0] = 1
                found.append(own)
            yield found

    def _learn(self, words: Words) -> np.ndarray:
        times = np.bincount(words.word, minlength=len(words.start)).astype(float)
        steps = list(self._numbers(words))
        count = len(self.hashes) + 2
        chances = np.full(count, 1 / count)
        chances[0] = 0
        for _ in range(LEARNING_ROUNDS):
            # Scaled so that the mean letter keeps the sums within range.
            scale = 1 / max(chances.max(), 1e-3)
            forward = [np.ones(len(words.start))]
            for ids in steps:
                forward.append(sum(forward[-k][:len(own)] * chances[own] * scale ** k for k, own in enumerate(ids, 1)))
            # Ways to finish a word from each place, over the probability of the whole word.
            backward = [np.zeros(len(own)) for own in forward]
            uses = np.full(count, 0.01)
            for place in range(len(steps), 0, -1):
                ends = np.arange(len(forward[place])) >= (len(forward[place + 1]) if place < len(steps) else 0)
                backward[place][ends] = times[:len(ends)][ends] / forward[place][ends]
                for k, own in enumerate(steps[place - 1], 1):
                    before = forward[place - k][:len(own)]
                    share = chances[own] * backward[place] * scale ** k
                    backward[place - k][:len(own)] += share
                    uses += np.bincount(own, before * share, count)
            uses[0] = 0
            chances = uses / uses.sum()
        return chances

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text in each language, and its number of letter runs."""
        words = Words(texts)
        size = len(self.languages)
        logs = np.zeros((len(words.start), size))
        forward = [np.ones((len(words.start), size))]
        for place, ids in enumerate(self._numbers(words), 1):
            alive = len(ids[0])
            logs[alive:len(forward[-1])] += np.log(forward[-1][alive:])
            forward.append(sum(forward[-k][:alive] * self.chances[own] for k, own in enumerate(ids, 1)))
            forward = forward[-self.reach:]
            if place % SCALE_LETTERS == 0:
                top = forward[-1][:alive].copy()
                logs[:alive] += np.log(top)
                forward = [own[:alive] / top for own in forward]
        if len(words.start):
            logs[:len(forward[-1])] += np.log(forward[-1])
        total = np.stack([np.bincount(words.owner, logs[words.word, k], len(texts)) for k in range(size)], axis=1)
        return total, np.bincount(words.owner, minlength=len(texts))


def learn_languages(labelled: DataFrame, id_column: str, text_column: str, lang_column: str,
                    tokenizer_dir: str | None = None,
                    sample_per_language: int = SAMPLE_PER_LANGUAGE) -> PieceModel | None:
    """Fit piece probabilities to a bounded sample of labelled texts; None without any.

    ``tokenizer_dir`` holds the vocabulary file ``piece_bpe_32k.model`` and defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(lang_column).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    texts: dict[str, list[str]] = {}
    for row in bounded_sample(rows, "lang", "id", sample_per_language).toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    if not texts:
        return None
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reader = sentencepiece.SentencePieceProcessor(model_file=path)
    return PieceModel([reader.id_to_piece(k) for k in range(reader.get_piece_size())], texts)


def predict_language(docs: DataFrame, model: PieceModel | None, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Predicted language of every text: id, ``lang_pred`` and ``score``.

    The score is the probability of the predicted language among those learned. Texts that
    are null or hold no letter, and all texts if nothing was learned, are ``und`` with score
    zero. Repeated rows each get a row. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if model is None:
        return texts.select(F.col("id").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"),
                            F.lit(0.0).alias("score"))
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for piece in pieces(batches, "text", 1_000_000):
            logs, words = shared.value.scores([t or "" for t in piece.column("text").to_pylist()])
            logs += shared.value.prior
            best = logs.argmax(axis=1)
            score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            best[words == 0] = -1
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(names[best], pa.string()),
                 pa.array(np.where(words > 0, score, 0.0))], ["id", "lang_pred", "score"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(predict, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))
