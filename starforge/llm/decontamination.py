"""Find passages of benchmark items in training texts, word substitutions included.

Spaced seeds: a mask picks some of the words in a short span and ignores the others, so
two passages keep a common seed although words between differ. Seeds of the training
texts are looked up among those of the benchmark; around each hit the words of text and
item are laid side by side and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import bound_batches, flat_bytes, free_name, pieces, row_key
from starforge.llm.tokens import word_hashes

#: Compared words per aligned stretch, and how many of them must agree.
STRETCH_WORDS = 13
AGREEMENT = 0.8

#: Words that a seed looks at. Any stretch of 13 words in which at most two differ holds
#: a seed of one of these masks without a difference (``covers`` checks it).
MASKS = ((0, 1, 2, 4, 6), (0, 2, 4, 7, 8), (0, 1, 3, 4, 6))

#: The same for items shorter than a stretch, whatever their length.
SHORT_MASKS = ((0, 1, 2), (0, 1, 3, 4))

#: Items of so few words say too little inside a text; they have to be the whole text.
TINY_WORDS = 3

#: Benchmark words that one pass over the training texts looks for. A larger benchmark
#: takes more passes.
PASS_WORDS = 1_000_000


def covers(masks: tuple[tuple[int, ...], ...], words: int, wrong: int) -> bool:
    """Whether every choice of ``wrong`` words out of ``words`` leaves some seed whole."""
    spans = [{start + k for k in mask} for mask in masks for start in range(words - mask[-1])]
    return all(any(not span & set(bad) for span in spans)
               for bad in combinations(range(words), wrong))


def _seeds(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Seed hash at each word where the mask's span still fits."""
    count = max(0, len(hashes) - mask[-1])
    seed = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in mask:
            seed = (seed ^ hashes[k:k + count]) * np.uint64(0xD6E8FEB86659FD93)
            seed ^= seed >> np.uint64(32)
    return seed


class _Benchmark:
    """Words of the benchmark items and, per mask, their seeds in ascending order."""

    def __init__(self, items: pa.Table):
        column = pa.concat_arrays(items["text"].chunks) if len(items) else pa.array([], "string")
        self.ids = np.asarray(items["item_id"], dtype=np.int64)
        self.words, self.offsets = word_hashes(*flat_bytes(column))
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))
        size = np.diff(self.offsets)
        short = size < STRETCH_WORDS
        self.whole: dict[bytes, list[int]] = {}
        for k in np.flatnonzero((size > 0) & (size <= TINY_WORDS)).tolist():
            self.whole.setdefault(self.words[self.offsets[k]:self.offsets[k + 1]].tobytes(), []).append(k)
        self.seeds = []
        for mask in (*MASKS, *SHORT_MASKS):
            seeds = _seeds(self.words, mask)
            inside = np.flatnonzero(owner[:len(seeds)] == owner[len(owner) - len(seeds):])
            inside = inside[(short[owner[inside]] == (mask in SHORT_MASKS)) & (size[owner[inside]] > TINY_WORDS)]
            order = inside[np.argsort(seeds[inside], kind="stable")]
            at = seeds[order]
            slots = np.zeros(1 << 20, bool)
            slots[at >> np.uint64(44)] = True
            self.seeds.append((at, order, slots))
        self.owner = owner

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in the texts, in the benchmark) at which a seed agrees."""
        found = []
        for mask, (seeds, order, slots) in zip((*MASKS, *SHORT_MASKS), self.seeds, strict=True):
            own = _seeds(words, mask)
            likely = np.flatnonzero(slots[own >> np.uint64(44)])
            first = np.searchsorted(seeds, own[likely])
            count = np.searchsorted(seeds, own[likely], side="right") - first
            total = np.concatenate(([0], np.cumsum(count)))
            entry = np.arange(total[-1]) - np.repeat(total[:-1] - first, count)
            found.append((np.repeat(likely, count), order[entry]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _stretches(bench: _Benchmark, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """(text, item, first word, end word, agreeing words) of each verified overlap."""
    size = np.diff(offsets)
    for k in np.flatnonzero((size > 0) & (size <= TINY_WORDS)).tolist() if bench.whole else []:
        for item in bench.whole.get(words[offsets[k]:offsets[k + 1]].tobytes(), []):
            yield k, item, 0, int(size[k]), int(size[k])
    at, there = bench.hits(words)
    text = np.searchsorted(offsets, at, side="right") - 1
    item = bench.owner[there]
    # A text position and an item position with the same difference belong to one alignment.
    alignments = np.unique(np.stack([text, item, at - there]), axis=1).T
    for k in range(0, len(alignments), 20_000):
        text, item, shift = alignments[k:k + 20_000].T
        low = np.maximum(bench.offsets[item], offsets[text] - shift)
        high = np.minimum(bench.offsets[item + 1], offsets[text + 1] - shift)
        size = high - low
        ends = np.cumsum(size)
        row = np.repeat(np.arange(len(size)), size)
        place = np.arange(ends[-1] if len(ends) else 0) - (ends - size)[row] + low[row]
        same = bench.words[place] == words[place + shift[row]]
        total = np.concatenate(([0], np.cumsum(same)))
        # An item of fewer words than a stretch has to appear whole.
        window = np.minimum(STRETCH_WORDS, np.diff(bench.offsets)[item])
        start = np.arange(len(row))
        stop = start + window[row]
        fits = stop <= ends[row]
        agree = total[np.where(fits, stop, start)] - total[start]
        good = np.flatnonzero(fits & (agree >= AGREEMENT * window[row]))
        if not len(good):
            continue
        heads = np.flatnonzero(np.concatenate(([True], row[good][1:] != row[good][:-1])))
        tails = np.concatenate((heads[1:], [len(good)])) - 1
        for a, b in zip(good[heads], good[tails], strict=True):
            r = row[a]
            yield (int(text[r]), int(item[r]), int(place[a] + shift[r] - offsets[text[r]]),
                   int(place[b] + shift[r] - offsets[text[r]] + window[r]),
                   int(total[b + window[r]] - total[a]))


SCHEMA = "item_id long, first_word long, end_word long, agreeing_words long"


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per training text and benchmark item that share a passage.

    A shared passage is a stretch of 13 aligned words of which at least 80 % agree, or a
    whole item if it is shorter. An item of up to three words has to be the whole text. Words are
    compared without ASCII case and punctuation. Returns the id, ``item_id``, the words of the text that the passage
    spans (``first_word`` inclusive, ``end_word`` exclusive) and how many of them agree;
    of several passages with the same item, the one with most agreeing words.

    Null and empty texts and items share nothing; repeated items each give their rows; an
    empty table on either side gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).where(
        "item_id IS NOT NULL AND text IS NOT NULL")
    words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    passes = max(1, int(-(-words // PASS_WORDS)))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    results = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        bench = spark.sparkContext.broadcast(_Benchmark(part.toArrow()))

        def search(batches: Iterator[pa.RecordBatch], bench=bench) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text"):
                found = list(_stretches(bench.value, *word_hashes(*flat_bytes(
                    piece.column("text")))))
                if found:
                    text, item, first, end, agree = map(np.array, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("id").take(pa.array(text)), pa.array(bench.value.ids[item]),
                         pa.array(first), pa.array(end), pa.array(agree)],
                        ["id", "item_id", "first_word", "end_word", "agreeing_words"])

        results.append(texts.mapInArrow(search, f"id {kind}, {SCHEMA}"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    best = F.max_by(F.struct("first_word", "end_word", "agreeing_words"),
                    F.struct("agreeing_words", -F.col("first_word"), -F.col("end_word")))
    return (found.groupBy("id", "item_id").agg(best.alias("best"))
            .select(F.col("id").alias(id_column), "item_id", "best.*"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The texts that share no passage with a benchmark item, with all their columns."""
    key = free_name(docs.columns)
    rows = docs.withColumn(key, row_key(id_column, text_column))
    found = benchmark_overlaps(rows, benchmark, key, text_column)
    return rows.join(found.select(key).distinct(), key, "left_anti").select(docs.columns)
