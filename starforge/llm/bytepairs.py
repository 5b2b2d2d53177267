"""Byte-level BPE encoding and decoding by recursive queries.

Every partition has its own in-process DuckDB table of merges. The distinct words of a
piece of text go in as rows of (word, position, token); a recursive query joins adjacent
tokens with the merges and contracts each word's leftmost pair of lowest rank until no
pair is left. Texts are then put together from the tokens of their words. The few words that are
longer than a query can bear are merged one by one, in the same order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import bound_batches, pieces
from starforge.llm.words import WordTable

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Words per query, and bytes beyond which a word is too long for it: the recursion keeps all steps.
QUERY_WORDS = 10_000
LONG_WORD = 64
#: Words that a worker remembers.
KNOWN_WORDS = 500_000

#: One merge per word and step. ``tokens`` has the bytes' ids at the start. Rank, place and
#: the place of the pair's second token are packed in one number, whose minimum is the
#: leftmost pair of lowest rank.
ENCODE_SQL = """
WITH RECURSIVE state AS (
    SELECT word, place, token, lead(token) OVER w AS next, lead(place) OVER w AS next_place,
           0 AS step
    FROM tokens WINDOW w AS (PARTITION BY word ORDER BY place)
    UNION ALL
    SELECT word, place, token, lead(token) OVER w, lead(place) OVER w, step
    FROM (SELECT s.word, s.place, s.step + 1 AS step,
                 CASE WHEN s.place = (best >> 20) & 1048575 THEN (best >> 40)::INT
                      ELSE s.token END AS token
          FROM state s
          JOIN (SELECT word, min((rank::BIGINT << 40) + (place::BIGINT << 20) + next_place) AS best
                FROM state JOIN merges ON first = token AND second = next GROUP BY word) b
            ON b.word = s.word
          WHERE s.place <> best & 1048575)
    WINDOW w AS (PARTITION BY word ORDER BY place))
SELECT word, place, token
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
"""

#: Joins the bytes of each word's tokens again.
DECODE_SQL = """
SELECT word, count(*) AS tokens, string_agg(bytes, '' ORDER BY place) AS bytes
FROM encoded JOIN vocabulary USING (token) GROUP BY word ORDER BY word
"""


class BytePairs:
    """A vocabulary's merges in DuckDB; encodes and decodes lists of words."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines())}
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        first, second, rank = np.array(
            [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
             for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks],
            np.int32).reshape(-1, 3).T
        self.base = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._store("merges", first=first, second=second, rank=rank)
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Rank by pair of tokens, made when the first long word comes.
        self.pairs: dict[tuple[int, int], int] | None = None
        self._store("vocabulary", token=np.array(list(ranks.values()), np.int32),
                    bytes=[token.hex() for token in ranks])

    def _store(self, name: str, **columns) -> None:
        self.base.register("incoming", pa.table(columns))
        self.base.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self.base.unregister("incoming")

    def _merge(self, words: list[bytes]) -> None:
        """Leave the final tokens of the words in the table ``encoded``."""
        sizes = np.array([len(word) for word in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self._store("tokens", word=word, place=place.astype(np.int32),
                    token=self.single[np.frombuffer(b"".join(words), np.uint8)])
        self.base.execute(f"CREATE OR REPLACE TEMP TABLE encoded AS {ENCODE_SQL}")

    def _merge_long(self, word: bytes) -> list[int]:
        """Final tokens of one long word. A heap yields the leftmost pair of lowest rank, and only the
        pairs beside a merge are looked up again."""
        if self.pairs is None:
            columns = self.base.execute("SELECT first, second, rank FROM merges").fetchnumpy()
            self.pairs = dict(zip(zip(columns["first"].tolist(), columns["second"].tolist(), strict=True),
                                  columns["rank"].tolist(), strict=True))
        tokens = self.single[np.frombuffer(word, np.uint8)].tolist()
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        heap = [(rank, k) for k, pair in enumerate(zip(tokens, tokens[1:], strict=False))
                if (rank := self.pairs.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, place = heapq.heappop(heap)
            second = after[place]
            if tokens[place] < 0 or second < 0 or self.pairs.get((tokens[place], tokens[second])) != rank:
                continue  # one of the two has been merged since
            tokens[place], tokens[second] = rank, -1
            after[place] = after[second]
            if after[place] >= 0:
                before[after[place]] = place
            for left in (before[place], place):
                if left >= 0 and after[left] >= 0:
                    found = self.pairs.get((tokens[left], tokens[after[left]]))
                    if found is not None:
                        heapq.heappush(heap, (found, left))
        return [token for token in tokens if token >= 0]

    def encode(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        """Per word its ids as little-endian 32-bit integers, and the bytes that they decode to."""
        raw = [word.encode("utf-8", "replace") for word in words]
        result: list[tuple[bytes, bytes]] = [(b"", b"")] * len(raw)
        short = [k for k, word in enumerate(raw) if len(word) <= LONG_WORD]
        long = [k for k, word in enumerate(raw) if len(word) > LONG_WORD]
        for k in long:
            ids = self._merge_long(raw[k])
            result[k] = np.array(ids, "<i4").tobytes(), b"".join([self.tokens[token] for token in ids])
        for group in [short[k:k + QUERY_WORDS] for k in range(0, len(short), QUERY_WORDS)]:
            self._merge([raw[k] for k in group])
            ids = self.base.execute("SELECT token FROM encoded ORDER BY word, place").fetchnumpy()
            packed = ids["token"].astype("<i4").tobytes()
            decoded = self.base.execute(DECODE_SQL).fetchnumpy()
            ends = 4 * np.cumsum(decoded["tokens"].astype(np.int64))
            starts = np.concatenate(([0], ends[:-1]))
            for k, start, end, text in zip(group, starts.tolist(), ends.tolist(), decoded["bytes"],
                                           strict=True):
                result[k] = packed[start:end], bytes.fromhex(text)
        return result


@lru_cache(maxsize=1)
def _table(rank_file: bytes) -> WordTable:
    return WordTable(BytePairs(rank_file).encode, KNOWN_WORDS)


def encode_and_decode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      rank_path: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every text, and the bytes that the ids stand for.

    ``rank_path`` names a file of tokens in base64 with their ranks, by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder ``TOKENIZER_DIR``. Returns the id, ``ids``
    (array of int) and ``decoded`` (binary). Null and empty texts give an empty array and no
    bytes. No string is a special token. Repeated rows each get a row; other columns are not read.
    """
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(ranks.value)
        for piece in pieces(batches, "text"):
            ids, id_ends, text, text_ends = table.look_up(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.ListArray.from_arrays(id_ends.astype(np.int32), ids),
                 pa.Array.from_buffers(pa.binary(), len(piece), [
                     None, pa.py_buffer(text_ends.astype(np.int32)), pa.py_buffer(text)])],
                ["id", "ids", "decoded"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(encode, f"id {kind}, ids array<int>, decoded binary")
            .withColumnRenamed("id", id_column))
