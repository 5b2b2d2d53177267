"""Token ids of a corpus in binary files from which single documents can be read.

A file holds documents in ascending order of their id:

* frames: independent zstandard frames, each with the ids of some whole documents as
  little-endian unsigned 32-bit integers;
* one more frame with the seek table: for each document its id (64 bits), number of tokens
  and frame number (32 bits each), for each frame its offset (64 bits), length and CRC-32
  (32 bits each);
* a trailer of 32 bytes: offset (64 bits), length, CRC-32, number of documents and number of
  frames of the seek table (32 bits each), and the magic string ``TOKSEEK1``.

Spark writes the files as lines of text, so that its committer guards them on any file system.
Each frame and the trailer therefore end in a newline, which belongs to no frame.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.texts import bound_batches, pieces
from starforge.llm.words import WordTable

TOKENIZER_FILE = "byte_bpe_50k.json"
MAGIC = b"TOKSEEK1"
TRAILER = struct.Struct("<QIIII8s")
_DOC = np.dtype([("id", "<i8"), ("tokens", "<u4"), ("frame", "<u4")])
_FRAME = np.dtype([("offset", "<u8"), ("size", "<u4"), ("crc", "<u4")])

#: Ids in a frame before the next one starts, and bytes of text that go into one file.
FRAME_TOKENS = 65_536
FILE_BYTES = 32_000_000

#: Archives of up to so many files send each file's first position to all executors, a few
#: megabytes; for larger ones Spark shuffles the documents to join it.
BROADCAST_FILES = 50_000


#: Bytes of text that are split into words at once, and words that a worker remembers.
PIECE_BYTES = 500_000
KNOWN_WORDS = 1_000_000

#: Words that the tokenizers library encodes as one text.
JOINED_WORDS = 100


@lru_cache(maxsize=1)
def _table(tokenizer: str) -> WordTable:
    """The words' ids by the tokenizers library; it splits texts into the same words itself.

    Words that start with their only space can be joined and are parted again by the library.
    The bytes that each id stands for tell which ids belong to which word.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    reader = Tokenizer.from_str(tokenizer)
    reader.encode_special_tokens = True
    # Byte-level vocabularies write each byte as one character.
    vocabulary = reader.get_vocab()
    id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    id_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(words: list[str]) -> list[tuple[bytes, bytes]]:
        joined, single = [], []
        for k, word in enumerate(words):
            (joined if word[0] == " " and word[1:] and not word[1].isspace() else single).append(k)
        result = [(b"", b"")] * len(words)
        for k, x in zip(single, reader.encode_batch_fast([words[k] for k in single],
                                                         add_special_tokens=False), strict=True):
            result[k] = np.array(x.ids, "<i4").tobytes(), b""
        groups = [joined[k:k + JOINED_WORDS] for k in range(0, len(joined), JOINED_WORDS)]
        texts = ["".join([words[k] for k in group]) for group in groups]
        for group, x in zip(groups, reader.encode_batch_fast(texts, add_special_tokens=False),
                            strict=True):
            ids = np.array(x.ids, "<i4")
            ends = np.cumsum([len(words[k].encode()) for k in group])
            cuts = 4 * (np.searchsorted(np.cumsum(id_bytes[ids]), ends) + 1)
            data, first = ids.tobytes(), 0
            for k, end in zip(group, cuts.tolist(), strict=True):
                result[k] = data[first:end], b""
                first = end
        return result

    return WordTable(encode, KNOWN_WORDS)


def write_frames(documents: Iterable[tuple[int, np.ndarray]]) -> Iterator[bytes]:
    """The lines of one file, for documents given as id and token ids in their order."""
    packer = zstandard.ZstdCompressor(level=1)
    docs, frames, waiting, size, offset = [], [], [], 0, 0

    def close() -> bytes:
        nonlocal waiting, size, offset
        frame = packer.compress(np.concatenate(waiting).astype("<u4").tobytes())
        frames.append((offset, len(frame), zlib.crc32(frame)))
        offset += len(frame) + 1
        waiting, size = [], 0
        return frame

    for name, ids in documents:
        docs.append((name, len(ids), len(frames)))
        waiting.append(ids)
        size += len(ids)
        if size >= FRAME_TOKENS:
            yield close()
    if waiting:
        yield close()
    if docs:
        table = packer.compress(np.array(docs, _DOC).tobytes() + np.array(frames, _FRAME).tobytes())
        yield table
        yield TRAILER.pack(offset, len(table), zlib.crc32(table), len(docs), len(frames), MAGIC)


def seek_table(data: memoryview) -> tuple[np.ndarray, np.ndarray]:
    """Documents and frames of a file, from its last bytes."""
    if not len(data):
        return np.zeros(0, _DOC), np.zeros(0, _FRAME)
    offset, size, crc, docs, frames, magic = TRAILER.unpack(data[-TRAILER.size - 1:-1])
    table = data[offset:offset + size]
    if magic != MAGIC or zlib.crc32(table) != crc:
        raise ValueError("not a token archive, or its seek table is damaged")
    plain = zstandard.ZstdDecompressor().decompress(table)
    return (np.frombuffer(plain, _DOC, docs),
            np.frombuffer(plain, _FRAME, frames, docs * _DOC.itemsize))


def read_documents(data: memoryview, wanted: set[int] | None = None) -> Iterator[tuple]:
    """(id, tokens before it in the file, ids as bytes) of all or the wanted documents.

    Only frames that hold wanted documents are decompressed, each after its checksum.
    """
    docs, frames = seek_table(data)
    before = np.cumsum(docs["tokens"], dtype=np.int64) - docs["tokens"]
    chosen = range(len(docs)) if wanted is None else np.flatnonzero(np.isin(docs["id"], list(wanted)))
    first = before[np.searchsorted(docs["frame"], np.arange(len(frames)))]
    reader, current, plain = zstandard.ZstdDecompressor(), -1, b""
    for k in chosen:
        number = int(docs["frame"][k])
        if number != current:
            offset, size, crc = frames[number].tolist()
            frame = data[offset:offset + size]
            if zlib.crc32(frame) != crc:
                raise ValueError(f"frame {number} is damaged")
            plain, current = reader.decompress(frame), number
        start = 4 * int(before[k] - first[number])
        yield int(docs["id"][k]), int(before[k]), plain[start:start + 4 * int(docs["tokens"][k])]


def write_archive(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                  tokenizer_path: str | None = None, end_id: int = 2) -> None:
    """Encode every text and store its ids, ``end_id`` last, in a new folder at ``path``.

    ``tokenizer_path`` names a file of the tokenizers library with byte-level words, by default
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``. Null and empty texts have only the
    end id. Repeated rows are stored each time; a null id is stored as the least 64-bit number.
    An empty table gives a folder without documents. Other columns are not read.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    bound_batches(docs.sparkSession, 4)
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-2**63)).alias("id"),
                        F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, -(-size // FILE_BYTES))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(tokenizer.value)

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for piece in pieces(batches, "text", PIECE_BYTES):
                ids, ends = table.look_up(piece.column("text").to_pylist(), decode=False)
                for k, name in enumerate(piece.column("id").to_pylist()):
                    yield name, np.append(ids[ends[k]:ends[k + 1]], end_id)

        for line in write_frames(documents()):
            yield pa.RecordBatch.from_arrays([pa.array([line], pa.binary())], ["line"])

    (texts.repartitionByRange(files, "id").sortWithinPartitions("id")
     .mapInArrow(encode, "line binary").select(F.col("line").cast("string")).write.text(path))


def read_archive(spark: SparkSession, path: str, wanted: set[int] | None = None) -> DataFrame:
    """Documents of an archive: ``id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before in the whole archive, and ``ids`` are
    little-endian 32-bit integers as bytes. ``wanted`` limits the result to a few documents,
    and what is decompressed to their frames. Damaged files raise an error.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select(F.col("path").alias("file"), "content"))
    bound_batches(spark)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [seek_table(memoryview(x.as_buffer()))[0] for x in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), pa.array([int(t["id"][0]) if len(t) else None for t in tables],
                                                pa.int64()),
                 pa.array([int(t["tokens"].sum()) for t in tables], pa.int64())],
                ["file", "first_id", "total"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file"), batch.column("content"), strict=True):
                rows, size = [], 0
                for row in read_documents(memoryview(content.as_buffer()), wanted):
                    rows.append(row)
                    size += len(row[2])
                    if size > 4_000_000:
                        yield _rows(name, rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(name, rows)

    # One short row per file, so that running sums over all of them stay small.
    totals = files.mapInArrow(sizes, "file string, first_id long, total long")
    ahead = F.sum("total").over(Window.orderBy("first_id", "file").rowsBetween(
        Window.unboundedPreceding, -1))
    starts = totals.select("file", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    if files.select("file").count() <= BROADCAST_FILES:
        starts = F.broadcast(starts)
    return (files.mapInArrow(read, "file string, id long, before long, ids binary")
            .join(starts, "file")
            .select("id", (F.col("ahead") + F.col("before")).alias("start"),
                    F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), "ids"))


def _rows(file: pa.Scalar, rows: list[tuple]) -> pa.RecordBatch:
    names, before, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array([file.as_py()] * len(rows)), pa.array(names, pa.int64()),
         pa.array(before, pa.int64()), pa.array(ids, pa.binary())], ["file", "id", "before", "ids"])
