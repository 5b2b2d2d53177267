"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Fingerprints are compared in blocks of bit planes: plane b holds bit b of every
fingerprint in the block, as one long integer. Shifting a plane by s places and taking
the exclusive or compares each fingerprint with its s-th neighbour, and two carry-save
counter planes add up the differing bits of all those pairs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components, local_components
from starforge.llm.texts import bound_batches, flat_bytes, free_name, pieces, row_key, whole_runs
from starforge.session import ensure_checkpoint_dir

#: Largest number of differing bits that the two counter planes can tell apart.
RADIUS = 2

#: Fingerprints are cut into eight bytes. Two that differ in at most two bits agree in
#: six of the bytes, so each choice of six makes a key. As 48 bits are then fixed, at most
#: 65,536 different fingerprints share a key, however many texts there are.
KEY_MASKS = [sum(0xFF << 8 * byte for byte in kept) for kept in combinations(range(8), 6)]

BLOCK_ROWS = 8192

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True


#: The eight bits of a byte as the eight bytes of a number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                        bitorder="little").view(np.uint64).ravel()


def _bit_counts(hashes: np.ndarray, heads: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many hashes of each run have each of the 64 bits set."""
    place = np.arange(len(hashes)) - np.repeat(heads, sizes)
    # Eight counters of one byte each are added at once, over 255 hashes at most.
    parts = np.flatnonzero(place % 255 == 0)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    sums = np.stack([np.add.reduceat(_SPREAD[octets[:, k]], parts) for k in range(8)], axis=1)
    return np.add.reduceat(sums.view(np.uint8).reshape(len(parts), 64).astype(np.int32),
                           np.searchsorted(parts, heads), axis=0)


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text given by its flat bytes and offsets.

    Words are runs of anything but ASCII white space, in lower case (A-Z only). A bit is
    one if it is set in over half of the XXH64 hashes (seed 42) of the text's shingles,
    repeats included. A text with fewer words than a shingle is hashed whole; one without
    words gets zero.
    """
    result = np.zeros(len(offsets) - 1, np.uint64)
    if not len(data):
        return result
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    first = inside & ~before
    # Keep the words and, behind each, one space: the words of a text lie side by side.
    keep = np.concatenate((inside | before, [inside[-1]]))
    tail = edge[1:] & inside
    clean = np.where(inside, _LOWER[data], np.uint8(32))
    # A word that ends where its text ends has no white space of its own: make room.
    room = np.cumsum(np.concatenate(([0], tail[:-1])))
    out = np.full(int(np.count_nonzero(keep[:-1]) + np.count_nonzero(tail)) + 1, 32, np.uint8)
    place = np.cumsum(keep[:-1]) - 1 + room
    out[place[keep[:-1]]] = clean[keep[:-1]]
    starts = place[first]
    words = np.searchsorted(np.flatnonzero(first), offsets)
    counts = np.diff(words)
    ends = np.concatenate((starts[1:], [int(np.count_nonzero(keep[:-1]) + np.count_nonzero(tail))])) - 1
    owner = np.repeat(np.arange(len(counts)), counts)
    span = np.minimum(shingle, counts)[owner]
    last = np.arange(len(starts)) + span
    full = last <= words[1:][owner]
    text = out.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], 42) for a, b in
                       zip(starts[full].tolist(), ends[last[full] - 1].tolist(), strict=True)],
                      dtype=np.uint64)
    number = np.maximum(counts - shingle + 1, np.minimum(counts, 1))
    some = np.flatnonzero(number)
    if len(some):
        heads = np.concatenate(([0], np.cumsum(number[some])[:-1]))
        votes = _bit_counts(hashes, heads, number[some])
        ones = 2 * votes > number[some][:, None]
        result[some] = np.packbits(ones, axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def _plane(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def near_pairs(keys: np.ndarray, prints: np.ndarray,
               radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints with equal keys that differ in at most ``radius`` bits.

    Rows are in the order of their keys. Each step compares every row with the one
    ``shift`` places on. Counting ends early once all pairs of the block are too far apart.
    """
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [_plane(column) for column in bits.T if column.any() and not column.all()]
    for shift in range(1, len(keys)):
        same = keys[:-shift] == keys[shift:]
        if not same.any():
            return
        alive = _plane(same)
        ones = twos = 0
        for plane in planes:
            differ = plane ^ (plane >> shift)
            carry = ones & differ
            ones ^= differ
            alive &= ~(twos & carry)
            twos |= carry
            if radius < 2:
                alive &= ~(twos if radius else ones)
            else:
                alive &= ~(ones & twos)
            if not alive:
                break
        if alive:
            found = np.unpackbits(np.frombuffer(alive.to_bytes((len(same) + 7) // 8, "little"),
                                                np.uint8), bitorder="little")
            left = np.flatnonzero(found)
            yield left, left + shift


def _links(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches, "key", BLOCK_ROWS):
            keys, prints = np.asarray(rows["key"]), np.asarray(rows["print"])
            roots = np.arange(len(keys))
            for left, right in near_pairs(keys, prints.view(np.uint64), radius):
                apart = roots[left] != roots[right]
                if apart.any():
                    roots = local_components(len(keys), np.concatenate((left, np.arange(len(keys)))),
                                             np.concatenate((right, roots)))
            linked = np.flatnonzero(roots != np.arange(len(keys)))
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[linked]), pa.array(prints[roots[linked]])], ["a", "b"])
    return link


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every text.

    Two texts are linked when their fingerprints differ in at most ``radius`` bits (2 at
    most). Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id that links lead to, the text's own included. Null texts count as empty and have
    fingerprint zero, linked like any other. Repeated texts share their fingerprint, which
    is compared once. A null id stays in the result but names no group unless alone in it.
    Other columns are not read.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"radius must be from 0 to {RADIUS}")
    bound_batches(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            prints = fingerprints(*flat_bytes(piece.column("text")), shingle)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    kind = texts.schema["id"].dataType.simpleString()
    marked = texts.mapInArrow(mark, f"id {kind}, print long").checkpoint()
    distinct = marked.groupBy("print").agg(F.min("id").alias("first"))
    keyed = distinct.select("print", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(np.uint64(mask).astype(np.int64).item())))
        for k, mask in enumerate(KEY_MASKS)])).alias("key"))
    links = (keyed.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_links(radius), "a long, b long"))
    roots = connected_components(links).withColumnRenamed("node", "print")
    grouped = distinct.join(roots, "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (marked.join(named.select("print", "component_id"), "print")
            .select(F.col("id").alias(id_column),
                    F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle: int = 3, radius: int = 2) -> DataFrame:
    """Of each group of near duplicates the row with the smallest id, with all its columns.

    Of rows that repeat both id and text one stays; rows with one id and different texts are
    different rows. A row without an id stays if no row of its group has one.
    """
    key = free_name(docs.columns)
    rows = docs.withColumn(key, row_key(id_column, text_column))
    groups = simhash_groups(rows, key, text_column, shingle, radius)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return rows.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)
