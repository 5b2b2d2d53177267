"""Remove passages that an earlier document already holds, byte for byte.

A passage is any 50-byte string. Texts are stored in pieces of about two megabytes. Every 50-byte
string has an anchor, the least hash of the 16-byte strings in it, so equal strings have equal
anchors. Strings whose anchor occurs in one document only can't repeat. The others, cut out with
their surroundings and without copies, are dealt out by anchor to shards. Each shard sorts its
suffixes by their first 50 bytes; those that stay together are equal strings, which tells for each
string the first document that holds it. An anchor that fills several shards has their sorted strings
merged by binary search. Pieces, and never documents, are what a shard hears from.

A common phrase in otherwise different texts draws them all to its anchor. The passages of such
anchors are dealt out one by one instead, by 128-bit digests of their own bytes, so that no task
gets more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.hashing import MIX, range_hashes
from starforge.llm.texts import bound_batches, flat_bytes, pieces, release_memory
from starforge.session import scratch_path

PASSAGE = 50
_ANCHOR = 16
#: Bytes of text per bucket of anchors, and bytes whose suffixes are sorted together.
BUCKET_BYTES = 4_000_000
SHARD_BYTES = 1_000_000
#: Bytes of surroundings from which the passages of one anchor are dealt out one by one.
HOT_BYTES = 1_000_000

#: Compression of texts on their way; they make up most of what is shuffled.
LEVEL = 5
#: Positions whose hashes are computed together, few enough for the processor's cache.
_BLOCK = 1 << 15

_MIX2 = np.uint64(0xD6E8FEB86659FD93)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, the first byte highest."""
    padded = np.concatenate((data, np.zeros(16 - len(data) % 8, np.uint8)))
    words = np.empty(len(padded) - 8, ">u8")
    for k in range(8):
        words[k::8] = padded[k:len(padded) - 8 + k].view(">u8")
    return words.astype(np.uint64)[:len(data)]


def _anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of the passage at each position, for at least one passage."""
    words = _words(data)
    least = words[:-8] * MIX
    least ^= least >> np.uint64(29)
    least ^= words[8:]
    least *= _MIX2
    least ^= least >> np.uint64(32)
    reach, width = PASSAGE - _ANCHOR + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - reach + width], least[reach - width:])
    return least[:len(data) - PASSAGE + 1]


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with one anchor: anchor, first position, number, text."""
    none = np.zeros(0, np.int64)
    if len(data) < PASSAGE:
        return none.astype(np.uint64), none, none, none
    least = np.concatenate([_anchors(data[k:k + _BLOCK + PASSAGE - 1])
                            for k in range(0, len(data) - PASSAGE + 1, _BLOCK)])
    new = np.concatenate(([True], least[1:] != least[:-1]))
    inside = np.zeros(len(least) + 1, np.int32)
    first, last = offsets[:-1], offsets[1:] - PASSAGE + 1
    long = first < last
    new[first[long]] = True
    np.add.at(inside, first[long], 1)
    np.add.at(inside, last[long], -1)
    inside = np.cumsum(inside[:-1]) > 0
    new[1:] |= inside[1:] != inside[:-1]
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(least)))
    good = inside[start]
    start, size = start[good], size[good]
    return least[start], start, size, np.searchsorted(offsets, start, side="right") - 1


def _short(anchors: np.ndarray) -> np.ndarray:
    """32 bits of each anchor, to find those that repeat with half the bytes. They are other bits than
    those that choose the bucket. If two anchors share them, their passages are compared in vain."""
    return (anchors >> np.uint64(20)).astype(np.uint32)


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions of all ranges side by side."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def _digests(data: np.ndarray, start: np.ndarray, size: np.ndarray | int,
             mix: np.uint64 = _MIX2) -> np.ndarray:
    """64-bit hashes of byte ranges, each of at least eight bytes."""
    words = _words(data) * mix
    return range_hashes(words ^ (words >> np.uint64(31)), start, start + size - 7)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes."""
    return _sort_suffixes(text)[0]


def _sort_suffixes(text: np.ndarray, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes, and for each position where in that order its group starts.

    Groups of equal beginnings are refined to twice their length. They are sorted by the rank of the
    suffix that follows the known beginning. Only groups that are still undecided are sorted again.
    With a ``depth`` of at least eight, suffixes that agree in so many bytes stay together in a group;
    those shorter than that may then lie anywhere.
    """
    count = len(text)
    keys = _words(text)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    # Ranks count from 1; beyond the end of the text the rank is zero.
    rank = np.zeros(count + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0)) + 1
    # Texts that end within the first word are told apart by their length.
    known = 1 if depth is None and count and not text[-8:].all() else 8
    while True:
        head = np.flatnonzero(np.concatenate((new, [True])))
        size = np.diff(head)
        open_groups = size > 1
        if known == depth or not open_groups.any():
            return order, rank[:-1] - 1
        place = _spread(head[:-1][open_groups], size[open_groups])
        suffix = order[place]
        # The two known beginnings overlap where twice their length would go too deep.
        step = known if depth is None else min(known, depth - known)
        key = rank[suffix] << 32 | rank[np.minimum(suffix + step, count)]
        sort = np.argsort(key)
        order[place] = suffix[sort]
        key = key[sort]
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        new[place] = fresh
        rank[order[place]] = np.maximum.accumulate(np.where(fresh, place, 0)) + 1
        known += step


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in order, up to ``limit``, by position.

    Going through the text, a suffix shares at most one byte less with its neighbour than the
    suffix before did. Many stretches of the text advance side by side.
    """
    count = len(text)
    before = np.full(count, count)
    before[order[1:]] = order[:-1]
    padded = np.concatenate((text.astype(np.int16), np.full(limit + 1, -1, np.int16)))
    shared = np.zeros(count, np.int64)
    steps = max(1, int(count ** 0.5) // 8)
    lanes = np.arange(0, count, steps)
    height = np.zeros(len(lanes), np.int64)
    for step in range(steps):
        own = lanes + step
        own = own[own < count]
        height = np.maximum(height[:len(own)] - 1, 0)
        other = before[own]
        going = np.flatnonzero(other < count)
        height[other == count] = 0
        while len(going):
            at = height[going]
            same = (at < limit) & (padded[own[going] + at] == padded[other[going] + at]) & (
                np.maximum(own[going], other[going]) + at < count)
            going = going[same]
            height[going] += 1
        shared[own] = height
    return shared


def first_holders(text: np.ndarray, place: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """For the passages at ``place`` the least holder of an equal one in the text."""
    order, group = _sort_suffixes(text, PASSAGE)
    holders = np.full(len(text), np.iinfo(np.int64).max)
    holders[place] = holder
    head = np.flatnonzero(group[order] == np.arange(len(text)))
    least = np.empty(len(text), np.int64)
    least[head] = np.minimum.reduceat(holders[order], head)
    return least[group[place]]


def _merge(text: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Bring the least holders of passages that lie in several shards together, in place."""
    strings = [np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, PASSAGE)[place])
               .view(f"S{PASSAGE}").ravel() for place, _ in parts]
    orders = [np.argsort(x, kind="stable") for x in strings]
    for k, (_, least) in enumerate(parts):
        for other, order, (_, theirs) in zip(strings, orders, parts, strict=True):
            at = np.minimum(np.searchsorted(other[order], strings[k]), len(other) - 1)
            same = other[order][at] == strings[k]
            least[same] = np.minimum(least[same], theirs[order][at[same]])


def _judge(anchors: np.ndarray, sizes: np.ndarray, holders: np.ndarray,
           text: np.ndarray) -> np.ndarray:
    """For each passage of each context: whether a smaller document than its own holds it.

    A context has ``size`` passages and 49 bytes more; contexts lie side by side in ``text``.
    """
    starts = np.cumsum(sizes + PASSAGE - 1) - sizes - PASSAGE + 1
    names = _digests(text, starts, sizes + PASSAGE - 1) ^ anchors
    # Contexts that are equal as a whole are sorted once, for their smallest document.
    _, one, back = np.unique(names, return_index=True, return_inverse=True)
    least = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(least, back, holders)
    order = np.argsort(anchors[one], kind="stable")
    length = sizes[one[order]] + PASSAGE - 1
    ends = np.cumsum(length)
    own = text[_spread(starts[one[order]], length)]
    place = _spread(ends - length, sizes[one[order]])
    holder = np.repeat(least[order], sizes[one[order]])
    anchor = np.repeat(anchors[one[order]], sizes[one[order]])
    result = np.empty(len(place), np.int64)
    cuts = [0]
    while cuts[-1] < len(own):
        cuts.append(int(ends[min(np.searchsorted(ends, cuts[-1] + SHARD_BYTES), len(ends) - 1)]))
    limits = np.searchsorted(place, cuts)
    for a, b, low, high in zip(cuts, cuts[1:], limits, limits[1:], strict=False):
        result[low:high] = first_holders(own[a:b], place[low:high] - a, holder[low:high])
    inner = limits[1:-1]
    for value in np.unique(anchor[inner[anchor[inner - 1] == anchor[inner]]]):
        low, high = np.searchsorted(anchor, value), np.searchsorted(anchor, value, side="right")
        edges = [low, *inner[(inner > low) & (inner < high)], high]
        parts = [(place[a:b], result[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
        _merge(own, parts)
    # Back to the contexts as they came.
    first = np.empty(len(one), np.int64)
    first[order] = np.cumsum(sizes[one[order]]) - sizes[one[order]]
    return result[_spread(first[back], sizes)] < np.repeat(holders, sizes)


class _Piece:
    """A stored piece: its documents' ids and bytes, and its contexts by anchor."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.offsets = np.frombuffer(row["offsets"], np.int64)
        self.data = np.frombuffer(_unpack(row["data"]), np.uint8)
        self.anchors, self.start, self.size, self.text = anchor_runs(self.data, self.offsets)

    def passages(self, hot: list[bytes], parts: int) -> tuple[np.ndarray, ...]:
        """The passages of hot anchors: their places in order of bucket and content, where a new content
        starts, and per content its two digests and bucket. The smallest document comes first."""
        known = np.concatenate([np.frombuffer(x, np.uint32) for x in hot])
        if not len(known):
            return (np.zeros(0, np.int64),) * 5
        run = np.flatnonzero(np.isin(_short(self.anchors), known))
        place = _spread(self.start[run], self.size[run])
        one, two = (_digests(self.data, place, PASSAGE, mix) for mix in (_MIX2, MIX))
        bucket = one % np.uint64(parts)
        order = np.lexsort((np.repeat(self.ids[self.text[run]], self.size[run]), two, one, bucket))
        one, two = one[order], two[order]
        new = np.flatnonzero(np.concatenate(([True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])))[:len(one)])
        return place[order], new, one[new], two[new], bucket[order][new].astype(np.int64) + parts

    def owners(self, place: np.ndarray) -> np.ndarray:
        """Ids of the documents at some places."""
        return self.ids[np.searchsorted(self.offsets, place, side="right") - 1]

    def contexts(self, repeated: list[bytes], parts: int) -> tuple[np.ndarray, ...]:
        """Of runs with a repeated anchor: their numbers in order of bucket and content, where a new
        content starts, and the bucket of each content. The smallest document comes first."""
        known = np.concatenate([np.frombuffer(x, np.uint32) for x in repeated])
        if not len(known):
            return (np.zeros(0, np.int64),) * 3
        run = np.flatnonzero(np.isin(_short(self.anchors), known))
        names = _digests(self.data, self.start[run], self.size[run] + PASSAGE - 1) ^ self.anchors[run]
        bucket = self.anchors[run] % np.uint64(parts)
        order = np.lexsort((self.ids[self.text[run]], names, bucket))
        names, bucket = names[order], bucket[order]
        new = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        return run[order], new, bucket[new]


def _pack(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=LEVEL).compress(data)


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


_STORED = pa.schema([("piece", pa.int64()), ("ids", pa.binary()), ("offsets", pa.binary()),
                     ("data", pa.binary())])
_SEEN = pa.schema([("bucket", pa.int64()), ("piece", pa.int64()), ("anchors", pa.binary()),
                   ("shared", pa.binary()), ("bytes", pa.binary())])
_REPEATED = pa.schema([("piece", pa.int64()), ("repeated", pa.binary()), ("hot", pa.binary())])
_CONTEXTS = pa.schema([("bucket", pa.int64()), ("piece", pa.int64()), ("anchors", pa.binary()),
                       ("sizes", pa.binary()), ("holders", pa.binary()), ("data", pa.binary())])
_VERDICTS = pa.schema([("piece", pa.int64()), ("bucket", pa.int64()), ("held", pa.binary())])
_RESULT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct(
    [("first", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for piece in pieces(batches, "text"):
        data, offsets = flat_bytes(piece.column("text"))
        ids = np.asarray(piece.column("id").fill_null(np.iinfo(np.int64).max), np.int64)
        yield _batch([{"piece": number, "ids": ids.tobytes(), "offsets": offsets.tobytes(),
                       "data": _pack(data.tobytes())}], _STORED)
        number += 1


def _see(parts: int):
    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per bucket the anchors of a piece, whether several of its documents have them, and the bytes
        around them."""
        for batch in batches:
            for row in batch.to_pylist():
                piece = _Piece(row)
                names = piece.ids[piece.text]
                order = np.argsort(piece.anchors, kind="stable")
                anchors, names, length = piece.anchors[order], names[order], piece.size[order] + PASSAGE - 1
                head = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1]))[:len(anchors)])
                if not len(head):
                    continue
                shared = np.minimum.reduceat(names, head) < np.maximum.reduceat(names, head)
                length = np.add.reduceat(length, head)
                anchors = anchors[head]
                bucket = anchors % np.uint64(parts)
                yield _batch([{"bucket": k, "piece": row["piece"], "anchors": _short(anchors[own]).tobytes(),
                               "shared": shared[own].tobytes(), "bytes": length[own].tobytes()}
                              for k, own in _by_bucket(bucket)], _SEEN)
        release_memory()
    return see


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places where it does."""
    order = np.argsort(bucket, kind="stable")
    head = np.flatnonzero(np.concatenate(([True], np.diff(bucket[order]) != 0))[:len(order)])
    for own in np.split(order, head[1:]) if len(head) else []:
        yield int(bucket[own[0]]), own


def _find_repeated(hot_bytes: int):
    def find(rows: pa.Table) -> pa.Table:
        anchors = [np.frombuffer(x, np.uint32) for x in rows["anchors"].to_pylist()]
        every = np.concatenate(anchors)
        shared = np.frombuffer(b"".join(rows["shared"].to_pylist()), bool)
        order = np.argsort(every, kind="stable")
        ordered = every[order]
        head = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        size = np.add.reduceat(np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.int64)[order], head)
        repeated = (np.diff(np.append(head, len(order))) > 1) | np.logical_or.reduceat(shared[order], head)
        names, hot = ordered[head[repeated]], size[repeated] > hot_bytes
        result = []
        for piece, own in zip(rows["piece"].to_pylist(), anchors, strict=True):
            if len(names):
                at = np.minimum(np.searchsorted(names, own), len(names) - 1)
                found = names[at] == own
                if found.any():
                    result.append({"piece": piece, "repeated": own[found & ~hot[at]].tobytes(),
                                   "hot": own[found & hot[at]].tobytes()})
        return pa.Table.from_pylist(result, schema=_REPEATED)
    return find


def _cut(parts: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per bucket the different contexts of a piece, each with its smallest document. Passages of hot
        anchors follow as digests, in buckets of their own."""
        for batch in batches:
            for row in batch.to_pylist():
                piece = _Piece(row)
                run, new, bucket = piece.contexts(row["repeated"], parts)
                run = run[new]
                rows = []
                for k, some in _by_bucket(bucket):
                    own = run[some]
                    place = _spread(piece.start[own], piece.size[own] + PASSAGE - 1)
                    rows.append({"bucket": k, "piece": row["piece"],
                                 "anchors": piece.anchors[own].tobytes(),
                                 "sizes": piece.size[own].astype(np.int32).tobytes(),
                                 "holders": piece.ids[piece.text[own]].tobytes(),
                                 "data": _pack(piece.data[place].tobytes())})
                place, new, one, two, bucket = piece.passages(row["hot"], parts)
                holders = piece.owners(place[new])
                rows += [{"bucket": k, "piece": row["piece"], "anchors": one[own].tobytes(),
                          "sizes": two[own].tobytes(), "holders": holders[own].tobytes(), "data": b""}
                         for k, own in _by_bucket(bucket)]
                yield _batch(rows, _CONTEXTS)
        release_memory()
    return cut


def _judge_passages(one: np.ndarray, two: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """For each passage, known by two digests, whether a smaller document than its own holds it."""
    order = np.lexsort((two, one))
    one, two = one[order], two[order]
    head = np.flatnonzero(np.concatenate(([True], (one[1:] != one[:-1]) | (two[1:] != two[:-1]))))
    least = np.repeat(np.minimum.reduceat(holders[order], head), np.diff(np.append(head, len(order))))
    result = np.empty(len(order), bool)
    result[order] = least < holders[order]
    return result


def _compare(parts: int):
    def compare(rows: pa.Table) -> pa.Table:
        columns = {name: rows[name].to_pylist() for name in rows.column_names}
        anchors = np.frombuffer(b"".join(columns["anchors"]), np.uint64)
        holders = np.frombuffer(b"".join(columns["holders"]), np.int64)
        if columns["bucket"][0] >= parts:
            held = _judge_passages(anchors, np.frombuffer(b"".join(columns["sizes"]), np.uint64), holders)
            ends = np.cumsum([len(x) // 8 for x in columns["anchors"]])
        else:
            sizes = [np.frombuffer(x, np.int32).astype(np.int64) for x in columns["sizes"]]
            held = _judge(anchors, np.concatenate(sizes), holders,
                          np.frombuffer(b"".join(map(_unpack, columns["data"])), np.uint8))
            ends = np.cumsum([x.sum() for x in sizes])
        result = pa.Table.from_pylist(
            [{"piece": piece, "bucket": bucket, "held": np.packbits(own).tobytes()} for piece, bucket, own in
             zip(columns["piece"], columns["bucket"], np.split(held, ends[:-1]), strict=True)],
            schema=_VERDICTS)
        release_memory()
        return result
    return compare


def _remove(parts: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                piece = _Piece(row)
                covered = np.zeros(len(piece.data) + 1, np.int32)
                if row["repeated"]:
                    held = {x["bucket"]: np.unpackbits(np.frombuffer(x["held"], np.uint8))
                            for x in row["verdicts"]}
                    place, new, _, _, bucket = piece.passages(row["hot"], parts)
                    if len(place):
                        flags = np.concatenate([held[k][:len(own)] for k, own in _by_bucket(bucket)]) > 0
                        content = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(place))))
                        names = piece.owners(place)
                        place = place[flags[content] | (names > names[new][content])]
                        covered[place] += 1  # a place occurs once
                        covered[place + PASSAGE] -= 1
                    run, new, bucket = piece.contexts(row["repeated"], parts)
                if row["repeated"] and len(run):
                    flags = []
                    for k in np.unique(bucket):
                        size = piece.size[run[new[bucket == k]]]
                        flags.append(held[int(k)][:size.sum()] > 0)
                    flags = np.concatenate(flags)
                    # A document may hold a context several times. Larger documents with the
                    # same context hold nothing new in it.
                    content = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(run))))
                    later = piece.ids[piece.text[run]] > piece.ids[piece.text[run[new]]][content]
                    length = piece.size[run[new]]
                    flag = (np.cumsum(length) - length)[content[~later]]
                    own, later = run[~later], run[later]
                    place = _spread(piece.start[own], piece.size[own])[
                        flags[_spread(flag, piece.size[own])]]
                    place = np.concatenate((place, _spread(piece.start[later], piece.size[later])))
                    covered[place] += 1
                    covered[place + PASSAGE] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                edge = np.zeros(len(gone) + 1, bool)
                edge[piece.offsets] = True
                first = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate(([False], gone))[:-1]))
                end = np.flatnonzero(gone & (edge[1:] | ~np.concatenate((gone, [False]))[1:])) + 1
                spans = np.searchsorted(first, piece.offsets)
                rows = []
                for k, name in enumerate(piece.ids.tolist()):
                    a, b = piece.offsets[k:k + 2]
                    own = slice(spans[k], spans[k + 1])
                    rows.append({"id": name, "n_bytes": int(b - a), "removed": [
                        {"first": x, "end": y} for x, y in
                        zip((first[own] - a).tolist(), (end[own] - a).tolist(), strict=True)],
                        "kept": piece.data[a:b][~gone[a:b]].tobytes()})
                yield _batch(rows, _RESULT)
        release_memory()
    return remove


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Cut every 50-byte string that also starts in a document with a smaller id.

    Returns the id, ``n_bytes`` of the text in UTF-8, ``removed`` (array of maximal runs, ``first``
    and ``end`` in bytes) and the bytes ``kept``. Strings may overlap, never cross texts, and are judged on the
    texts as they came. Null texts count as empty. Documents that repeat an id take nothing
    from each other; a null id counts as the largest and is returned so. Other columns are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    folder = scratch_path(spark, "passages")
    texts.mapInArrow(_store, _ddl(_STORED)).write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // BUCKET_BYTES))

    (stored.mapInArrow(_see(parts), _ddl(_SEEN)).groupBy("bucket")
     .applyInArrow(_find_repeated(HOT_BYTES), _ddl(_REPEATED)).groupBy("piece")
     .agg(F.collect_list("repeated").alias("repeated"), F.collect_list("hot").alias("hot")).write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    (stored.join(repeated, "piece").mapInArrow(_cut(parts), _ddl(_CONTEXTS)).groupBy("bucket")
     .applyInArrow(_compare(parts), _ddl(_VERDICTS)).groupBy("piece")
     .agg(F.collect_list(F.struct("bucket", "held")).alias("verdicts")).write.parquet(f"{folder}/verdicts"))
    judged = stored.join(repeated, "piece", "left").join(
        spark.read.parquet(f"{folder}/verdicts"), "piece", "left")
    return judged.mapInArrow(
        _remove(parts), "id long, n_bytes long, removed array<struct<first:long,end:long>>, kept binary"
    ).withColumnRenamed("id", id_column)
