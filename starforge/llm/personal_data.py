"""Personal data in texts: fixed patterns, and other mentions of what they found.

Patterns find email addresses, IP addresses, card and phone numbers. A skip-chain conditional
random field then labels what only looks like such data. Its nodes are the mentions of a text;
edges join neighbours and, however far apart, mentions that share their digits or letters. Loopy
belief propagation passes a pattern's verdict on to the other mentions of the same thing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.texts import bound_batches, drawn, pieces

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

#: Texts that the field's weights are learned from.
SAMPLE_TEXTS = 20_000
PASSES = 20
#: Log odds against a look-alike by itself, as the patterns have turned it down.
DOUBT = 3.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a number does, which keeps long runs of digits cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9][0-9().\x20-]{5,}[0-9](?![0-9A-Za-z])")
_ADDRESS = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9.-]+")
_HINT = re.compile(r"[0-9@]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_NO_SIGN = re.compile(r"[\W_]+|\bat\b")


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern matches that pass their checks, by kind and place."""
    spans = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            spans.append((0, start, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256
               for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
            spans.append((3, *match.span()))
    return spans


def _mentions(text: str) -> list[tuple[int, int, int, str, tuple[str, ...]]]:
    """(label, start, end, key, features) of pattern matches and their look-alikes, by place.

    The label is ``NONE`` for a look-alike. Mentions with the same key may be the same thing.
    """
    found = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in found)
    starts = np.array([start for start, _ in taken], np.int64)
    reach = np.maximum.accumulate([end for _, end in taken]) if taken else starts
    for pattern in (_NUMBER, _ADDRESS):
        for match in pattern.finditer(text):
            before = int(np.searchsorted(starts, match.end())) - 1
            if before < 0 or reach[before] <= match.start():
                found.append((NONE, *match.span()))
    rows = []
    for label, start, end in sorted(found, key=lambda x: x[1:]):
        written = text[start:end]
        digits = _NO_DIGIT.sub("", written)
        if any(c.isalpha() for c in written):
            key, shape = _NO_SIGN.sub("", written.lower()), "address"
        else:
            key, shape = digits[-10:], f"{min(len(digits), 20)} digits"
        parts = written.count(".")
        rows.append((label, start, end, key, (
            shape, f"{shape} {min(parts, 4)} dots", f"{shape} {'-' in written or ' ' in written}",
            f"luhn {len(digits) > 15 and _luhn(digits)}")))
    return rows


class SkipChainField:
    """Weights of the field, and inference over the mentions of many texts together."""

    def __init__(self, texts: list[list[tuple]]):
        labels, rows, near, same = [], [], np.ones((NONE + 1,) * 2), np.ones(2)
        for mentions in texts:
            sure = {key for label, _, _, key, _ in mentions if label != NONE}
            for k, (label, _, _, key, traits) in enumerate(mentions):
                # A look-alike of something found in the text has no certain label.
                if label != NONE or key not in sure:
                    labels.append(label)
                    rows.append(traits)
                if k:
                    near[mentions[k - 1][0], label] += 1
            by_key: dict[str, int] = {}
            for label, _, _, key, _ in mentions:
                if label != NONE:
                    same[int(by_key.get(key, label) == label)] += 1
                    by_key[key] = label
        self.traits = {name: k for k, name in enumerate(sorted({x for row in rows for x in row}))}
        x = np.zeros((len(rows), len(self.traits) + 1))
        x[:, -1] = 1
        for k, row in enumerate(rows):
            x[k, [self.traits[name] for name in row]] = 1
        target = np.eye(NONE + 1)[np.array(labels, int)] if rows else np.zeros((0, NONE + 1))
        self.weights = np.zeros((x.shape[1], NONE + 1))
        for _ in range(300):
            scores = np.exp(x @ self.weights)
            slope = x.T @ (target - scores / scores.sum(axis=1, keepdims=True))
            self.weights += 2 * (slope / max(1, len(rows)) - 1e-3 * self.weights)
        chance = near / near.sum()
        neighbour = np.log(chance / np.outer(chance.sum(axis=1), chance.sum(axis=0)))
        #: What an edge adds for each pair of labels: between neighbours, and over a skip.
        self.edges = np.stack([0.1 * neighbour, np.log(same[1] / same[0]) * np.eye(NONE + 1)])

    def label(self, texts: list[list[tuple]]) -> list[np.ndarray]:
        """Likeliest label of each mention; pattern matches keep theirs."""
        nodes = [mention for mentions in texts for mention in mentions]
        sizes = [len(mentions) for mentions in texts]
        score = np.tile(self.weights[-1], (len(nodes), 1))
        links, k = [], 0
        for mentions in texts:
            latest: dict[str, int] = {}
            for number, (label, _, _, key, traits) in enumerate(mentions):
                for name in traits:
                    if name in self.traits:
                        score[k] += self.weights[self.traits[name]]
                if label != NONE:
                    score[k] = np.where(np.arange(NONE + 1) == label, 0.0, -50.0)
                else:
                    score[k, NONE] = max(score[k, NONE], score[k, :NONE].max() + DOUBT)
                if number:
                    links.append((k - 1, k, 0))
                if key in latest:
                    links.append((latest[key], k, 1))
                latest[key] = k
                k += 1
        if links:
            a, b, sort = np.array(links).T
            source, target = np.concatenate((a, b)), np.concatenate((b, a))
            ways = np.exp(np.concatenate((self.edges[sort], self.edges[sort].transpose(0, 2, 1))))
            back = np.concatenate((np.arange(len(a)) + len(a), np.arange(len(a))))
            message = np.zeros((len(source), NONE + 1))
            for _ in range(PASSES):
                belief = score.copy()
                np.add.at(belief, target, message)
                out = belief[source] - message[back]
                out = np.exp(out - out.max(axis=1, keepdims=True))
                new = np.log(np.einsum("ei,eij->ej", out, ways))
                message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
            np.add.at(score, target, message)
        return np.split(score.argmax(axis=1), np.cumsum(sizes)[:-1]) if sizes else []


def learn_field(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                sample_texts: int = SAMPLE_TEXTS) -> SkipChainField:
    """Fit the field's weights to the pattern matches in a bounded sample of the texts."""
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    share = sample_texts / max(1, rows.count())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            kept = [text for text in piece.column("text").to_pylist() if text and _HINT.search(text)
                    and _mentions(text)]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string())], ["text"])

    sample = rows.where(drawn(share, "id")).mapInArrow(extract, "text string")
    return SkipChainField([_mentions(row["text"]) for row in sample.toLocalIterator()])


def find_personal_data(docs: DataFrame, field: SkipChainField, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text: the id and ``spans``.

    A span has ``kind`` (email, ip, card or phone), ``first`` and ``end`` in characters, end
    exclusive, and ``pattern``: whether a fixed pattern found it, not the field. They come by kind
    in the order listed, then by place. Null and empty texts have none. Repeated rows each get a
    row. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    span = pa.struct([("kind", pa.string()), ("first", pa.int32()), ("end", pa.int32()),
                      ("pattern", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = [_mentions(text) if text and _HINT.search(text) else []
                     for text in piece.column("text").to_pylist()]
            some = [k for k, mentions in enumerate(found) if mentions]
            spans: list[list[dict]] = [[] for _ in found]
            for k, labels in zip(some, shared.value.label([found[k] for k in some]), strict=True):
                rows = sorted((int(label), start, end, own != NONE) for label, (own, start, end, *_)
                              in zip(labels, found[k], strict=True) if label != NONE)
                spans[k] = [{"kind": KINDS[kind], "first": start, "end": end, "pattern": pattern}
                            for kind, start, end, pattern in rows]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(spans, pa.list_(span))], ["id", "spans"])

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<kind:string,first:int,end:int,pattern:boolean>>"
    return texts.mapInArrow(search, schema).withColumnRenamed("id", id_column)
