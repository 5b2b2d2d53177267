"""Operators on texts against brute force, on small tables with odd rows."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starforge.llm import archive, bytepairs, decontamination, lines, passages, simhash

# Made-up words, so that no test text is real.
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "ré", "So") for b in ("ta", "ren", "x", "völ")]


def sentence(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = sentence(1, 60)
    return {
        0: base, 1: base, 2: base + " tail", 3: sentence(2, 40) + "\n" + base[30:200] + " end",
        4: None, 5: "", 6: "  \t\n ", 7: "a", 8: "ab " * 300, 9: "x" * 49, 10: "x" * 50, 11: "x" * 700,
        12: sentence(3, 4000), **{k: f"{sentence(k, 9)} {sentence(3, 9)}! {sentence(k + 500, 9)}" for k in range(100, 160)}, 13: sentence(4, 2), 14: "\x1c it's 'remote ''s\u0085 \U0001f600 y",
        15: base.replace(" ", "\n", 3), 16: " " * 500 + "=" * 300,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "other", None) for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, bucket int").repartition(3)


@pytest.mark.parametrize("hot_bytes", [1_000_000, 100, 0])
def test_passages_match_brute_force(docs, texts, monkeypatch, hot_bytes):
    monkeypatch.setattr(passages, "HOT_BYTES", hot_bytes)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 5000)
    seen: dict[bytes, int] = {}
    expected = {}
    for k in sorted(texts):
        data = np.frombuffer((texts[k] or "").encode(), np.uint8)
        gone = np.zeros(len(data) + 2, bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50].tobytes(), k) < k:
                gone[at + 1:at + 51] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
        expected[k] = len(data), data[~gone[1:-1]].tobytes(), edges.tolist()
    found = {row["doc_id"]: (row["n_bytes"], bytes(row["kept"]), [list(x) for x in row["removed"]])
             for row in passages.remove_repeated_passages(docs).collect()}
    assert found == expected


def test_suffixes_are_in_order_and_share_their_prefixes():
    for size, letters in ((1, 2), (300, 2), (2000, 3), (900, 1)):
        text = np.random.default_rng(size).integers(0, letters, size).astype(np.uint8)
        raw = text.tobytes()
        order = passages.suffix_array(text)
        assert order.tolist() == sorted(range(size), key=lambda k: raw[k:])
        shared = passages.common_prefixes(text, order, 50)
        for a, b in zip(order[:-1], order[1:], strict=True):
            assert shared[b] == min(50, len(os.path.commonprefix([raw[a:], raw[b:]])))


def test_suffixes_sorted_to_a_depth_group_equal_passages():
    copy = np.random.default_rng(3).integers(0, 256, 400).astype(np.uint8)
    text = np.concatenate((copy, copy[:70], np.zeros(60, np.uint8), copy[20:], copy))
    raw, place = text.tobytes(), np.arange(len(text) - 49)
    order, group = passages._sort_suffixes(text, 50)
    whole = [k for k in order.tolist() if k in place]
    assert [raw[k:k + 50] for k in whole] == sorted(raw[k:k + 50] for k in place)
    for k in place:
        assert group[k] == group[raw.index(raw[k:k + 50])]
    assert len({*group[place]}) == len({raw[k:k + 50] for k in place})
    assert passages.first_holders(text, place, place).tolist() == [raw.index(raw[k:k + 50]) for k in place]


def fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(docs, texts):
    prints = {k: fingerprint(text) for k, text in texts.items()}
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"])
             for row in simhash.simhash_groups(docs).collect()}
    assert found == {k: (f"{prints[k]:016x}", group[k]) for k in texts}
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == set(group.values())


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_bit_planes_find_all_close_fingerprints(radius):
    random = np.random.default_rng(radius)
    prints = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.concatenate((prints, prints ^ np.uint64(1 << 9), prints ^ np.uint64(5 << 20),
                             prints ^ np.uint64(7 << 40)))
    keys = np.sort(random.integers(0, 3, len(prints)))
    found = {(int(a), int(b)) for left, right in simhash.near_pairs(keys, prints, radius)
             for a, b in zip(left, right, strict=True)}
    assert found == {(a, b) for a in range(len(keys)) for b in range(a + 1, len(keys))
                     if keys[a] == keys[b] and int(prints[a] ^ prints[b]).bit_count() <= radius}


def test_byte_pairs_match_tiktoken_and_decode(docs, texts):
    with open(f"{os.environ['TOKENIZER_DIR']}/{bytepairs.RANKS_FILE}", "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bytepairs.encode_and_decode(docs).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_archive_gives_back_every_document(spark, docs, texts, tmp_path):
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{archive.TOKENIZER_FILE}")
    library.encode_special_tokens = True
    path = str(tmp_path / "tokens")
    archive.write_archive(docs, path)
    start = 0
    rows = {row["id"]: row for row in archive.read_archive(spark, path).collect()}
    for k in sorted(texts):
        ids = [*library.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        assert (rows[k]["start"], rows[k]["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(bytes(rows[k]["ids"]), "<u4").tolist() == ids
        start += len(ids)
    assert [row["id"] for row in archive.read_archive(spark, path, {12}).collect()] == [12]
    archive.write_archive(docs.limit(0), f"{path}-empty")
    assert archive.read_archive(spark, f"{path}-empty").count() == 0


def test_archive_decompresses_only_wanted_frames_and_checks_them():
    many = [(k, np.full(50_000, k, np.int32)) for k in range(6)]
    data = bytearray(b"".join(line + b"\n" for line in archive.write_frames(iter(many))))
    _, frames = archive.seek_table(memoryview(data))
    assert len(frames) == 3
    data[int(frames["offset"][2]) + 5] ^= 1
    assert [row[0] for row in archive.read_documents(memoryview(data), {1, 3})] == [1, 3]
    with pytest.raises(ValueError, match="frame 2 is damaged"):
        list(archive.read_documents(memoryview(data), {5}))


def test_benchmark_passages_are_found_despite_changed_words(spark):
    item, short = sentence(7, 40), "Alpha, beta gamma delta"
    words = item.split()
    loud = re.sub("[a-z]+", lambda match: match[0].upper(), item)
    near = " ".join("changed" if k % 7 == 3 else word for k, word in enumerate(words[5:30]))
    far = " ".join("changed" if k % 3 == 0 else word for k, word in enumerate(words))
    docs = spark.createDataFrame([
        (1, f"{sentence(8, 30)} {loud} end"), (2, f"before {near} after"), (3, far),
        (4, "some alpha beta GAMMA delta!"), (5, "alpha beta"), (6, None), (7, ""),
        (8, " ".join(words[:9]))], "doc_id int, text string")
    items = spark.createDataFrame([(10, item), (11, short), (12, None), (13, ""), (14, item)],
                                  "item_id int, text string")
    found = {(row["doc_id"], row["item_id"]) for row in
             decontamination.benchmark_overlaps(docs, items).collect()}
    assert found == {(1, 10), (1, 14), (2, 10), (2, 14), (4, 11)}
    assert {row["doc_id"] for row in decontamination.without_benchmark(docs, items).collect()} == {
        3, 5, 6, 7, 8}
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_masks_leave_a_seed_for_any_two_changed_words():
    assert decontamination.covers(decontamination.MASKS, 13, 2)


def test_boilerplate_lines_go_and_the_rest_stays(spark):
    pages = [(k, "a" if k < 20 else None, f"Home | News\nown line {k}\n\nlast {k}", k) for k in range(40)]
    pages += [(90, "small", "Home | News\nx", 1), (91, "a", None, 1), (92, "a", "", None),
              (93, "a", "home  |  NEWS", 2)]
    df = spark.createDataFrame(pages, "page_id int, site string, text string, line int")
    result = lines.without_boilerplate(df, F.col("site"))
    assert result.columns == df.columns
    found = {row["page_id"]: row["text"] for row in result.collect()}
    assert found[3] == "own line 3\n\nlast 3"
    assert found[30] == "own line 30\n\nlast 30"
    assert (found[90], found[91], found[92], found[93]) == ("Home | News\nx", None, "", "")
    assert len(found) == len(pages)
    assert lines.without_boilerplate(df.limit(0), F.col("site")).count() == 0


def test_one_of_many_copies_outlasts_the_boilerplate_cut(spark):
    copy = "a text that was copied\n\nover and over"
    rows = [(k, "s", copy if k % 3 == 0 else f"Home\nown line {k}", 0) for k in range(60)]
    rows += [(k, "s", "Home" + " " * (k - 60), 0) for k in range(60, 63)] + [(70, "s", "\n \n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    cut = corpus_pipeline.cut_boilerplate(spark, docs, "")
    found = {row["doc_id"]: row["text"] for row in cut.collect()}
    assert set(found) == set(range(63))
    assert (found[0], found[1], found[60]) == (copy, "own line 1", "Home")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, cut, "")
    assert [row["doc_id"] for row in kept.where(F.col("text") == copy).collect()] == [0]


def test_lines_on_a_twelfth_of_a_source_go(spark):
    rows = [(k, "s", ("Home\n" if k % 12 == 0 else "") + f"own line {k}", 0) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    cut = corpus_pipeline.cut_boilerplate(spark, docs, "").collect()
    assert {row["text"] for row in cut} == {f"own line {k}" for k in range(120)}


def test_documents_without_an_id_or_with_a_repeated_one_stay(spark):
    random = np.random.default_rng(8)
    texts = [" ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(40)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (None, texts[3]),
            (None, texts[4])]
    docs = spark.createDataFrame([(k, t, "en", "s", 1) for k, t in rows] + [
        (k, texts[0][:k], "en", "s", 1) for k in range(100, 110)],
        "doc_id long, text string, lang string, source string, n_chars long")
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and known.count() == docs.count()
    kept = simhash.one_of_each_group(docs.where("doc_id IS NULL OR doc_id = 7"))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        [(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3]), (0, texts[4])])
    benchmark = spark.createDataFrame([(1, texts[4])], "item_id int, text string")
    clean = {r["text"] for r in decontamination.without_benchmark(kept, benchmark).collect()}
    assert clean == set(texts[:4])


def test_visible_lines_and_hosts(spark):
    html = "<head><title>t</title></head><p>A &amp; <b>b</b><br>c</p><script>var x='<p>'</script><ul><li>d</ul>"
    row = spark.createDataFrame([(html, "https://WWW.Site.example:80/a?b")], "html string, url string").select(
        lines.visible_lines(F.col("html")), lines.host(F.col("url"))).first()
    assert tuple(row) == ("A & b\nc\nd", "site.example")


def test_empty_tables(docs):
    none = docs.limit(0)
    assert passages.remove_repeated_passages(none).count() == 0
    assert simhash.simhash_groups(none).count() == 0
    assert bytepairs.encode_and_decode(none).count() == 0
