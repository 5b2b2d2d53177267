"""Token counts, hard negatives and clusters against the library or brute force."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starforge.llm import (centroids, decontamination, language, lines, negatives, queries, simhash, texts,
                           token_counts)


def test_token_counts_equal_the_library(spark):
    pick = random.Random(5)
    signs = "aestrvldm'' \n\t!=.19é　日̀Ж\x1c\x85"
    # Invented texts: contractions, white space, special strings, long runs, new characters.
    rows = [None, "", " ", "a'll b", "'re", "'rx'", "''s", " 's", "!'s", "1've'v", "a \n b", "a  b  ",
            "a<|endoftext|> b", "<|endoftext|><|endoftext|>", "  <|endoftext|>  ", "'r<|endoftext|>e",
            "ab" * 40_000, "=" * 3001, " " * 2001 + "a", "Ᲊ՘Ɤ2 \U00033480", "\U0001f600 x"]
    rows += ["".join(pick.choices(signs, k=pick.randint(1, 40))) for _ in range(3000)]
    rows += ["".join(pick.choices("abcdefghinorstuETA ", k=pick.randint(1, 60))) for _ in range(3000)]
    docs = spark.createDataFrame([(k, row, -1) for k, row in enumerate(rows)], "doc_id long, text string, n_tokens int")
    found = {row["doc_id"]: tuple(row)[1:] for row in token_counts.count_tokens(docs.repartition(3)).collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = [len(e.ids) for e in library.encode_batch([row or "" for row in rows], add_special_tokens=False)]
    assert found == {k: (len((row or "").encode()), count, count > 512)
                     for k, (row, count) in enumerate(zip(rows, counts, strict=True))}
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors in a few dense groups, with ties, repeated rows and some that can't be used."""
    random_ = np.random.default_rng(3)
    middles = random_.normal(size=(6, 8))
    rows = [(k, (middles[k % 6] + random_.normal(size=8) * 0.1).tolist(), k % 4, "x") for k in range(900)]
    rows += [(k, rows[7][1], k % 4, None) for k in range(900, 960)]
    rows += [(1000, None, 1, ""), (1001, [1.0] * 7 + [None], 1, ""), (1002, [float("nan")] * 8, 1, ""),
             (1003, [float("inf")] * 8, 1, ""), (1004, [0.0] * 8, 2, ""), (1005, [0.5] * 8, None, ""),
             (1010, [0.5] * 3, 2, ""), (1011, [0.4] * 3, 2, ""), (1012, [0.3] * 3, 3, "")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cluster string").repartition(4)


def usable(vectors) -> list:
    return [row for row in vectors.orderBy("vec_id").collect()
            if row["embedding"] and None not in row["embedding"] and np.isfinite(row["embedding"]).all()]


@pytest.mark.parametrize("leaf_rows", [50, 4096])
def test_hard_negatives_match_brute_force(vectors, monkeypatch, leaf_rows):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", leaf_rows // 2)
    found = sorted(tuple(row) for row in negatives.hard_negatives(vectors, "vec_id % 10 = 0").collect())
    expected = []
    for width in (3, 8):
        rows = [row for row in usable(vectors) if row["label"] is not None and len(row["embedding"]) == width]
        whole = np.floor(256 * np.array([row["embedding"] for row in rows])).astype(int)
        for k, anchor in enumerate(rows):
            if anchor["vec_id"] % 10:
                continue
            scores = whole @ whole[k]
            order = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j]["vec_id"]))
            positives = [j for j in order if rows[j]["label"] == anchor["label"] and j != k][:5]
            for positive in positives:
                fit = [j for j in order if rows[j]["label"] != anchor["label"]
                       and 30 * scores[positive] <= 100 * scores[j] <= 90 * scores[positive]][:10]
                expected += [(anchor["vec_id"], rows[positive]["vec_id"], rank, rows[j]["vec_id"],
                              scores[positive], scores[j]) for rank, j in enumerate(fit, 1)]
    assert found == sorted(expected) and found
    assert negatives.hard_negatives(vectors.limit(0), "true").count() == 0


def test_tree_leaves_out_siblings_but_no_score():
    random_ = np.random.default_rng(4)
    rows = np.floor(np.repeat(random_.normal(size=(20, 6)) * 900, 100, axis=0)
                    + random_.normal(size=(2000, 6)) * 9).astype(np.int32)
    tree = negatives.Tree(rows[::4], 0.001)
    leaf, seen = tree.place(rows)
    tree.keep_ranges({(node, child): (near.min(axis=0), near.max(axis=0), length.min(), length.max())
                      for node, child, near, length in seen})
    scores = rows[:50].astype(int) @ rows.T.astype(int)
    high = scores.max(axis=1)
    low = np.partition(scores, -30)[:, -30]
    anchors, leaves = tree.reached(rows[:50], low, high)
    reached = np.zeros((50, tree.leaves), bool)
    reached[anchors, leaves] = True
    assert all(reached[k, leaf[scores[k] >= low[k]]].all() for k in range(50))
    assert reached.mean() < 0.5


def test_clusters_match_brute_force(vectors):
    rows = [row for row in usable(vectors) if len(row["embedding"]) == 8]
    whole = np.floor(1024 * np.array([row["embedding"] for row in rows])).astype(int)
    start = sorted(range(len(rows)), key=lambda k: hashlib.sha256(f"3:{rows[k]['vec_id']}".encode()).hexdigest())
    points = whole[start[:8]]
    for turn in range(11):
        apart = ((whole[:, None] - points) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if turn < 10:
            points = np.array([whole[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any()
                               else points[k] for k in range(8)])
    least = apart.min(axis=1)
    expected = {row["vec_id"]: (nearest[k], least[k], least[nearest == nearest[k]].sum(), least.sum(),
                                points[nearest[k]].tolist()) for k, row in enumerate(rows)}
    found = {row["vec_id"]: tuple(row)[1:] for row in centroids.cluster(vectors, width=8).collect()}
    assert found == expected
    assert centroids.cluster(vectors, width=3, clusters=9).count() == 3
    assert centroids.cluster(vectors.limit(0)).count() == 0


def test_bounds_never_exceed_distances():
    random_ = np.random.default_rng(6)
    rows = random_.integers(-900, 900, (500, 16))
    pivots = centroids.choose_pivots(rows[:16])
    reach = np.concatenate([np.sqrt(((rows - p) ** 2).sum(axis=1, keepdims=True)) for pair in pivots for p in pair], axis=1)
    bounds = centroids.lower_bounds(reach, rows[:40], pivots)
    apart = ((rows[:, None] - rows[:40]) ** 2).sum(axis=2)
    assert (bounds <= apart).all() and bounds.max() > 0.2 * apart.max()


def test_tiny_shares_of_a_table_draw_rows(spark):
    rows = spark.range(3_000_000)
    assert 0 < rows.where(texts.drawn(2e-6, "id")).count() < 30
    assert rows.limit(10).where(texts.drawn(1.5, "id")).count() == 10


def test_queries_return_digests(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = queries.document_token_counts(spark, folder)
    assert counts.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"),
                             ("over_limit", "boolean")]
    clusters = queries.embedding_clusters(spark, folder)
    assert clusters.select(F.length("centroid_sha256")).distinct().collect() == [(64,)]
    assert clusters.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_boilerplate_matches_brute_force_with_and_without_stored_hashes(spark):
    pick = random.Random(8)
    menu = [f"Menu {k}" for k in range(6)]
    rows = []
    for site, pages in (("a", 60), ("b", 4), ("c", 2), ("d", 1), (None, 30)):
        for page in range(pages):
            body = [f"{site} says {pick.random()}" for _ in range(pick.randint(0, 4))]
            text = "\n".join([*body, *pick.sample(menu, 3 if site != "b" else 6), "", "  FOOT   er "])
            rows.append((site, None if pick.random() < 0.05 else text))
    seen = [[" ".join(line.lower().split()) for line in (text or "").split("\n")] for _, text in rows]
    expected = []
    for (site, text), own in zip(rows, seen, strict=True):
        others = [(t, x) for (s, t), x in zip(rows, seen, strict=True) if s == site]
        different = len({tuple(x) for t, x in others if t is not None})

        def is_common(line, others=others, different=different):
            n = sum(line in x for _, x in others)
            return line and n > 0.1 * len(others) and (n >= 5 or (n == len(others) and different >= 3))

        expected.append((site, None if text is None else "\n".join(
            raw for raw, line in zip(text.split("\n"), own, strict=True) if not is_common(line))))
    pages = spark.createDataFrame(rows, "site string, text string").repartition(3)
    stored = pages.withColumn("hashes", lines.line_keys(F.col("text")))
    for found in (lines.without_boilerplate(pages, F.col("site")),
                  lines.without_boilerplate(stored, F.col("site"), hashes_column="hashes")):
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_benchmark_items_match_brute_force_whatever_their_length(spark):
    pick = random.Random(9)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ta", "ren", "x", "vo", "bi")]
    items = [pick.choices(words, k=size) for size in [*range(1, 20), 5, 10, 12, 40]]
    rows = [pick.choices(words, k=pick.randint(1, 3)) for _ in range(20)] + [list(item) for item in items[:3]]
    for item in items:
        for wrong in range(4):
            changed = list(item)
            for k in pick.sample(range(len(item)), min(wrong, len(item))):
                changed[k] = "changed"
            rows.append(pick.choices(words, k=6) + changed + pick.choices(words, k=6))

    def shared(text, item):
        if len(item) <= 3:
            return text == item
        width = min(13, len(item))
        return any(sum(x == y for x, y in zip(text[a:a + width], item[b:b + width], strict=True)) >= 0.8 * width
                   for a in range(len(text) - width + 1) for b in range(len(item) - width + 1))

    docs = spark.createDataFrame([(k, " ".join(row)) for k, row in enumerate(rows)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert found == {(k, j) for k, row in enumerate(rows) for j, item in enumerate(items) if shared(row, item)}


def test_columns_of_the_caller_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "one two three four", "mine"), (2, "one two three four", "yours")],
                                 "doc_id long, text string, ROW_KEY string")
    assert [tuple(r) for r in simhash.one_of_each_group(docs).collect()] == [(1, "one two three four", "mine")]
    bench = spark.createDataFrame([(1, "other words than those here")], "item_id long, text string")
    assert {r["ROW_KEY"] for r in decontamination.without_benchmark(docs, bench).collect()} == {"mine", "yours"}


def test_languages_in_rare_scripts_are_told_apart(spark):
    pick = random.Random(3)
    # Two made-up languages without a common letter, none of them in the vocabulary, and a third.
    alphabets = {"xa": [chr(0x13A0 + k) for k in range(40)], "xb": [chr(0x13A0 + k) for k in range(40, 80)],
                 "xc": list("abcdefghij")}
    rows = [(k, " ".join("".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(12)), lang)
            for k, (lang, letters) in enumerate(list(alphabets.items()) * 60)]
    docs = spark.createDataFrame([*rows, (900, "1 2", None), (901, None, None), (902, "ab" * 50_000, None)],
                                 "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 90"), "doc_id", "text", "lang")
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(docs, model).collect()}
    assert found == {k: lang for k, _, lang in rows} | {900: "und", 901: "und", 902: "xc"}


def test_an_unlabelled_corpus_keeps_its_documents(spark):
    docs = spark.createDataFrame([(1, "some text", None, "web", 9)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 1
