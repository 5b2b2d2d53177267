"""Operators that learn from labelled texts or compare vectors, on made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import embeddings, language, personal_data, toxicity
from starforge.llm.components import connected_components


def test_languages_of_held_out_texts(spark):
    # Invented words built from syllables that are typical of each language.
    parts = {"en": "the ing th er wh sh", "de": "sch ung der ich ß ein", "es": "ción que ña os el ar"}
    random = np.random.default_rng(5)
    rows = []
    for k in range(240):
        name = list(parts)[k % 3]
        text = " ".join("".join(random.choice(parts[name].split(), 2)) for _ in range(30))
        rows.append((k, text, name if k < 180 else None, "clash"))
    rows += [(900, None, None, ""), (901, " 12 ?", "en", ""), (902, "", None, ""), (903, "x" * 5000, None, ""),
             (904, "漢字", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.learn_languages(docs, "doc_id", "text", "lang")
    found = {row["doc_id"]: row for row in language.predict_language(docs, model).collect()}
    assert all(found[k]["lang_pred"] == list(parts)[k % 3] for k in range(180, 240))
    assert [found[k]["lang_pred"] for k in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= row["score"] <= 1 for row in found.values())
    assert found[904]["lang_pred"] in parts
    assert language.learn_languages(docs.where("lang IS NULL"), "doc_id", "text", "lang") is None
    assert {r["lang_pred"] for r in language.predict_language(docs, None).collect()} == {"und"}


def test_segmentations_are_summed():
    model = language.PieceModel(["ab", "▁a", "abc"], {"xx": ["abc ab a"], "yy": ["cab cc"]})

    def chance(piece: str, k: int) -> float:
        if piece in model.pieces:
            return model.chances[model.pieces.index(piece) + 2, k]
        return model.chances[1, k] if len(piece) == 1 else 0.0

    def brute(word: str, k: int) -> float:
        return 1.0 if not word else sum(chance(word[:n], k) * brute(word[n:], k) for n in range(1, len(word) + 1))

    logs, runs = model.scores(["Abc", "b ab", "", "qcabc", "abc" * 7])
    assert runs.tolist() == [1, 2, 0, 1, 1]
    for k in range(2):
        expected = [brute("▁abc", k), brute("▁b", k) * brute("▁ab", k), 1.0, brute("▁qcabc", k), brute("▁" + "abc" * 7, k)]
        assert np.allclose(logs[:, k], np.log(expected))


def test_toxicity_sees_through_disguises(spark):
    random = np.random.default_rng(6)
    words = ["garden", "window", "river", "music", "paper", "stone", "winter", "letter"]
    # Made up for the test: an invented insult stands for toxic language.
    rows = [(k, " ".join(random.choice(words, 20)) + (" blatfink" if k % 4 == 0 else ""), int(k % 4 == 0))
            for k in range(400)]
    odd = {900: "what a bl4tf1nk", 901: "b l a t f i n k", 902: "blaaaatfink!", 903: "a quiet river", 904: None,
           905: "", 906: "1 2 3 4 5 6", 907: "0" * 3000 + "a", 908: "aa.a4aa",
           909: "ééé é4é"}
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + list(odd.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows[:300]], "doc_id long, toxic int")
    chances = toxicity.character_model(docs)
    model = toxicity.learn_toxicity(docs, labels, chances)
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model, chances).collect()}
    assert all((found[k] > 0.5) == (k % 4 == 0) for k in range(300, 400))
    assert all(found[k] > 0.5 for k in (900, 901, 902))
    assert all(found[k] < 0.3 for k in range(903, 910))
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 1"), chances) is None


def test_mixed_disguises_are_read(spark):
    # Made up for the test: two invented insults in disguised spellings.
    plain = "the river ran by a garden and a gnarbot sat in it with a zog on top of an old stone "
    chances = toxicity.character_model(spark.createDataFrame([(plain * 50,)], "text string"))
    cases = {"g n 4 r b 0 t": "gnarbot", "g - n - a - r - b - o - t": "gnarbot", "gnarb0+": "gnarbot",
             "gn" + "a" * 90 + "rb0t": "gnarbot", "a g n a r b o t": "gnarbot", "gnarbot!": "gnarbot",
             "g|n|a|r|b|o|t": "gnarbot", "z 0 g": "zog", "z.o.g": "zog", "z0g": "zog"}
    texts = [f"in {case}, it".encode() for case in cases] + [b"", b"a", b"1 2 3", b"x4" * 5000]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(x) for x in texts])
    data, offsets = toxicity.restore_texts(data, offsets, toxicity.Restorer(chances))
    found = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    for text, word in zip(found, cases.values(), strict=False):
        assert word in re.findall("[a-z]+", text), text
    assert found[-4:-1] == ["", "a", "1 2 3"]


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def test_patterns_match_plain_expressions():
    random = np.random.default_rng(7)
    for _ in range(20_000):
        text = "".join(random.choice(list("12.@ +-(a5.3_"), random.integers(0, 40)))
        expected = []
        for kind, pattern in enumerate(PATTERNS):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                if (kind == 0 or kind == 1 and all(int(x) < 256 for x in match[0].split("."))
                        or kind == 2 and 16 <= len(digits) <= 19 and personal_data._luhn(digits)
                        or kind == 3 and 8 <= len(digits) <= 15):
                    expected.append((kind, *match.span()))
        assert personal_data.pattern_spans(text) == expected


def test_other_mentions_of_personal_data_are_found(spark):
    # All of these numbers and addresses are invented.
    rows = [(k, f"call +1 (200) 555-01{k:02d} or jo{k}@mail.example.com, 10.0.0.{k}") for k in range(40)]
    rows += [(90, "+1 (988) 555-2485 today, later 988-555-2485, order 123-456-7890"), (91, None), (92, ""),
             (93, "7" * 20_000), (94, "a" * 20_000 + "@")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = personal_data.learn_field(docs)
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, field).collect()}
    text = dict(rows)[90]
    assert [(text[s["first"]:s["end"]], s["kind"], s["pattern"]) for s in found[90]] == [
        ("+1 (988) 555-2485", "phone", True), ("988-555-2485", "phone", False)]
    assert [len(found[k]) for k in (0, 91, 92, 93, 94)] == [3, 0, 0, 0, 0]
    assert personal_data.find_personal_data(docs.limit(0), personal_data.learn_field(docs.limit(0))).count() == 0


def test_cosine_groups_match_brute_force(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(12, 24))
    vectors = [c + random.normal(scale=s, size=24) for c in centres for s in (0.05, 0.1, 0.15, 0.2, 0.3)]
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    rows += [(100 + k, rows[0][1], 0) for k in range(5)]
    rows += [(200, None, 0), (201, [0.0] * 24, 0), (202, [float("nan")] * 24, 0), (203, [None] * 24, 1),
             (204, rows[0][1], None), (205, [float("inf")] * 24, 1), (206, [1e200] * 24, 1), (207, [1.0] * 24, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all()
              and any(r[1])]
    links = {r[0]: set() for r in rows}
    for a in usable:
        for b in usable:
            x, y = np.array(a[1]) / max(np.abs(a[1])), np.array(b[1]) / max(np.abs(b[1]))
            if a[0] != b[0] and a[2] == b[2] and x @ y / np.sqrt(x @ x * (y @ y)) >= 0.98:
                links[a[0]].add(b[0])
    group = {k: k for k in links}
    for _ in range(20):
        group = {k: min([group[k], *(group[x] for x in links[k])]) for k in links}
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in
             embeddings.cosine_groups(df).collect()}
    assert found == {k: (len(links[k]), group[k], group[k] == k) for k in links}
    assert embeddings.cosine_groups(df.limit(0)).count() == 0


def test_components_of_chains_stars_and_nulls(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(500, k) for k in range(501, 560)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long").select("a", "b", F.lit(1).alias("node"))
    found = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert found == {k: 0 for k in range(1, 61)} | {k: 500 for k in range(501, 560)}
