"""Dense surrogate keys: distributed numbering equals a brute-force ranking."""

import random

import pytest

from starforge.operators.keys import next_key, number_rows


def _codes(n, seed=7):
    rnd = random.Random(seed)
    alphabet = "AZaz09-_ é京"
    return sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))
                   for _ in range(n)})


@pytest.mark.parametrize("partitions", [1, 7])
def test_number_rows_matches_brute_force(spark, partitions):
    codes = _codes(2000)
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(partitions)
    got = {r.code: r.k for r in number_rows(df, ["code"], "k", 11).collect()}
    # Spark orders strings by their UTF-8 bytes.
    expected = {c: 11 + i for i, c in enumerate(sorted(codes, key=lambda s: s.encode()))}
    assert got == expected


def test_number_rows_per_group_with_dict_start(spark):
    rows = [(g, f"c{i:04d}") for g in ("a", "b", "c") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, code string").repartition(5)
    out = number_rows(df, ["code"], "k", {"a": 1, "b": 100, "c": 7}, by=["g"])
    got = {(r.g, r.code): r.k for r in out.collect()}
    for g, first in (("a", 1), ("b", 100), ("c", 7)):
        assert [got[(g, f"c{i:04d}")] for i in range(300)] == list(range(first, first + 300))


def test_number_rows_empty_input(spark):
    df = spark.createDataFrame([], "code string")
    assert number_rows(df, ["code"], "k", 1).count() == 0


def test_next_key(spark):
    empty = spark.createDataFrame([], "k long")
    assert next_key(empty, "k").collect()[0].next_key == 1
    gaps = spark.createDataFrame([(1,), (7,)], "k long")
    assert next_key(gaps, "k").collect()[0].next_key == 8
