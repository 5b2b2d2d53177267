"""Property tests on generated inputs: numbering and the latest-value rule."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.functions.columns import latest_value
from starforge.operators.keys import number_rows

codes = st.lists(st.text(alphabet="aAz-_ é京0", max_size=5), min_size=0, max_size=60, unique=True)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=codes, partitions=st.integers(min_value=1, max_value=6),
       start=st.integers(min_value=1, max_value=10**12))
def test_numbering_is_dense_ordered_and_partition_independent(spark, values, partitions, start):
    df = spark.createDataFrame([(v,) for v in values], "code string").repartition(partitions)
    got = {r.code: r.k for r in number_rows(df, ["code"], "k", start).collect()}
    ordered = sorted(values, key=lambda s: s.encode())
    assert got == {v: start + i for i, v in enumerate(ordered)}


rows = st.lists(st.tuples(st.sampled_from(["D1", "D2", "D3"]), st.integers(0, 3),
                          st.one_of(st.none(), st.sampled_from(["a", "B", "b ", "é"]))),
                min_size=1, max_size=40)


@SETTINGS
@given(data=rows)
def test_latest_value_rule(spark, data):
    df = spark.createDataFrame(data, "code string, ts int, name string").repartition(3)
    got = {r.code: r.name for r in
           df.groupBy("code").agg(latest_value("name", "ts").alias("name")).collect()}
    expected = {}
    for code in {c for c, _, _ in data}:
        mine = [(t, n) for c, t, n in data if c == code]
        top = max(t for t, _ in mine)
        names = [n for t, n in mine if t == top and n is not None]
        expected[code] = max(names, key=lambda s: s.encode()) if names else None
    assert got == expected
