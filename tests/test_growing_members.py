"""Steps that meet growing tables keep their tasks and Spark's driver small."""

from pyspark.sql import functions as F

from starforge.operators.merge import apply_scd2
from starforge.operators.quality import exact_duplicates
from starforge.plans import star
from starforge.plans.cleansing import judge_deliveries
from starforge.plans.dimensions import DIM_BRANCH, DIMENSIONS, merge_dimension
from starforge.plans.facts import fact_rows, resolve_keys
from starforge.plans.history import history_schema
from starforge.plans.silver import write_silver_partitioned
from starforge.sources.schemas import SALES_LANDING
from starforge.sources.tables import TableStore


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_members_are_merged_without_broadcasts(spark):
    found = spark.createDataFrame([("a", "new"), ("b", None)], "branch_id string, branch_name string")
    stored = spark.createDataFrame([("a", "old", 4), ("c", "c", 7)], DIM_BRANCH.schema)
    merged = merge_dimension(stored, found, DIM_BRANCH)
    assert {tuple(row) for row in merged.collect()} == {("a", "new", 4), ("c", "c", 7), ("b", None, 8)}
    assert "SortMergeJoin" in plan(merged) and "Broadcast" not in plan(merged)
    history = spark.createDataFrame([], history_schema(DIM_BRANCH))
    dated = apply_scd2(history, found, "branch_id", "branch_name", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert "Broadcast" not in plan(dated) and dated.count() == 2


def test_a_load_in_a_series_finds_its_keys_without_broadcasts(spark):
    rows = spark.createDataFrame([("m", "d", None, "d", 6, 2), ("m", "x", "b", "d", 1, 0)], """
        model_id string, dealer_id string, branch_id string, date_id string, revenue long, units_sold long""")
    dims = {spec.table: spark.createDataFrame([(spec.code[0], k)], f"{spec.code} string, {spec.key} long")
            for k, spec in enumerate(DIMENSIONS)}
    fact = fact_rows(rows, dims, one_of_many=True)
    assert "Broadcast" not in plan(fact)
    assert {tuple(row) for row in fact.collect()} == {(6, 2, 3.0, None, 2, 3, 0), (1, 0, None, 1, None, 3, 0)}


def test_stored_totals_of_a_load_need_no_broadcast(spark, store, monkeypatch):
    plans = []

    def seen(*args, **kwargs):
        plans.append(plan(resolve_keys(*args, **kwargs)))
        return resolve_keys(*args, **kwargs)

    monkeypatch.setattr(star, "resolve_keys", seen)
    landed = spark.range(1, 3).select(*[F.col("id").cast(field.dataType).alias(field.name)
                                        if field.name != "ingested_at"
                                        else F.lit("2024-01-01").cast(field.dataType).alias(field.name)
                                        for field in SALES_LANDING.fields])
    star.incremental_load(landed, store, replay=True)
    assert len(plans) == 2 and not any("Broadcast" in text for text in plans)
    assert star.final_fact(store).count() == 2


def test_rows_without_copies_are_left_out_first(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c")], "x string, y string")
    copies = exact_duplicates(rows)
    assert [tuple(row) for row in copies.collect()] == [("a", None, 2)]
    assert "LeftSemi" in plan(copies)


def test_a_load_has_one_file_however_many_files_landed(spark, tmp_path):
    landed = spark.range(40).select(*[F.lit(None).cast(field.dataType).alias(field.name) if field.name != "load_id"
                                      else (F.col("id") % 2).cast(field.dataType).alias("load_id")
                                      for field in SALES_LANDING.fields]).repartition(8)
    write_silver_partitioned(landed, str(tmp_path / "silver"))
    assert len(list((tmp_path / "silver").rglob("load_id=1/*.parquet"))) == 1


def test_an_overwritten_star_is_written_without_broadcasts(spark, store, monkeypatch):
    plans = []

    def seen(*args, **kwargs):
        plans.append(plan(fact_rows(*args, **kwargs)))
        return fact_rows(*args, **kwargs)

    monkeypatch.setattr(star, "fact_rows", seen)
    landed = spark.createDataFrame([("m", "d", "n", "b", "n", "t", 6, 2, 1, "f", None)], SALES_LANDING)
    assert [tuple(row) for row in star.overwrite_star(landed, store).collect()] == [(6, 2, 3.0, 1, 1, 1, 1)]
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_whole_rows_are_shuffled_once_for_cleansing(spark):
    sale = ("m", "d", "n", "b", "n", "t", 6, 2)
    landed = spark.createDataFrame([(*sale, load, "f", None) for load in (1, 1, 2)], SALES_LANDING)
    judged = judge_deliveries(landed)
    assert sorted((row["load_id"], row["copies"], row["is_latest"]) for row in judged.collect()) == [
        (1, 2, False), (2, 1, True)]
    assert plan(judged).split("Initial Plan")[-1].count("Exchange") == 1


def test_stars_are_compared_by_value_where_their_rows_lie(spark, tmp_path):
    stores = [TableStore(spark, str(tmp_path / name)) for name in "ab"]
    landed = spark.createDataFrame([("m", "d", "n", "b", None, None, 6, 0, 1, "f", None)], SALES_LANDING)
    for one in stores:
        star.apply_load(one, landed)
    compared = star.compare_stars(*stores)
    assert "sha2" not in plan(compared)
    assert sorted(tuple(row) for row in compared.collect()) == [
        ("dim_branch", 1, 1, 0), ("dim_date", 0, 0, 0), ("dim_dealer", 1, 1, 0), ("dim_model", 1, 1, 0),
        ("fact_sales", 1, 1, 0)]
