"""Table versions, rejected upserts, empty batches and the distributed key path."""

import pytest
from pyspark.sql import functions as F

from starforge.operators.merge import upsert_composite
from starforge.operators.quality import null_profile
from starforge.plans import star
from starforge.plans.silver import enrich
from starforge.sources import schemas

from test_star import EXPECTED_DIMS, EXPECTED_FACT, GOLDEN, _dims, _fact, _landing


def test_failed_write_leaves_previous_version_readable(spark, store):
    store.write(spark.range(3).toDF("k"), "t")
    failing = spark.range(3).toDF("k").withColumn(
        "k", F.when(F.col("k") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("k")))
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert sorted(r.k for r in store.read("t").collect()) == [0, 1, 2]
    store.write(spark.range(5).toDF("k"), "t")
    assert store.read("t").count() == 5


def test_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, 1, 1, 1, 10)], "model_key long, dealer_key long, "
                                   "branch_key long, date_key long, revenue long")
    source = spark.createDataFrame([(2, None, 1, 1, 5), (2, None, 1, 1, 6)], target.schema)
    with pytest.raises(Exception):
        upsert_composite(target, source, schemas.FACT_KEYS, check_unique=True).collect()
    ok = upsert_composite(target, source.limit(1), schemas.FACT_KEYS, check_unique=True)
    assert ok.count() == 2


def test_empty_batch_changes_nothing(spark, store):
    landing = _landing(spark, GOLDEN)
    star.incremental_load(landing, store)
    star.apply_load(store, landing.where(F.lit(False)))
    assert _dims(store) == EXPECTED_DIMS
    assert _fact(store) == EXPECTED_FACT
    profile = null_profile(enrich(landing.where(F.lit(False)))).collect()
    assert len(profile) == 1 and set(profile[0].asDict().values()) == {0}
