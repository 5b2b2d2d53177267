"""Declared schemas of the raw sources and stored tables.

Reading with a declared schema keeps the job independent of whatever a landed file's
footer says and fails early on a type change instead of deep inside a join.
"""

from pyspark.sql import types as T

SALES_LANDING = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("dealer_id", T.StringType()),
    T.StructField("dealer_name", T.StringType()),
    T.StructField("branch_id", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("date_id", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

LANDING_COLUMNS = SALES_LANDING.fieldNames()

PORTAL_SALES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("model_code", T.StringType()),
    T.StructField("dealer_code", T.StringType()),
    T.StructField("dealer_label", T.StringType()),
    T.StructField("branch_code", T.StringType()),
    T.StructField("branch_label", T.StringType()),
    T.StructField("sold_on", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

DEALER_DIM = T.StructType([
    T.StructField("dealer_id", T.StringType()),
    T.StructField("dealer_name", T.StringType()),
    T.StructField("dealer_key", T.LongType()),
])

LOAD_BATCHES = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("source_system", T.StringType()),
])

SILVER_EXTRA = T.StructType([
    T.StructField("model_category", T.StringType()),
    T.StructField("rev_per_unit", T.DoubleType()),
])

SILVER = T.StructType(SALES_LANDING.fields + SILVER_EXTRA.fields)
SILVER_COLUMNS = SILVER.fieldNames()

FACT_MEASURES = ["revenue", "units_sold", "rev_per_unit"]
FACT_KEYS = ["model_key", "dealer_key", "branch_key", "date_key"]
SALE_CODES = ["model_id", "dealer_id", "branch_id", "date_id"]
