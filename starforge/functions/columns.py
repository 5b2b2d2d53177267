"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_prefix(c: str | Column, delimiter: str = "-") -> Column:
    """Text before the first delimiter: the whole value without one, '' when the value
    starts with it, NULL for NULL."""
    return F.substring_index(_col(c), delimiter, 1)


def model_category(model_id: str | Column = "model_id") -> Column:
    """Category of a model code: the part before its first '-', case and spaces kept."""
    return split_prefix(model_id, "-")


def unit_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the denominator
    is 0 (never an error, whatever the ANSI setting)."""
    num = _col(numerator).cast("double")
    den = _col(denominator)
    return F.when(den != 0, num / den.cast("double"))


def rev_per_unit(revenue: str | Column = "revenue",
                 units: str | Column = "units_sold") -> Column:
    return unit_ratio(revenue, units)


def sale_day(date_id: str | Column = "date_id") -> Column:
    """The calendar day of a date code 'DTyyyymmdd', or NULL when the code is not 'DT'
    followed by eight digits forming a real Gregorian date (year 1 or later)."""
    c = _col(date_id)
    digits = F.substring(c, 3, 8)
    well_formed = c.rlike(r"^DT[0-9]{8}\z") & (F.substring(c, 3, 4) != "0000")
    return F.when(well_formed, F.try_to_date(digits, "yyyyMMdd"))


def sale_month(date_id: str | Column = "date_id") -> Column:
    """'yyyy-mm' of a valid date code, else NULL."""
    return F.date_format(sale_day(date_id), "yyyy-MM")


def latest_value(value: str | Column, recency: str | Column) -> Column:
    """Aggregate: the value on the row with the greatest recency; among rows tied on it,
    the greatest value in binary string order, NULL only when all tied values are NULL.

    Struct ordering compares recency first and then the value with NULL lowest, so a
    plain ``max`` gives exactly that rule. It is a declarative aggregate, so Spark
    combines it map-side and a hot key never sends all its rows to one task.
    """
    return F.max(F.struct(_col(recency).alias("r"), _col(value).alias("v")))["v"]


def normalize_code(c: str | Column) -> Column:
    """A code with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(_col(c)))


# Amount text: optional minus, digits (plain or grouped in threes by ','), a dot and
# exactly two digits.
AMOUNT_PATTERN = r"^-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\.[0-9]{2}\z"


def amount_parses(amount: str | Column) -> Column:
    c = _col(amount)
    return c.isNotNull() & c.rlike(AMOUNT_PATTERN)


def amount_to_units(amount: str | Column) -> Column:
    """Whole currency units of a well-formed amount text, halves away from zero."""
    c = _col(amount)
    as_decimal = F.regexp_replace(c, ",", "").try_cast("decimal(38,2)")
    return F.when(amount_parses(c), F.round(as_decimal, 0).try_cast("bigint"))


def parse_sold_on(sold_on: str | Column) -> Column:
    """Sale day written 'yyyy-mm-dd' or 'dd/mm/yyyy'; NULL when it is not a valid day."""
    c = _col(sold_on)
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~c.startswith("0000"),
                 F.try_to_date(c, "yyyy-MM-dd"))
    dmy = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z") & ~c.endswith("/0000"),
                 F.try_to_date(c, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def date_code(day: str | Column) -> Column:
    """Date code 'DTyyyymmdd' of a day."""
    return F.concat(F.lit("DT"), F.date_format(_col(day), "yyyyMMdd"))


def conform_entity(df: DataFrame, mapping: dict[str, str | Column], schema) -> DataFrame:
    """Map raw columns onto a common entity model.

    ``mapping`` gives, per target column, the source column name or an expression;
    ``schema`` (a StructType) gives the target columns' order and types. Values are
    cast without failing: a value that does not fit becomes NULL.
    """
    cols = []
    for field in schema.fields:
        source = mapping.get(field.name)
        expr = F.lit(None) if source is None else _col(source)
        cols.append(expr.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
