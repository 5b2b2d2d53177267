"""A star over order lines, whose dimensions grow with its fact.

The dimensions are orders, customers, parts and suppliers. Their master tables say which members
exist; a code that they lack still gets a member, marked and without attributes, so every line
finds its dimensions. When the master row arrives later, it fills that member in and the key stays.

Nothing here is small enough to count on: there is an order for every few lines. So members are not
sorted to be numbered, no side of a join is forced to broadcast, and an order's customer is looked up
once per order, not once per line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.columns import unit_ratio
from starforge.session import side_by_side
from starforge.sources.tables import TableStore

FACT = "fact_order_lines"
#: True for a member that its master table lacks.
MARK = "is_unknown"


@dataclass(frozen=True)
class MasterDimension:
    """A dimension with one member per row of a master table."""

    table: str
    code: str
    key: str
    attributes: tuple[str, ...]


CUSTOMERS = MasterDimension("dim_customer", "customer_id", "customer_key", ("customer_name",))
PARTS = MasterDimension("dim_part", "part_id", "part_key", ("part_brand",))
SUPPLIERS = MasterDimension("dim_supplier", "supplier_id", "supplier_key", ("supplier_name",))
ORDERS = MasterDimension("dim_order", "order_id", "order_key", ("order_date", CUSTOMERS.key))


def store_members(store: TableStore, dim: MasterDimension, master: DataFrame, used: DataFrame) -> DataFrame:
    """Merge a master table, and the codes ``used`` elsewhere that it lacks, into a stored dimension.

    ``master`` has the code, once each, and the attributes; ``used`` has the code. Stored members keep
    their keys, and their attributes unless the master has newer ones. New keys follow the largest
    stored one with gaps: each task counts in a range of its own.
    """
    stored = store.read(dim.table)
    lacking = (used.where(F.col(dim.code).isNotNull()).select(dim.code).distinct()
               .join(master.select(dim.code), dim.code, "left_anti"))
    known = master.select(dim.code, *dim.attributes, F.lit(False).alias(MARK))
    if stored is not None:
        lacking = lacking.join(stored.select(dim.code), dim.code, "left_anti")
    found = known.unionByName(lacking.withColumn(MARK, F.lit(True)), allowMissingColumns=True)
    if stored is None:
        members = found.withColumn(dim.key, F.monotonically_increasing_id() + 1)
    else:
        largest = stored.agg(F.coalesce(F.max(dim.key), F.lit(0))).first()[0]
        members = found.join(stored.select(dim.code, dim.key), dim.code, "left").withColumn(
            dim.key, F.coalesce(dim.key, F.monotonically_increasing_id() + 1 + F.lit(largest))).unionByName(
            stored.join(master.select(dim.code), dim.code, "left_anti"))
    store.write(members, dim.table)
    return store.read(dim.table)


def load_order_lines(store: TableStore, lines: DataFrame, orders: DataFrame, customers: DataFrame,
                     parts: DataFrame, suppliers: DataFrame) -> None:
    """Store the four dimensions, then one fact row per line with its measures and surrogate keys.

    ``lines`` has the codes of its order, part and supplier, ``revenue`` and ``units_sold``; ``orders``
    has the code of its customer. Each master has its code and attributes. The lines replace those
    stored before, so a load that stopped part way is simply run again. A NULL code has a NULL key.
    """
    customer_members, part_members, supplier_members = side_by_side([
        partial(store_members, store, CUSTOMERS, customers, orders),
        partial(store_members, store, PARTS, parts, lines),
        partial(store_members, store, SUPPLIERS, suppliers, lines)])
    placed = orders.join(customer_members.select(CUSTOMERS.code, CUSTOMERS.key), CUSTOMERS.code, "left")
    order_members = store_members(store, ORDERS, placed, lines)
    keyed = (lines.join(order_members.select(ORDERS.code, ORDERS.key, CUSTOMERS.key), ORDERS.code, "left")
             .join(part_members.select(PARTS.code, PARTS.key), PARTS.code, "left")
             .join(supplier_members.select(SUPPLIERS.code, SUPPLIERS.key), SUPPLIERS.code, "left"))
    store.write(keyed.select("revenue", "units_sold", unit_ratio("revenue", "units_sold").alias("rev_per_unit"),
                             ORDERS.key, CUSTOMERS.key, PARTS.key, SUPPLIERS.key), FACT)


def described_lines(store: TableStore) -> DataFrame:
    """Every stored line with the attributes of its four members."""
    rows = store.read(FACT)
    for dim, attribute in ((ORDERS, "order_date"), (CUSTOMERS, "customer_name"), (PARTS, "part_brand"),
                           (SUPPLIERS, "supplier_name")):
        rows = rows.join(store.read(dim.table).select(dim.key, attribute), dim.key, "left")
    return rows.select("revenue", "units_sold", "rev_per_unit", "order_date", "customer_name", "part_brand",
                       "supplier_name")


# The lines with their attributes, straight from the source tables (DuckDB).
DESCRIBED_LINES_SQL = """
SELECT l_extendedprice AS revenue, l_quantity AS units_sold,
       CASE WHEN l_quantity <> 0 THEN l_extendedprice / l_quantity END AS rev_per_unit,
       o_orderdate AS order_date, c_name AS customer_name, p_brand AS part_brand, s_name AS supplier_name
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey LEFT JOIN supplier ON s_suppkey = l_suppkey
"""
