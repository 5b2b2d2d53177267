"""The star over order lines: marked members, members filled in later, keys that stay."""

from starforge.plans import order_star

LINES = "order_id long, part_id long, supplier_id long, revenue double, units_sold double"


def _load(spark, store, lines, orders, customers, parts, suppliers):
    order_star.load_order_lines(
        store, spark.createDataFrame(lines, LINES),
        spark.createDataFrame(orders, "order_id long, customer_id long, order_date string"),
        spark.createDataFrame(customers, "customer_id long, customer_name string"),
        spark.createDataFrame(parts, "part_id long, part_brand string"),
        spark.createDataFrame(suppliers, "supplier_id long, supplier_name string"))
    return sorted((tuple(row) for row in order_star.described_lines(store).collect()), key=str)


def _members(store, dim):
    return {row[dim.code]: row for row in store.read(dim.table).collect()}


def test_codes_without_master_get_marked_members_that_are_filled_in_later(spark, store):
    # Made-up lines: a repeated one, one without part, and one of an unknown order and supplier.
    lines = [(1, 10, 5, 30.0, 3.0), (1, 10, 5, 30.0, 3.0), (2, None, 5, 8.0, 0.0), (9, 10, 77, None, 2.0)]
    orders = [(1, 100, "monday"), (2, 400, "tuesday"), (3, None, "friday")]
    got = _load(spark, store, lines, orders, [(100, "Ada")], [(10, "red"), (11, "blue")], [(5, "South")])
    assert got == sorted([
        (30.0, 3.0, 10.0, "monday", "Ada", "red", "South"), (30.0, 3.0, 10.0, "monday", "Ada", "red", "South"),
        (8.0, 0.0, None, "tuesday", None, None, "South"), (None, 2.0, None, None, None, "red", None)], key=str)
    before = {dim.table: _members(store, dim) for dim in (
        order_star.ORDERS, order_star.CUSTOMERS, order_star.PARTS, order_star.SUPPLIERS)}
    marked = {table: {code for code, row in members.items() if row[order_star.MARK]}
              for table, members in before.items()}
    assert marked == {"dim_order": {9}, "dim_customer": {400}, "dim_part": set(), "dim_supplier": {77}}
    assert set(before["dim_order"]) == {1, 2, 3, 9} and set(before["dim_part"]) == {10, 11}

    # The next delivery knows order 9 and supplier 77, no longer sends part 11, and has a new order.
    got = _load(spark, store, [*lines, (4, 11, 5, 1.0, 1.0)], [*orders, (9, 100, "sunday"), (4, 400, "today")],
                [(100, "Ada B.")], [(10, "red")], [(5, "South"), (77, "West")])
    assert (None, 2.0, None, "sunday", "Ada B.", "red", "West") in got
    assert (1.0, 1.0, 1.0, "today", None, "blue", "South") in got
    assert len(got) == 5
    for dim in (order_star.ORDERS, order_star.CUSTOMERS, order_star.PARTS, order_star.SUPPLIERS):
        after = _members(store, dim)
        assert {code: after[code][dim.key] for code in before[dim.table]} == {
            code: row[dim.key] for code, row in before[dim.table].items()}
        assert len({row[dim.key] for row in after.values()}) == len(after)
        assert {code for code, row in after.items() if row[order_star.MARK]} == (
            {400} if dim is order_star.CUSTOMERS else set())


def test_empty_tables_give_an_empty_star(spark, store):
    assert _load(spark, store, [], [], [], [], []) == []
