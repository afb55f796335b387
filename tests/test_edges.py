"""Edge cases of the sales operators on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kirana.operators import batches, sales
from kirana.sources.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

D = dt.date(2024, 8, 10)


def _products(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS.schema)


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS.schema)


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS.schema)


def test_price_tier_bounds(spark):
    prices = [999.99, 1000.0, 3000.0, 3000.01, None, -5.0, 0.0]
    df = _products(spark, [(i, f"p{i}", "c", "b", p, 1) for i, p in enumerate(prices)])
    tiers = [r.price_tier for r in sales.price_tiers(df).orderBy("product_id").collect()]
    assert tiers == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium", "Budget", "Budget"]


def test_empty_input_gives_one_row_of_nulls(spark):
    empty = _orders(spark, [])
    assert [tuple(r) for r in sales.sum_filtered(empty).collect()] == [(None,)]
    assert [tuple(r) for r in sales.conditional_counts(empty).collect()] == [(None, None)]
    assert [tuple(r) for r in sales.count_rows(empty).collect()] == [(0,)]


def test_conditional_counts_leave_null_status_out(spark):
    df = _orders(spark, [(1, 1, D, "Delivered", 1.0), (2, 1, D, "delivered", 1.0), (3, 1, D, None, 1.0)])
    assert tuple(sales.conditional_counts(df).collect()[0]) == (1, 1)


def test_mean_on_the_bound_is_excluded(spark):
    df = _products(spark, [(1, "a", "X", "b", 1500.0, 1), (2, "b", "X", "b", 2500.0, 1),
                           (3, "c", "Y", "b", 2500.0, 1), (4, "d", "Z", "b", None, 1)])
    assert [tuple(r) for r in sales.group_having(df, 2000).collect()] == [("Y", 2500.0)]


def test_outer_joins_pad_the_kept_side(spark):
    # Made-up customers for the test.
    people = _customers(spark, [(1, "Asha", "R", "a@x", "Pune", "MH", D, True),
                                (2, "Ravi", "K", "r@x", "Pune", "MH", D, None)])
    placed = _orders(spark, [(10, 1, D, "Pending", 5.0), (11, 1, D, "Pending", 5.0), (12, 9, D, "Pending", 5.0)])
    left = sorted(map(tuple, sales.join_left(people, placed).collect()), key=repr)
    assert left == sorted([(1, "Asha", "R", 10, D), (1, "Asha", "R", 11, D), (2, "Ravi", "K", None, None)], key=repr)
    right = sorted(map(tuple, sales.join_right(people, placed).collect()), key=repr)
    assert right == sorted([(10, 1, "Asha", "R"), (11, 1, "Asha", "R"), (12, 9, None, None)], key=repr)
    full = sorted(map(tuple, sales.join_full(people, placed).collect()), key=repr)
    assert full == sorted(
        [(1, "Asha", 1, 10), (1, "Asha", 1, 11), (2, "Ravi", None, None), (None, None, 9, 12)], key=repr
    )
    assert [r.customer_id for r in sales.customers_without_orders(people, placed).collect()] == [2]


def test_three_way_join_keeps_the_line_price(spark):
    products = _products(spark, [(7, "Kurta", "Clothing", "b", 999.0, 5)])
    placed = _orders(spark, [(10, 1, D, "Pending", 5.0), (10, 1, D, "Pending", 5.0)])
    items = spark.createDataFrame([(100, 10, 7, 2, 850.0, None), (101, 10, 8, 1, 5.0, 0.0)], ORDER_ITEMS.schema)
    rows = [tuple(r) for r in sales.join_three_way(placed, items, products).collect()]
    assert rows == [(10, "Kurta", 2, 850.0, None), (10, "Kurta", 2, 850.0, None)]


def test_stock_deltas_are_summed_once_and_unknown_products_add_nothing(spark):
    products = _products(spark, [(7, "a", "c", "b", 1.0, 10), (8, "b", "c", "b", 1.0, None), (9, "c", "c", "b", 1.0, 4)])
    lines = spark.createDataFrame(
        [(1, 1, 7, 2), (1, 2, 7, 3), (1, 3, 8, 1), (1, 4, 99, 5)],
        "batch_id bigint, item_id bigint, product_id bigint, quantity bigint",
    ).withColumn("received_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"))
    taken = batches.units_taken(lines, lines.select(*batches.KEY).distinct())
    after = {r.product_id: r.stock_qty for r in batches.lower_stock(products, taken).collect()}
    assert after == {7: 5, 8: None, 9: 4}


def test_reconcile_flags_disagreeing_and_unvalued_orders(spark):
    placed = _orders(spark, [(10, 1, D, "Pending", 100.0), (11, 1, D, "Pending", 50.0), (12, 1, D, "Pending", 9.0),
                             (13, 1, D, "Pending", 1.0), (13, 1, D, "Shipped", 1.0)])
    items = spark.createDataFrame(
        [(1, 10, 7, 2, 50.0, None), (1, 10, 7, 2, 50.0, None), (2, 11, 7, 1, 50.0, 10.0), (3, 12, 7, None, 9.0, 0.0)],
        ORDER_ITEMS.schema,
    )
    got = {r.order_id: (r.lines_total, r.matches) for r in sales.reconcile_order_totals(placed, items).collect()}
    assert got == {10: (100.0, True), 11: (45.0, False), 12: (None, False)}
