"""Batch jobs against a plain Python fold over the deliveries in arrival order."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from compare import assert_same_rows, plain_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from kirana.operators import batches as ops
from kirana.plans import batches as jobs
from kirana.sources.schema import CUSTOMERS, ORDERS, PRODUCTS
from kirana.sources.store import TableStore
from kirana.sources.tables import read_table, table_path

ALLOWED = {"Pending", "Shipped", "Delivered", "Cancelled"}


def _load(duck):
    def q(sql):
        return duck.execute(sql).fetchall()

    return {
        "orders": {r[0] for r in q("SELECT order_id FROM shop_orders")},
        "items": {r[0] for r in q("SELECT item_id FROM order_items")},
        "customers": {r[0] for r in q("SELECT customer_id FROM customers")},
        "stock": dict(q("SELECT product_id, stock_qty FROM products")),
        "batches": q("SELECT batch_id, received_at, order_id, customer_id, status, total_amount FROM order_batches"),
        "lines": q(
            "SELECT batch_id, received_at, item_id, order_id, product_id, quantity, unit_price, discount_pct "
            "FROM batch_lines"
        ),
    }


def _check(key, orders, lines, state):
    fails = set()
    ids = [o[2] for o in orders]
    if any(i is None for i in ids) or len(ids) != len(set(ids)) or any(i in state["orders"] for i in ids):
        fails.add("order_key")
    if any(o[3] not in state["customers"] for o in orders):
        fails.add("customer")
    if any(o[4] is None or o[4] not in ALLOWED for o in orders):
        fails.add("status")
    if any(o[5] is None or o[5] < 0 for o in orders):
        fails.add("total")
    own = set(ids)
    items = [l[2] for l in lines]
    wanted = defaultdict(list)
    for l in lines:
        _, _, item, order, product, qty, price, disc = l
        if order not in own and order not in state["orders"]:
            fails.add("line_order")
        if product not in state["stock"]:
            fails.add("product")
        else:
            wanted[product].append(qty)
        if qty is None or qty <= 0:
            fails.add("quantity")
        if price is None or price <= 0:
            fails.add("price")
        if disc is not None and (disc < 0 or disc > 100):
            fails.add("discount")
    if any(i is None for i in items) or len(items) != len(set(items)) or any(i in state["items"] for i in items):
        fails.add("line_key")
    totals = {}
    for product, qs in wanted.items():
        known = [q for q in qs if q is not None]
        totals[product] = sum(known) if known else None
        stock = state["stock"][product]
        if totals[product] is not None and (stock is None or stock < totals[product]):
            fails.add("stock")
    return fails, ids, items, totals


def _fold(data, sequential=True):
    orders, lines = defaultdict(list), defaultdict(list)
    for r in data["batches"]:
        orders[(r[0], r[1])].append(r)
    for r in data["lines"]:
        lines[(r[0], r[1])].append(r)
    keys = sorted(set(orders) | set(lines), key=lambda k: (k[1], k[0]))
    state = {k: (dict(v) if isinstance(v, dict) else set(v) if isinstance(v, set) else v) for k, v in data.items()}
    out = []
    for key in keys:
        fails, ids, items, totals = _check(key, orders[key], lines[key], state)
        if sequential and not fails:
            state["orders"].update(ids)
            state["items"].update(items)
            for product, q in totals.items():
                if q is not None and state["stock"][product] is not None:
                    state["stock"][product] -= q
        out.append((key[0], key[1], not fails, sorted(fails)))
    return out, state


@pytest.fixture(scope="module")
def folded(duck):
    data = _load(duck)
    return data, _fold(data)


def test_apply_order_batches_matches_sequential_fold(spark, sf, folded):
    _, (want, _) = folded
    got = spark_rows(jobs.apply_order_batches(spark, sf))
    assert_same_rows(got, plain_rows(want))
    assert any(not r[2] for r in want) and any(r[2] for r in want)


def test_stock_after_batches_matches_sequential_fold(spark, sf, folded):
    data, (_, state) = folded
    want = []
    for product, before in data["stock"].items():
        after = state["stock"][product]
        taken = 0 if before is None else before - after
        want.append((product, before, after, taken))
    got = spark_rows(jobs.stock_after_batches(spark, sf))
    with_null = {r[0] for r in want if r[1] is None}
    assert_same_rows([r for r in got if r[0] not in with_null], [r for r in want if r[0] not in with_null])
    assert {r[0] for r in got if r[1] is None} == with_null


def test_fold_on_tables_with_nulls_and_repeats(spark, odd, odd_duck):
    data = _load(odd_duck)
    want, state = _fold(data)
    assert_same_rows(spark_rows(jobs.apply_order_batches(spark, odd)), plain_rows(want))
    alone, _ = _fold(data, sequential=False)
    assert_same_rows(spark_rows(jobs.batch_validation_report(spark, odd)), plain_rows(alone))


def test_validation_report_checks_each_delivery_alone(spark, sf, folded):
    data, _ = folded
    want, _ = _fold(data, sequential=False)
    got = spark_rows(jobs.batch_validation_report(spark, sf))
    assert_same_rows(got, plain_rows(want))


def test_apply_one_batch_and_reject_one(spark, sf, folded):
    data, _ = folded
    want, _ = _fold(data, sequential=False)
    firsts = {}
    for b, t, ok, rules in sorted(want, key=lambda r: (r[0], r[1])):
        firsts.setdefault(b, (ok, rules))
    good = min(b for b, (ok, _) in firsts.items() if ok)
    row = jobs.apply_order_batch(spark, sf).collect()[0]
    n_orders = len({r[2] for r in data["batches"] if r[0] == good and r[1] == min(x[1] for x in data["batches"] if x[0] == good)})
    assert (row.batch_id, row.applied, row.failed_rules, row.orders_added) == (good, True, [], n_orders)
    assert row.lines_added > 0 and row.products_changed > 0
    bad = jobs.reject_order_batch(spark, sf).collect()[0]
    assert not bad.applied and "quantity" in bad.failed_rules
    assert (bad.orders_added, bad.lines_added, bad.products_changed) == (0, 0, 0)
    assert bad.failed_rules == firsts[bad.batch_id][1]


def test_append_and_update(spark, sf, duck):
    got = spark_rows(jobs.append_rows(spark, sf))
    assert_same_rows(got, plain_rows(duck.execute(jobs.APPEND_ROWS_SQL).fetchall()))
    got = spark_rows(jobs.update_by_key(spark, sf))
    assert_same_rows(got, plain_rows(duck.execute(jobs.UPDATE_BY_KEY_SQL).fetchall()))


# --------------------------------------------------------------------------
# Small deliveries built here

T0 = dt.datetime(2026, 1, 1, 9, 0)


def _frames(spark, orders, lines, stock):
    batches = spark.createDataFrame(
        orders,
        "batch_id bigint, order_id bigint, customer_id bigint, order_date date, status string, "
        "total_amount double, received_at timestamp_ntz",
    )
    batch_lines = spark.createDataFrame(
        lines,
        "batch_id bigint, item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
        "unit_price double, discount_pct double, received_at timestamp_ntz",
    )
    stored_orders = spark.createDataFrame([(1, 7)], "order_id bigint, customer_id bigint")
    stored_items = spark.createDataFrame([(1,)], "item_id bigint")
    products = spark.createDataFrame(stock, "product_id bigint, stock_qty bigint")
    customers = spark.createDataFrame([(7,)], "customer_id bigint")
    return ops.prepare(batches, batch_lines, stored_orders, stored_items, products, customers)


def test_fold_resend_stock_and_cross_delivery_lines(spark):
    d = dt.date(2026, 1, 1)
    later = T0 + dt.timedelta(hours=1)
    latest = T0 + dt.timedelta(days=2)
    orders = [
        (10, 100, 7, d, "Pending", 5.0, T0),  # applies, takes 3 of product 50
        (10, 100, 7, d, "Pending", 5.0, latest),  # re-sent: its order and item are now stored
        (11, 101, 7, d, "Pending", 5.0, later),  # wants 3 more of product 50: only 2 left
        (12, 102, 7, d, "Pending", 5.0, later),  # fits once 11 has failed
    ]
    lines = [
        (10, 1000, 100, 50, 3, 1.0, None, T0),
        (10, 1000, 100, 50, 3, 1.0, None, latest),
        (11, 1001, 101, 50, 3, 1.0, 0.0, later),
        (12, 1002, 102, 50, 2, 1.0, 100.0, later),
        (12, 1003, 100, 60, 1, 1.0, 0.0, later),  # line of an order stored by batch 10
    ]
    prep = _frames(spark, orders, lines, [(50, 5), (60, 1)])
    fold = ops.apply_in_arrival_order(prep)
    got = {(r.batch_id, r.received_at): (r.applied, list(r.failed_rules)) for r in fold.report.collect()}
    assert got == {
        (10, T0): (True, []),
        (11, later): (False, ["stock"]),
        (12, later): (True, []),
        (10, latest): (False, ["line_key", "order_key", "stock"]),
    }
    alone = {(r.batch_id, r.received_at): list(r.failed_rules) for r in ops.static_report(prep).collect()}
    assert alone[(12, later)] == ["line_order"] and alone[(10, latest)] == []


def test_replayed_delivery_changes_nothing(spark, sf, tmp_path):
    batch = jobs.first_valid_batch(spark, sf)
    state = str(tmp_path / "store")
    first = jobs.process_delivery(spark, sf, batch, state_dir=state).collect()[0]
    assert first.applied
    store = jobs._store(spark, sf, state, "order_batch")
    before = store.version()
    counts = {n: store.read(n).count() for n in ("shop_orders", "order_items")}
    stock = sorted(map(tuple, store.read("products").collect()))
    again = jobs.process_delivery(spark, sf, batch, state_dir=state).collect()[0]
    assert not again.applied and {"order_key", "line_key"} <= set(again.failed_rules)
    assert store.version() == before
    assert {n: store.read(n).count() for n in ("shop_orders", "order_items")} == counts
    assert sorted(map(tuple, store.read("products").collect())) == stock


def test_rejected_batch_writes_nothing(spark, sf, tmp_path):
    bad = jobs.first_batch_with_zero_quantity(spark, sf)
    state = tmp_path / "store"
    row = jobs.process_delivery(spark, sf, bad, state_dir=str(state)).collect()[0]
    assert not row.applied and "quantity" in row.failed_rules
    assert not state.exists()


def test_fold_with_scarce_stock_matches_sequential_fold(spark):
    rng = random.Random(11)
    stock = {1: 60, 2: 40, 3: 500}
    orders, lines = [], []
    for b in range(80):
        t = T0 + dt.timedelta(minutes=b)
        orders.append((b, 1000 + b, 7, dt.date(2026, 1, 1), "Pending", 5.0, t))
        for k, p in enumerate(rng.sample([1, 2, 3], rng.choice([1, 2, 3]))):
            lines.append((b, 10000 + b * 10 + k, 1000 + b, p, rng.randint(1, 4), 1.0, 0.0, t))
    fold = ops.apply_in_arrival_order(_frames(spark, orders, lines, list(stock.items())))
    got = sorted((r.batch_id, r.applied, list(r.failed_rules)) for r in fold.report.collect())
    data = {
        "orders": {1}, "items": {1}, "customers": {7}, "stock": dict(stock),
        "batches": [(o[0], o[6], o[1], o[2], o[4], o[5]) for o in orders],
        "lines": [(li[0], li[7], li[1], li[2], li[3], li[4], li[5], li[6]) for li in lines],
    }
    want = sorted((r[0], r[2], r[3]) for r in _fold(data)[0])
    assert got == want
    assert any(not applied for _, applied, _ in got)


def test_single_batch_jobs_on_a_built_folder(spark, tmp_path):
    folder = str(tmp_path / "tables")
    d = dt.date(2026, 1, 1)
    # Made-up tables for the test: one stored order and one incoming batch that passes every rule.
    tables = {
        "customers": ([(7, "A", "B", "a@x", "Pune", "MH", d, True)], CUSTOMERS.schema),
        "products": ([(50, "p", "c", "b", 10.0, 5)], PRODUCTS.schema),
        "shop_orders": ([(1, 7, d, "Pending", 5.0)], ORDERS.schema),
        "order_items": (
            [(1, 1, 50, 1, 1, 10.0, None)],
            "item_id bigint, order_id bigint, product_id bigint, line_no int, quantity bigint, "
            "unit_price double, discount_pct double",
        ),
        "order_batches": (
            [(9, 100, 7, d, "Pending", 20.0, T0)],
            "batch_id bigint, order_id bigint, customer_id bigint, order_date date, status string, "
            "total_amount double, received_at timestamp_ntz",
        ),
        "batch_lines": (
            [(9, 1000, 100, 50, 2, 10.0, None, T0)],
            "batch_id bigint, item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
            "unit_price double, discount_pct double, received_at timestamp_ntz",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.reject_order_batch(spark, folder).count() == 0
    row = jobs.apply_order_batch(spark, folder).collect()[0]
    assert tuple(row) == (9, True, [], 1, 1, 1)


# --------------------------------------------------------------------------
# Going on from an earlier run


def _landed_until(spark, sf, folder, when):
    """The tables of ``sf`` with only the deliveries received up to a time."""
    for name in (*jobs.STORED, "order_batches", "batch_lines"):
        rows = read_table(spark, sf, name)
        if name.startswith(("order_b", "batch")):
            rows = rows.where(F.col("received_at") <= ops.wall_clock(when))
        rows.write.parquet(table_path(str(folder), name))
    return str(folder)


def test_deliveries_that_land_later_are_applied_on_the_next_run(spark, sf, folded, tmp_path):
    middle = read_table(spark, sf, "order_batches").agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    some, state = _landed_until(spark, sf, tmp_path / "some", middle), str(tmp_path / "state")
    first = spark_rows(jobs.apply_order_batches(spark, some, state))
    # Another job commits in between, which must not undo any decision.
    TableStore(spark, state, {}).commit(replaced={"note": spark.range(1)}, tag="other job")
    again = spark_rows(jobs.apply_order_batches(spark, some, state))
    assert_same_rows(again, first)
    assert 0 < len(first) < read_table(spark, sf, "order_batches").select(*ops.KEY).distinct().count()
    got = spark_rows(jobs.apply_order_batches(spark, sf, state))
    assert_same_rows(got, spark_rows(jobs.apply_order_batches(spark, sf)))
    assert_same_rows(spark_rows(jobs.stock_after_batches(spark, sf, state)), spark_rows(jobs.stock_after_batches(spark, sf)))


def test_lines_that_land_after_their_orders_are_applied_on_the_next_run(spark, sf, tmp_path):
    some, state = tmp_path / "some", str(tmp_path / "state")
    for name in (*jobs.STORED, "order_batches", "batch_lines"):
        rows = read_table(spark, sf, name)
        if name == "batch_lines":  # of some deliveries none, of others a part
            rows = rows.where((F.col("batch_id") % 3 == 0) | (F.col("batch_id") % 3 == 1) & (F.col("item_id") % 2 == 0))
        rows.write.parquet(table_path(str(some), name))
    jobs.apply_all_deliveries(spark, str(some), state)
    store, whole = jobs.apply_all_deliveries(spark, sf, state), jobs.apply_all_deliveries(spark, sf)
    for name in ("incoming_orders", "incoming_lines", "delivery_report", "products", "shop_orders"):
        assert_same_rows(spark_rows(store.read(name)), spark_rows(whole.read(name)))
    version = store.version()
    assert jobs.apply_all_deliveries(spark, sf, state).version() == version


def test_a_late_delivery_rewrites_only_its_day_and_later_ones(spark, sf, tmp_path):
    orders, lines = read_table(spark, sf, "order_batches"), read_table(spark, sf, "batch_lines")
    cuts = orders.agg(F.expr("percentile_approx(received_at, array(0.25, 0.5, 0.75))")).first()[0]
    edges = [dt.datetime(2000, 1, 1), *cuts, dt.datetime(2100, 1, 1)]
    store = jobs._store(spark, sf, str(tmp_path / "state"), "x")

    def land(i):
        inside = (F.col("received_at") > ops.wall_clock(edges[i])) & (F.col("received_at") <= ops.wall_clock(edges[i + 1]))
        jobs.apply_deliveries(store, orders.where(inside).select(*jobs.ORDER_ROWS), lines.where(inside).select(*jobs.LINE_ROWS), f"part {i}")

    for i in (0, 1, 3):
        land(i)
    before = store.parts()
    land(2)
    after = store.parts()
    day = str(orders.where(F.col("received_at") > ops.wall_clock(edges[2])).agg(F.to_date(F.min("received_at"))).first()[0])
    for name in ("shop_orders", "order_items", "delivery_report", "incoming_lines"):
        earlier = [p for p in before[name] if p.day is None or p.day < day]
        assert len(earlier) > 1 and after[name][: len(earlier)] == earlier
        assert not set(before[name][len(earlier) :]) & set(after[name])
        days = [p.day for p in after[name] if p.day]
        assert days == sorted(set(days))
    whole = jobs.apply_all_deliveries(spark, sf)
    for name in ("delivery_report", "products", "shop_orders"):
        assert_same_rows(spark_rows(store.read(name)), spark_rows(whole.read(name)))


def test_lines_of_stored_orders_are_numbered_on(spark):
    key = "batch_id bigint, received_at timestamp_ntz"
    lines = spark.createDataFrame(
        [(1, T0, 50, 7, 1, 1, 1.0, None), (1, T0, 51, 7, 1, 1, 1.0, None), (1, T0, 52, 8, 1, 1, 1.0, None)],
        f"{key}, item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double, discount_pct double",
    )
    stored = spark.createDataFrame([(7, 1), (7, 2), (9, 5)], "order_id bigint, line_no int")
    got = ops.applied_lines(lines, spark.createDataFrame([(1, T0)], key), stored).collect()
    assert sorted((r.item_id, r.line_no) for r in got) == [(50, 3), (51, 4), (52, 1)]


def test_a_batch_without_lines_changes_no_product(spark, sf):
    products = spark_rows(read_table(spark, sf, "products"))
    assert_same_rows(spark_rows(jobs.update_by_key(spark, sf, batch_id=-5)), products)
    with pytest.raises(ValueError, match="-5"):
        jobs.process_delivery(spark, sf, -5)


def test_rule_summary_counts_each_delivery_once_per_rule(spark, sf, folded, tmp_path):
    state, want = str(tmp_path / "state"), defaultdict(int)
    for r in jobs.apply_order_batches(spark, sf, state).collect():
        for rule in r.failed_rules:
            want[rule, r.received_at.date()] += 1
    got = {(r.rule, r.day): r.deliveries for r in jobs.batch_rule_summary(spark, sf, state).collect()}
    assert got == want


def test_alerts_are_the_products_left_with_little_stock(spark, sf, folded, tmp_path):
    state = str(tmp_path / "state")
    stock = {r["product_id"]: r for r in jobs.stock_after_batches(spark, sf, state).collect()}
    alerts = jobs.product_stock_alerts(spark, sf, 200, state).collect()
    assert {r["product_id"] for r in alerts} == {p for p, r in stock.items() if r["stock_after"] is not None and r["stock_after"] <= 200}
    days = read_table(spark, sf, "order_batches").select("order_date").distinct().toPandas()["order_date"]
    days = (days.max() - days.min()).days + 1
    for r in alerts:
        assert r["units_sold"] == stock[r["product_id"]]["units_taken"]
        assert r["units_per_day"] == pytest.approx(r["units_sold"] / days)


def test_carts_become_orders_or_are_refused_whole(spark, tmp_path):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    products = spark.createDataFrame([(10, 2.5), (11, 4.0), (12, None), (13, 0.0)], "product_id long, unit_price double")
    carts = spark.createDataFrame(
        [(1, 100, 1), (1, 101, 9), (1, 102, 2), (2, 103, 2), (2, 104, 1), (2, 105, 1), (2, 106, 1)], "batch_id long, order_id long, customer_id long"
    )
    lines = spark.createDataFrame(
        [(1, 100, 1, 10, 2), (1, 100, 2, 11, 1), (1, 101, 3, 10, 1), (2, 103, 4, 10, 1), (2, 103, 5, 12, 1), (2, 104, 6, 99, 1),
         (2, 105, 7, 10, None), (2, 106, 8, 13, 0)],
        "batch_id long, order_id long, item_id long, product_id long, quantity long",
    )
    place, today = str(tmp_path / "orders"), dt.date(2026, 5, 2)
    new = jobs.build_order_batch(carts, lines, products, customers, today, place)
    assert spark_rows(new) == [(1, 100, 1, today, "Pending", 9.0)]
    store = TableStore(spark, place, {})
    assert {r["order_id"]: r["reasons"] for r in store.read("refused_carts").collect()} == {
        101: ["customer"], 102: ["lines"], 103: ["price"], 104: ["product"], 105: ["quantity"], 106: ["price", "quantity"],
    }
    written = store.read("batch_lines").orderBy("item_id").select("item_id", "unit_price", "discount_pct")
    assert spark_rows(written) == [(1, 2.5, 0.0), (2, 4.0, 0.0)]
    assert set(read_table(spark, data_dir("sf0.01"), "batch_lines").columns) == set(store.read("batch_lines").columns)
