"""Data-quality and schema jobs against the same rules stated in SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, plain_rows, spark_rows
from pyspark.sql import functions as F

from kirana.operators import quality
from kirana.plans import quality as jobs
from kirana.session import cut_lineage
from kirana.sources.schema import ORDER_ITEMS, ORDERS, PRODUCTS, SALES_SPECS, STORED_AS, apply_defaults, conform, rows_to_table
from kirana.sources.store import TableStore
from kirana.sources.tables import read_table

D = dt.date(2026, 1, 1)

CASES = {
    "check_primary_key": (jobs.check_primary_key, jobs.CHECK_PRIMARY_KEY_SQL),
    "check_unique": (jobs.check_unique, jobs.CHECK_UNIQUE_SQL),
    "email_collisions": (jobs.email_collisions, jobs.EMAIL_COLLISIONS_SQL),
    "clean_customers": (jobs.clean_customers, jobs.CLEAN_CUSTOMERS_SQL),
    "check_not_null": (jobs.check_not_null, jobs.CHECK_NOT_NULL_SQL),
    "check_range": (jobs.check_range, jobs.CHECK_RANGE_SQL),
    "check_domain": (jobs.check_domain, jobs.CHECK_DOMAIN_SQL),
    "check_foreign_key": (jobs.check_foreign_key, jobs.CHECK_FOREIGN_KEY_SQL),
    "validate_sales_tables": (jobs.validate_sales_tables, jobs.VALIDATE_SALES_TABLES_SQL),
    "reject_invalid": (jobs.reject_invalid, jobs.REJECT_INVALID_SQL),
    "table_define": (jobs.table_define, jobs.TABLE_DEFINE_SQL),
    "load_valid_sales_tables": (jobs.load_valid_sales_tables, jobs.LOAD_VALID_SALES_TABLES_SQL),
    "load_sales_tables": (jobs.load_sales_tables, jobs.LOAD_SALES_TABLES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, sf, duck):
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, sf)), plain_rows(duck.execute(sql).fetchall()))


def test_report_sizes(spark, sf):
    assert jobs.validate_sales_tables(spark, sf).count() == 34
    assert jobs.check_not_null(spark, sf).count() == 19
    assert jobs.check_range(spark, sf).count() == 6
    assert jobs.reject_invalid(spark, sf).count() == 8


def _items(spark, rows):
    return spark.createDataFrame(rows, ORDER_ITEMS.schema)


def test_bounds_pass_nulls_and_edges(spark):
    items = _items(
        spark,
        [(1, 10, 100, 1, 5.0, 0.0), (2, 10, 100, 1, 5.0, 100.0), (3, 10, 100, 1, 5.0, None),
         (4, 10, 100, 1, 5.0, 100.5), (5, 10, 100, 1, 0.0, 10.0)],
    )
    counts = {
        r.rule: r.violations
        for r in quality.range_violations({"order_items": items}, (ORDER_ITEMS,)).collect()
    }
    assert counts == {
        "order_items.quantity > 0": 0,
        "order_items.unit_price > 0": 1,
        "order_items.discount_pct from 0 to 100 inclusive": 1,
    }


def test_keys_repeated_and_null(spark):
    items = _items(spark, [(1, 10, 100, 1, 5.0, 0.0), (1, 10, 100, 1, 5.0, 0.0), (None, 10, 100, 1, 5.0, 0.0),
                           (2, 10, 100, 1, 5.0, 0.0)])
    rows = sorted(spark_rows(quality.repeated_keys(items, "item_id")), key=repr)
    assert rows == sorted([(1, 2), (None, 1)], key=repr)


def test_unique_ignores_nulls_and_is_exact(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([("a@x",), ("a@x",), ("A@x",), (None,), (None,)], "email string")
    assert spark_rows(quality.shared_values(df, "email")) == [("a@x", 2)]


def test_orphans_and_null_children(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "customer_id bigint")
    parent = spark.createDataFrame([(1,)], "customer_id bigint")
    assert spark_rows(quality.orphan_keys(child, "customer_id", parent, "customer_id")) == [(2, 2)]


def test_defaults_only_for_absent_columns(spark):
    with_status = spark.createDataFrame(
        [(1, 7, dt.date(2026, 1, 1), None, 10.0)], "order_id bigint, customer_id bigint, order_date date, "
        "status string, total_amount double"
    )
    assert apply_defaults(with_status, ORDERS).collect()[0].status is None
    without = with_status.drop("status")
    assert apply_defaults(without, ORDERS).collect()[0].status == "Pending"
    conformed = conform(without, ORDERS)
    assert conformed.columns == ORDERS.columns and conformed.collect()[0].status == "Pending"
    report = {(r.rule, r.column_name): r.violations for r in quality.row_rule_counts(with_status, ORDERS).collect()}
    assert report[("not_null", "status")] == 1


def test_gate_write_refuses_and_accepts(spark, tmp_path):
    good = spark.createDataFrame([(1, "p", "c", "b", 5.0, 3)], PRODUCTS.schema)
    bad = good.union(spark.createDataFrame([(1, "q", "c", "b", -1.0, 3)], PRODUCTS.schema))
    for df, ok in ((bad, False), (good, True)):
        report = quality.validation_report({"products": df}, (PRODUCTS,)).select("rule", "column_name", "violations")
        path = str(tmp_path / f"out-{ok}")
        result = jobs.gate_write(df, report, path)
        assert {r.accepted for r in result.collect()} == {ok}
        assert (tmp_path / f"out-{ok}").exists() == ok


def test_row_rules_single_scan(spark, sf):
    tables = jobs.sales_tables(spark, sf)
    plan = quality.row_rule_counts(tables["order_items"], ORDER_ITEMS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 1


def test_rows_to_table_by_position_with_defaults(spark):
    full = rows_to_table(spark, [(1, 7, D, "Shipped", 10.0)], ORDERS)
    assert full.columns == ORDERS.columns and full.collect()[0].status == "Shipped"
    partial = rows_to_table(spark, [(2, 7, D, 5.0)], ORDERS, ["order_id", "customer_id", "order_date", "total_amount"])
    assert tuple(partial.collect()[0]) == (2, 7, D, "Pending", 5.0)
    items = rows_to_table(spark, [(1, 2, 3, 4, 5.0)], ORDER_ITEMS, ["item_id", "order_id", "product_id", "quantity", "unit_price"])
    assert items.collect()[0].discount_pct == 0.0


def test_every_table_is_read_once(spark, odd):
    """A column that counts its own evaluations sees each row once."""
    tables, reads = {}, {}
    for spec in SALES_SPECS:
        table = conform(read_table(spark, odd, STORED_AS[spec.name]), spec)
        reads[spec.name] = (spark.sparkContext.accumulator(0), table.count())
        seen = F.udf(lambda value, counter=reads[spec.name][0]: (counter.add(1), value)[1], "long").asNondeterministic()
        tables[spec.name] = table.withColumn(spec.key, seen(spec.key))
    for rows in quality.with_broken_rules(tables, SALES_SPECS).values():
        rows.count()
    assert {name: counter.value for name, (counter, _) in reads.items()} == {name: rows for name, (_, rows) in reads.items()}


def test_only_keys_are_checkpointed(spark, odd, monkeypatch):
    """Checkpoints of whole rows take more disk than all the tables together."""
    kept = []
    monkeypatch.setattr(quality, "cut_lineage", lambda df: (kept.append(df.columns), cut_lineage(df))[1])
    quality.with_broken_rules(jobs.sales_tables(spark, odd), SALES_SPECS)
    assert kept and all(len(columns) == 1 for columns in kept)


def test_offending_keys_may_be_too_many_to_broadcast(spark, odd, monkeypatch):
    few = spark_rows(jobs.load_valid_sales_tables(spark, odd))
    monkeypatch.setattr(quality, "BROADCAST_MAX_ROWS", 0)
    assert_same_rows(spark_rows(jobs.load_valid_sales_tables(spark, odd)), few)


def test_every_row_is_stored_or_quarantined(spark, odd, tmp_path):
    jobs.load_valid_sales_tables(spark, odd, str(tmp_path / "valid"))
    store = TableStore(spark, str(tmp_path / "valid"), {})
    for name in ("customers", "products", "shop_orders", "order_items"):
        parts = store.read(name).union(store.read(f"{name}_quarantine").drop("failed_rules"))
        assert parts.exceptAll(read_table(spark, odd, name).distinct()).isEmpty()
        assert parts.count() == read_table(spark, odd, name).distinct().count()
    orders, items = store.read("shop_orders"), store.read("order_items")
    assert orders.join(store.read("customers"), "customer_id", "left_anti").isEmpty()
    assert items.join(orders, "order_id", "left_anti").isEmpty()
    assert items.join(store.read("products"), "product_id", "left_anti").isEmpty()
