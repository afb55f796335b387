"""Forecasts, recommendations, segments, seller prices, review words and merged or repaired registers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from compare import assert_same_rows, plain_rows, spark_rows

from kirana.operators import clean, insights
from kirana.operators import quality as checks
from kirana.plans import insights as jobs
from kirana.plans import quality
from kirana.sources.sql import run_sql
from kirana.sources.store import TableStore

CASES = {
    "compare_seller_prices": (jobs.compare_seller_prices, jobs.COMPARE_SELLER_PRICES_SQL),
    "review_words": (jobs.review_words, jobs.REVIEW_WORDS_SQL),
    "recommend_products": (jobs.recommend_products, jobs.RECOMMEND_PRODUCTS_SQL),
    "repair_sales_tables": (quality.repair_sales_tables, quality.REPAIR_SALES_TABLES_SQL),
    "merge_duplicate_customers": (quality.merge_duplicate_customers, quality.MERGE_DUPLICATE_CUSTOMERS_SQL),
}


@pytest.mark.parametrize("tables", ["sf", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, tables, spark, request):
    folder, con = request.getfixturevalue(tables), request.getfixturevalue("duck" if tables == "sf" else "odd_duck")
    job, sql = CASES[name]
    want = plain_rows(con.execute(sql).fetchall())
    assert want
    assert_same_rows(spark_rows(job(spark, folder)), want)


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_segments_are_tight_and_ordered(tables, spark, request):
    rows = jobs.segment_customers(spark, request.getfixturevalue(tables)).toPandas()
    assert rows.customer_id.is_unique and set(rows.segment) == {1, 2, 3, 4, 5}
    last = rows.last_order_date.astype("datetime64[s]")
    x = np.log1p(np.stack([(last.max() - last).dt.days, rows.orders, rows.revenue.clip(lower=0)], axis=1).astype(float))
    x = (x - x.mean(0)) / x.std(0)
    centres = np.stack([x[rows.segment == s].mean(0) for s in range(1, 6)])
    apart = ((x[:, None] - centres) ** 2).sum(2)
    own = apart[np.arange(len(x)), rows.segment - 1]
    assert (own <= apart.min(1) + 1e-9).mean() >= 0.98
    assert own.sum() <= 0.5 * (x**2).sum()
    assert rows.groupby("segment").revenue.mean().is_monotonic_decreasing


def test_no_orders_give_no_segments(spark, sf):
    customers, orders = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("customers", "shop_orders"))
    assert insights.segment_customers(customers, orders.limit(0)).collect() == []


DEMAND_SQL = """
WITH o AS (SELECT order_id, MIN(order_date) AS day FROM shop_orders GROUP BY order_id),
i AS (SELECT DISTINCT item_id, order_id, product_id, quantity FROM order_items WHERE quantity > 0)
SELECT p.product_id, COALESCE(SUM(quantity) FILTER (WHERE day > ? AND day <= ?), 0)
FROM products p LEFT JOIN (i JOIN o USING (order_id)) USING (product_id) GROUP BY p.product_id
"""


def test_forecast_beats_repeating_the_last_four_weeks(spark, sf, duck):
    for last in (jobs.LAST_KNOWN_DAY, dt.date(2025, 7, 1)):
        four_weeks = dt.timedelta(days=28)
        before = dict(duck.execute(DEMAND_SQL, [last - four_weeks, last]).fetchall())
        after = dict(duck.execute(DEMAND_SQL, [last, last + four_weeks]).fetchall())
        got = dict(map(tuple, jobs.forecast_demand(spark, sf, last).collect()))
        assert got.keys() == after.keys() and min(got.values()) >= 0
        missed = sum(abs(got[p] - float(after[p])) for p in got)
        assert missed <= 0.9 * sum(abs(float(before[p] - after[p])) for p in got)


def test_later_orders_do_not_change_the_forecast(spark, sf):
    products, orders, items = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("products", "shop_orders", "order_items"))
    last = dt.date(2025, 7, 1)
    early = orders.where(f"order_date <= '{last}' or order_date is null")
    results = [sorted(map(tuple, insights.forecast_demand(products, kept, items, last).collect())) for kept in (orders, early)]
    assert results[0] == results[1]
    assert {r[1] for r in map(tuple, insights.forecast_demand(products, orders.limit(0), items, last).collect())} == {0.0}


def test_merging_again_merges_nobody(spark, sf, tmp_path):
    people = quality.merge_duplicate_customers(spark, sf, str(tmp_path)).collect()
    given = spark.read.parquet(f"{sf}/customers.parquet")
    ids = [i for p in people for i in (p.customer_id, *p.merged_ids)]
    assert sorted(ids) == sorted(r[0] for r in given.select("customer_id").collect())
    assert any(p.merged_ids for p in people)
    store = TableStore(spark, str(tmp_path), {})
    merged = store.read("customers")
    assert merged.columns == given.columns and clean.duplicate_customers(merged).count() == 0
    orders = spark.read.parquet(f"{sf}/shop_orders.parquet")
    assert store.read("shop_orders").count() == orders.count()


def test_repaired_rows_are_stored_and_valid_on_their_own(spark, odd, tmp_path):
    quality.repair_sales_tables(spark, odd, str(tmp_path))
    store = TableStore(spark, str(tmp_path), {})
    statuses = {r[0] for r in store.read("shop_orders").select("status").distinct().collect()}
    assert statuses and statuses <= {"Pending", "Shipped", "Delivered", "Cancelled"}
    assert store.read("shop_orders_quarantine").where("size(failed_rules) = 0").count() == 0


def test_repair_gathers_the_lines_once(spark, odd, monkeypatch):
    """Lines have no text to repair, so both checks share one copy of them."""
    written, stage = [], checks.stage
    monkeypatch.setattr(checks, "stage", lambda df: (written.append(df.columns), stage(df))[1])
    quality.repair_sales_tables(spark, odd)
    assert len([columns for columns in written if "item_id" in columns]) == 1


def test_scores_are_added_up_where_they_arise(spark, sf):
    """A purchase turns into some twenty scores: none of them may be shuffled."""
    plan = jobs.recommend_products(spark, sf)._jdf.queryExecution().executedPlan().toString()
    above, found, _ = plan.partition("Generate inline")
    assert found and "Exchange" not in above


def test_sql_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    result = run_sql(spark, "SELECT COUNT(*) FROM numbers, others", {"numbers": spark.range(5), "others": spark.range(2)})
    assert result.first()[0] == 10 and spark.table("numbers").count() == 3
    assert not spark.catalog.tableExists("others")
    spark.catalog.dropTempView("numbers")
