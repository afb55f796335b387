"""Sales question jobs against the same questions stated in SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, plain_rows, spark_rows
from pyspark.sql import functions as F

from kirana.operators.ranking import equal_groups
from kirana.plans import sales as jobs
from kirana.sources.outputs import current_output

# (job, SQL stating its result)
CASES = {
    "table_scan": (jobs.table_scan, jobs.TABLE_SCAN_SQL),
    "customer_retention": (jobs.customer_retention, jobs.CUSTOMER_RETENTION_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, jobs.CUSTOMER_LIFETIME_VALUE_SQL),
    "bought_together": (jobs.bought_together, jobs.BOUGHT_TOGETHER_SQL),
    "save_sql_report": (jobs.save_sql_report, jobs.SAVE_SQL_REPORT_SQL),
    "project_columns": (jobs.project_columns, jobs.PROJECT_COLUMNS_SQL),
    "filter_equals": (jobs.filter_equals, jobs.FILTER_EQUALS_SQL),
    "filter_and": (jobs.filter_and, jobs.FILTER_AND_SQL),
    "filter_range_equals": (jobs.filter_range_equals, jobs.FILTER_RANGE_EQUALS_SQL),
    "filter_range_excluding": (jobs.filter_range_excluding, jobs.FILTER_RANGE_EXCLUDING_SQL),
    "filter_since": (jobs.filter_since, jobs.FILTER_SINCE_SQL),
    "filter_year": (jobs.filter_year, jobs.FILTER_YEAR_SQL),
    "lookup_by_key": (jobs.lookup_by_key, jobs.LOOKUP_BY_KEY_SQL),
    "count_rows": (jobs.count_rows, jobs.COUNT_ROWS_SQL),
    "sum_filtered": (jobs.sum_filtered, jobs.SUM_FILTERED_SQL),
    "group_avg": (jobs.group_avg, jobs.GROUP_AVG_SQL),
    "group_min_max": (jobs.group_min_max, jobs.GROUP_MIN_MAX_SQL),
    "group_having": (jobs.group_having, jobs.GROUP_HAVING_SQL),
    "revenue_by_status": (jobs.revenue_by_status, jobs.REVENUE_BY_STATUS_SQL),
    "conditional_counts": (jobs.conditional_counts, jobs.CONDITIONAL_COUNTS_SQL),
    "distinct_values": (jobs.distinct_values, jobs.DISTINCT_VALUES_SQL),
    "sort_desc": (jobs.sort_desc, jobs.SORT_DESC_SQL),
    "price_tiers": (jobs.price_tiers, jobs.PRICE_TIERS_SQL),
    "monthly_revenue": (jobs.monthly_revenue, jobs.MONTHLY_REVENUE_SQL),
    "join_inner": (jobs.join_inner, jobs.JOIN_INNER_SQL),
    "join_left": (jobs.join_left, jobs.JOIN_LEFT_SQL),
    "join_right": (jobs.join_right, jobs.JOIN_RIGHT_SQL),
    "join_full": (jobs.join_full, jobs.JOIN_FULL_SQL),
    "join_three_way": (jobs.join_three_way, jobs.JOIN_THREE_WAY_SQL),
    "customers_without_orders": (jobs.customers_without_orders, jobs.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "category_revenue": (jobs.category_revenue, jobs.CATEGORY_REVENUE_SQL),
    "price_tier_revenue": (jobs.price_tier_revenue, jobs.PRICE_TIER_REVENUE_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, jobs.TOP_PRODUCTS_BY_REVENUE_SQL),
    "customer_order_summary": (jobs.customer_order_summary, jobs.CUSTOMER_ORDER_SUMMARY_SQL),
    "state_revenue": (jobs.state_revenue, jobs.STATE_REVENUE_SQL),
    "premium_revenue": (jobs.premium_revenue, jobs.PREMIUM_REVENUE_SQL),
    "reconcile_order_totals": (jobs.reconcile_order_totals, jobs.RECONCILE_ORDER_TOTALS_SQL),
    "order_key_conflicts": (jobs.order_key_conflicts, jobs.ORDER_KEY_CONFLICTS_SQL),
    "sql_query": (jobs.sql_query, jobs.SQL_QUERY_SQL),
    "status_revenue_cleaned": (jobs.status_revenue_cleaned, jobs.STATUS_REVENUE_CLEANED_SQL),
    "preview_rows": (jobs.preview_rows, jobs.PREVIEW_ROWS_SQL),
}

# Jobs whose row order is part of the result: the column that orders it, and
# whether it runs descending (nulls last) or ascending.
ORDERED_BY = {
    "revenue_by_status": ("total_revenue", True),
    "sql_query": ("total_revenue", True),
    "status_revenue_cleaned": ("total_revenue", True),
    "sort_desc": ("unit_price", True),
    "preview_rows": ("customer_id", False),
    "top_products_by_revenue": ("rank", False),
}


def _in_order(values, descending):
    present = [v for v in values if v is not None]
    assert values[: len(present)] == present, "nulls come last"
    assert present == sorted(present, reverse=descending)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, sf, duck):
    job, sql = CASES[name]
    df = job(spark, sf)
    got = spark_rows(df)
    want = plain_rows(duck.execute(sql).fetchall())
    assert_same_rows(got, want)
    if name in ORDERED_BY:
        column, descending = ORDERED_BY[name]
        _in_order([r[df.columns.index(column)] for r in got], descending)


def test_approx_monthly_customers_within_five_percent(spark, sf, duck):
    got = {r["month"]: r["approx_customers"] for r in jobs.approx_monthly_customers(spark, sf).collect()}
    want = dict(duck.execute(jobs.EXACT_MONTHLY_CUSTOMERS_SQL).fetchall())
    assert got.keys() == want.keys()
    for month, exact in want.items():
        assert abs(got[month] - exact) <= 0.05 * exact, month


def test_filters_reach_the_scan(spark, sf):
    plan = jobs.filter_since(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    plan = jobs.filter_year(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(join_date" in plan and "LessThanOrEqual(join_date" in plan


def test_projection_reads_three_columns(spark, sf):
    plan = jobs.project_columns(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<first_name:string,last_name:string,city:string>" in plan


def test_sql_text_sees_every_stored_table(spark, sf, duck):
    query = "SELECT c.state, COUNT(*) AS n FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id GROUP BY c.state"
    assert_same_rows(spark_rows(jobs.sql_query(spark, sf, query)), plain_rows(duck.execute(query).fetchall()))


def test_a_later_report_replaces_the_saved_one(spark, sf, tmp_path):
    place = str(tmp_path / "report")
    jobs.save_sql_report(spark, sf, "SELECT 1 AS n", place)
    first = current_output(spark, place, "rows")
    jobs.save_sql_report(spark, sf, "SELECT ' two ' AS word", place)
    assert spark_rows(spark.read.parquet(current_output(spark, place, "rows"))) == [(" two ",)]
    assert spark_rows(spark.read.parquet(first)) == [(1,)], "nothing is deleted"


@pytest.mark.parametrize("n, sizes", [(0, []), (3, [1, 1, 1]), (10, [3, 3, 2, 2]), (12, [3, 3, 3, 3])])
def test_groups_differ_by_one_at_most(spark, n, sizes):
    rows = equal_groups(spark.range(n).repartition(5), [F.col("id").desc()], 4, "tier").collect()
    tiers = [r["tier"] for r in sorted(rows, key=lambda r: -r["id"])]
    assert tiers == [tier + 1 for tier, size in enumerate(sizes) for _ in range(size)]
