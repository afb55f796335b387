"""Plan checks: no job runs Python per row, and the catalogue is broadcast only after a size check."""

from __future__ import annotations

import pytest

from kirana.operators import joins
from kirana.plans import batches, listings, quality, sales

JOBS = [
    sales.join_three_way, sales.category_revenue, sales.customer_order_summary, sales.reconcile_order_totals,
    sales.join_left, sales.join_full, sales.state_revenue, sales.top_products_by_revenue,
    listings.csv_scan, listings.derive_amount, listings.profile_nulls, listings.profile_approx_distinct,
    quality.validate_sales_tables, quality.check_foreign_key, batches.batch_validation_report,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(job, spark, sf):
    plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_broadcast_only_below_the_bound(spark, sf):
    products = spark.read.parquet(f"{sf}/products.parquet")
    small = joins.bounded_broadcast(products, max_rows=10_000)
    large = joins.bounded_broadcast(products, max_rows=10)
    hint = "ResolvedHint (strategy=broadcast)"
    assert hint in small._jdf.queryExecution().analyzed().toString()
    assert hint not in large._jdf.queryExecution().analyzed().toString()


def test_reports_aggregate_before_the_customer_join(spark, sf):
    plan = sales.state_revenue(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [customer_id" in plan[join_at:]


def test_incoming_keys_probe_the_stored_table_in_place(spark, sf):
    stored = spark.read.parquet(f"{sf}/order_items.parquet")
    incoming = spark.read.parquet(f"{sf}/batch_lines.parquet")
    plan = joins.present_keys(stored, "item_id", incoming, small=True)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [item_id" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan
