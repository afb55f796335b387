"""Sales questions over customers, products, orders and order lines.

Each function takes DataFrames and plain parameters and returns a lazy
DataFrame; no rows are collected. Text is compared exactly (case and spaces
matter), as the stored values are the truth: cleaning them is a separate job.
Filters are written on the bare columns with typed literals, so that they
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions import sketch
from kirana.functions.money import line_value, price_tier
from kirana.functions.text import capitalized
from kirana.operators.joins import bounded_broadcast, keys_of, with_unmatched
from kirana.operators.ranking import equal_groups
from kirana.session import cut_lineage

DELIVERED = "Delivered"
CANCELLED = "Cancelled"

# --------------------------------------------------------------------------
# Filters


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls are out."""
    return df.where(F.col(column) == F.lit(value))


def filter_and(products: DataFrame, category: str = "Electronics", bound: float = 2000) -> DataFrame:
    """Products of one category priced strictly above ``bound``."""
    return products.where((F.col("category") == F.lit(category)) & (F.col("unit_price") > F.lit(bound)))


def filter_range_equals(
    customers: DataFrame, start: dt.date, end: dt.date, state: str
) -> DataFrame:
    """Customers who joined from ``start`` to ``end`` (both included) in ``state``."""
    return customers.where(
        F.col("join_date").between(F.lit(start), F.lit(end)) & (F.col("state") == F.lit(state))
    )


def filter_range_excluding(
    orders: DataFrame, start: dt.date, end: dt.date, excluded: str = CANCELLED
) -> DataFrame:
    """Orders placed from ``start`` to ``end`` whose status is not ``excluded``.

    A null date or status is out, as in SQL.
    """
    return orders.where(
        F.col("order_date").between(F.lit(start), F.lit(end)) & (F.col("status") != F.lit(excluded))
    )


def filter_since(orders: DataFrame, day: dt.date) -> DataFrame:
    """Orders placed on or after ``day``."""
    return orders.where(F.col("order_date") >= F.lit(day))


def filter_year(df: DataFrame, year: int, column: str = "join_date") -> DataFrame:
    """Rows whose date lies in one calendar year.

    Written as a range on the bare column rather than ``year(column) = y``,
    because only the range is pushed down to the Parquet scan.
    """
    return df.where(F.col(column).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Every stored row whose ``key`` equals ``value``."""
    return df.where(F.col(key) == F.lit(value))


# --------------------------------------------------------------------------
# Aggregates


def count_rows(df: DataFrame, alias: str = "total_orders") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def sum_filtered(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Sum of stored totals of the orders with one status; null when none."""
    return orders.where(F.col("status") == F.lit(status)).agg(
        F.sum("total_amount").alias("delivered_revenue")
    )


def group_avg(products: DataFrame) -> DataFrame:
    """Mean catalogue price per category."""
    return products.groupBy("category").agg(F.avg("unit_price").alias("avg_unit_price"))


def group_min_max(products: DataFrame) -> DataFrame:
    """Highest and lowest catalogue price per category."""
    return products.groupBy("category").agg(
        F.max("unit_price").alias("max_price"), F.min("unit_price").alias("min_price")
    )


def group_having(products: DataFrame, bound: float = 2000) -> DataFrame:
    """Categories whose mean price is strictly above ``bound``."""
    return group_avg(products).where(F.col("avg_unit_price") > F.lit(bound))


def revenue_by_status(orders: DataFrame) -> DataFrame:
    """Order count and stored revenue per status, highest revenue first."""
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


def status_revenue_cleaned(orders: DataFrame) -> DataFrame:
    """Order count and revenue per status once spacing and case are fixed.

    ``Delivered``, ``delivered`` and `` DELIVERED`` become one group;
    ``spellings`` counts the raw forms folded into it. A null status stays
    its own group. Highest revenue first. Rows are first summed per raw
    spelling (a handful of values, partially aggregated), so the text is
    cleaned once per spelling rather than once per order.
    """
    per_spelling = orders.groupBy(F.col("status").alias("_raw")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amount")
    )
    return (
        per_spelling.groupBy(capitalized(F.col("_raw")).alias("status"))
        .agg(
            F.sum("_n").cast("bigint").alias("order_count"),
            F.sum("_amount").alias("total_revenue"),
            F.count("_raw").alias("spellings"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


def conditional_counts(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Counts of rows with ``status`` and with another non-null status, in one scan.

    Written as sums of CASE so that an empty input gives nulls, as in SQL.
    """
    s = F.col("status")
    return orders.agg(
        F.sum(F.when(s == F.lit(status), 1).otherwise(0)).cast("bigint").alias("delivered_orders"),
        F.sum(F.when(s != F.lit(status), 1).otherwise(0)).cast("bigint").alias("not_delivered_orders"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def sort_desc(df: DataFrame, column: str, *keep: str) -> DataFrame:
    """Rows by ``column`` descending, nulls last (a range-partitioned sort)."""
    cols = list(keep) if keep else df.columns
    return df.select(*cols).orderBy(F.col(column).desc_nulls_last())


def price_tiers(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", "product_name", "unit_price", price_tier("unit_price").alias("price_tier")
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Order count and stored revenue per calendar month and status."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("revenue"))
    )


def approx_monthly_customers(orders: DataFrame, lg_k: int = sketch.LG_K) -> DataFrame:
    """Estimated distinct ordering customers per month, from HyperLogLog sketches.

    The sketch is built per task and merged, so the shuffle carries one small
    sketch per month and task whatever the number of customers.
    """
    customer = orders.schema["customer_id"].dataType
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(sketch.approx_count_distinct(F.col("customer_id"), customer, lg_k).alias("approx_customers"))
    )


# --------------------------------------------------------------------------
# Joins


def join_inner(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the names of their customers; unknown customers drop out."""
    names = customers.select("customer_id", "first_name", "last_name")
    return orders.select("customer_id", "order_id", "order_date", "total_amount").join(
        names, "customer_id", "inner"
    ).select("order_id", "order_date", "first_name", "last_name", "total_amount")


def join_left(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with the ids and dates of their orders, nulls when none."""
    people = customers.select("customer_id", "first_name", "last_name")
    placed = orders.select("customer_id", "order_id", "order_date")
    matched = placed.join(people, "customer_id", "inner")
    return with_unmatched(matched, people, placed, "customer_id").select(
        "customer_id", "first_name", "last_name", "order_id", "order_date"
    )


def join_right(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with its customer's names, nulls when the customer is unknown."""
    names = customers.select("customer_id", "first_name", "last_name")
    return orders.select("order_id", "customer_id").join(names, "customer_id", "left").select(
        "order_id", "customer_id", "first_name", "last_name"
    )


def join_full(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers and orders matched on customer id, unmatched rows of both kept."""
    people = customers.select("customer_id", "first_name")
    placed = orders.select(F.col("customer_id").alias("order_customer_id"), "order_id")
    with_people = placed.join(
        people, placed["order_customer_id"] == people["customer_id"], "left"
    )
    lonely = people.join(
        keys_of(placed, "order_customer_id").withColumnRenamed("order_customer_id", "customer_id"),
        "customer_id",
        "left_anti",
    )
    return with_people.unionByName(lonely, allowMissingColumns=True).select(
        "customer_id", "first_name", "order_customer_id", "order_id"
    )


def join_three_way(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product names and the price charged on the line.

    The catalogue is bounded, so it is broadcast (after a size check) and the
    hot products never meet in one task; lines then meet their orders in one
    shuffle on order_id, a key with few rows each.
    """
    names = bounded_broadcast(products.select("product_id", "product_name"))
    lines = items.select("order_id", "product_id", "quantity", "unit_price", "discount_pct").join(
        names, "product_id", "inner"
    )
    return lines.join(orders.select("order_id"), "order_id", "inner").select(
        "order_id", "product_name", "quantity", "unit_price", "discount_pct"
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose id occurs in no order row."""
    return customers.select("customer_id", "first_name", "last_name", "email").join(
        keys_of(orders, "customer_id"), "customer_id", "left_anti"
    )


# --------------------------------------------------------------------------
# Line revenue reports


def distinct_lines(items: DataFrame) -> DataFrame:
    """One row per item_id (repeated rows of an item are exact copies), valued.

    The shuffle on item_id carries only the three columns the reports need.
    """
    return (
        items.select("item_id", "order_id", "product_id", line_value().alias("value"))
        .dropDuplicates(["item_id"])
    )


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue and distinct line count per product category."""
    catalogue = bounded_broadcast(products.select("product_id", "category"))
    return (
        distinct_lines(items)
        .join(catalogue, "product_id", "inner")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("value").alias("revenue"))
    )


def price_tier_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue per catalogue price tier of the product sold."""
    catalogue = bounded_broadcast(
        products.select("product_id", price_tier("unit_price").alias("price_tier"))
    )
    return (
        distinct_lines(items)
        .join(catalogue, "product_id", "inner")
        .groupBy("price_tier")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("value").alias("revenue"))
    )


def top_products_by_revenue(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue, ties by product id.

    Revenue is aggregated per product first (partial sums, so a hot product
    costs one row per task), then a top-k keeps ``k`` rows per task before
    the final merge; no step sorts the whole table.
    """
    revenue = (
        distinct_lines(items)
        .groupBy("product_id")
        .agg(F.sum("value").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    names = bounded_broadcast(products.select("product_id", "product_name"))
    top = (
        revenue.join(names, "product_id", "inner")
        .orderBy(F.col("revenue").desc(), F.col("product_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "product_name", "revenue")


def customer_order_summary(customers: DataFrame, orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per customer: distinct orders, delivered revenue, first and last order date.

    Orders are summarised per customer before meeting the customer table, so
    the join sees one row per customer however many orders a customer has.
    Every step is an aggregation with a map-side partial step, so copies of
    one order or the orders of one busy customer are collapsed in the task
    that read them before anything is shuffled.
    """
    per_order = (
        orders.distinct()
        .groupBy("customer_id", "order_id")
        .agg(
            F.sum(F.when(F.col("status") == F.lit(status), F.col("total_amount"))).alias("delivered"),
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
        )
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("delivered").alias("delivered_revenue"),
        F.min("first_day").alias("first_order_date"),
        F.max("last_day").alias("last_order_date"),
    )
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
            "delivered_revenue",
            "first_order_date",
            "last_order_date",
        )
    )


def _delivered_by_customer(orders: DataFrame, status: str) -> DataFrame:
    """Delivered count and revenue per customer, partially aggregated."""
    return (
        orders.where(F.col("status") == F.lit(status))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    )


def state_revenue(orders: DataFrame, customers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered order count and revenue per customer state."""
    return (
        _delivered_by_customer(orders, status)
        .join(customers.select("customer_id", "state"), "customer_id", "inner")
        .groupBy("state")
        .agg(F.sum("n").cast("bigint").alias("orders"), F.sum("amount").alias("revenue"))
    )


def premium_revenue(orders: DataFrame, customers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered order count and revenue for premium, regular and unknown-tier customers."""
    return (
        _delivered_by_customer(orders, status)
        .join(customers.select("customer_id", "is_premium"), "customer_id", "inner")
        .groupBy("is_premium")
        .agg(F.sum("n").cast("bigint").alias("orders"), F.sum("amount").alias("revenue"))
    )


def reconcile_order_totals(orders: DataFrame, items: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare each order's stored total with the value of its lines.

    Only orders whose stored rows all agree (copies collapse, conflicting keys
    are left out) and whose total is known take part. Both sides are
    aggregated to one row per order_id before they meet, each through
    partially aggregated steps, so a much-copied order never lands whole in
    one task.
    """
    versions = (
        orders.distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.first("total_amount").alias("total_amount"))
        .where((F.col("versions") == 1) & F.col("total_amount").isNotNull())
        .drop("versions")
    )
    lines = (
        distinct_lines(items)
        .groupBy("order_id")
        .agg(F.sum("value").alias("lines_total"))
    )
    # Money has at most four decimals here, so rounding the difference to six
    # removes summation noise and the flag is decided as in exact arithmetic.
    diff = F.round(F.col("total_amount") - F.col("lines_total"), 6)
    close = F.abs(diff) <= F.lit(tolerance)
    return versions.join(lines, "order_id", "left").select(
        "order_id",
        "total_amount",
        "lines_total",
        diff.alias("difference"),
        F.coalesce(close, F.lit(False)).alias("matches"),
    )


def order_key_conflicts(orders: DataFrame) -> DataFrame:
    """Order keys stored with more than one different row.

    Copies are counted map-side first (one row per distinct row and task),
    then versions and rows are summed per key.
    """
    return (
        orders.groupBy(*orders.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").cast("bigint").alias("rows"))
        .where(F.col("versions") > 1)
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again in each later month.

    Cancelled orders and those without a date or customer are left out. Orders
    are reduced to one row per customer and month before anything else.
    """
    kept = F.col("order_date").isNotNull() & F.col("customer_id").isNotNull() & ~F.col("status").eqNullSafe("Cancelled")
    active = orders.where(kept).select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.join(first, "customer_id").groupBy("cohort_month", months).agg(F.count("*").alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per customer: delivered orders and revenue, first and last order date, and a revenue tier.

    Orders stored with differing rows are left out. Tiers 1 (highest revenue) to
    4 are equal shares of the customers with revenue, ties by customer id.
    """
    own = [c for c in orders.columns if c != "order_id"]
    agreed = (
        orders.distinct()
        .groupBy("order_id")
        .agg(F.count("*").alias("versions"), F.first(F.struct(*own)).alias("order"))
        .where("versions = 1")
        .select("order.*")
    )
    delivered = F.col("status") == F.lit(status)
    per_customer = agreed.groupBy("customer_id").agg(
        F.count_if(delivered).alias("delivered_orders"),
        F.sum(F.when(delivered, F.col("total_amount"))).alias("delivered_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    # Written once: both those with revenue, who are ranked, and the others are read from it.
    valued = cut_lineage(customers.select("customer_id").join(per_customer, "customer_id", "left"))
    with_revenue = valued.where("delivered_revenue is not null")
    order = [F.round("delivered_revenue", 2).desc(), F.col("customer_id").asc()]
    tiered = equal_groups(with_revenue, order, 4, "tier")
    rest = valued.where("delivered_revenue is null").withColumn("tier", F.lit(None).cast("int"))
    return tiered.unionByName(rest).select(
        "customer_id",
        F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
        "delivered_revenue",
        "first_order_date",
        "last_order_date",
        "tier",
    )


def bought_together(items: DataFrame, products: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Pairs of products that at least one basket in ``one_in`` holds, with their lift.

    A basket is the set of catalogued products on an order's lines of positive
    quantity. Products too rare to be in such a pair are dropped before baskets
    are paired with themselves, which loses no pair.
    """
    catalogue = bounded_broadcast(products.select("product_id").distinct())
    sold = items.where((F.col("quantity") > 0) & F.col("order_id").isNotNull()).select("order_id", "product_id")
    lines = cut_lineage(sold.join(catalogue, "product_id", "left_semi").distinct())
    n = lines.select("order_id").distinct().count()
    often = F.col("baskets") * one_in >= n
    frequent = lines.groupBy("product_id").agg(F.count("*").alias("baskets")).where(often)
    kept = lines.join(bounded_broadcast(frequent.select("product_id")), "product_id", "left_semi")
    a, b = (kept.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = (
        a.join(b, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets"))
        .where(often)
    )
    for side in "ab":
        own = frequent.select(F.col("product_id").alias(f"product_{side}"), F.col("baskets").cast("double").alias(f"baskets_{side}"))
        pairs = pairs.join(own, f"product_{side}")
    lift = F.col("baskets") * F.lit(float(n)) / (F.col("baskets_a") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", lift.alias("lift"))
