"""Sales question jobs over the stored retail tables.

Every job takes ``(spark, data_dir)``, reads the tables it names below
``data_dir`` and returns a lazy DataFrame. Beside each job sits a SQL
statement (``*_SQL``) that states the same result over views named after the
tables; tests run it in a second engine and compare.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import profile, sales
from kirana.sources.outputs import output_location, publish_rows
from kirana.sources.sql import run_sql
from kirana.sources.tables import RETAIL_TABLES, read_table, read_tables

# --------------------------------------------------------------------------
# Scans and projections


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the customer register."""
    return read_table(spark, data_dir, "customers")


TABLE_SCAN_SQL = "SELECT * FROM customers"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """First name, last name and city of every customer; only three columns are read."""
    return read_table(spark, data_dir, "customers").select("first_name", "last_name", "city")


PROJECT_COLUMNS_SQL = "SELECT first_name, last_name, city FROM customers"


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` customers with the smallest ids, in id order (a top-k, not a sort)."""
    return profile.preview(read_table(spark, data_dir, "customers"), "customer_id", n)


PREVIEW_ROWS_SQL = "SELECT * FROM customers ORDER BY customer_id LIMIT 5"

# --------------------------------------------------------------------------
# Filters


def filter_equals(spark: SparkSession, data_dir: str, value: str = sales.DELIVERED) -> DataFrame:
    """Orders whose status is exactly ``value``."""
    return sales.filter_equals(read_table(spark, data_dir, "shop_orders"), "status", value)


FILTER_EQUALS_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"


def filter_and(
    spark: SparkSession, data_dir: str, category: str = "Electronics", bound: float = 2000
) -> DataFrame:
    """Products of one category priced strictly above a bound."""
    return sales.filter_and(read_table(spark, data_dir, "products"), category, bound)


FILTER_AND_SQL = "SELECT * FROM products WHERE category = 'Electronics' AND unit_price > 2000"


def _first_customer_state(customers: DataFrame) -> str | None:
    """State of the customer with the smallest id, as stored (one value)."""
    row = customers.agg(F.min_by("state", "customer_id").alias("state")).first()
    return row["state"] if row else None


def filter_range_equals(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
    state: str | None = None,
) -> DataFrame:
    """Customers who joined within a date range and live in one state.

    Without ``state``, the state of the customer with the smallest id is used.
    """
    customers = read_table(spark, data_dir, "customers")
    if state is None:
        state = _first_customer_state(customers)
    return sales.filter_range_equals(customers, start, end, state)


FILTER_RANGE_EQUALS_SQL = """
SELECT * FROM customers
WHERE join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND state = (SELECT state FROM customers ORDER BY customer_id LIMIT 1)
"""


def filter_range_excluding(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 8, 10),
    end: dt.date = dt.date(2024, 8, 25),
    excluded: str = sales.CANCELLED,
) -> DataFrame:
    """Orders placed within a date range whose status is not ``excluded``."""
    return sales.filter_range_excluding(read_table(spark, data_dir, "shop_orders"), start, end, excluded)


FILTER_RANGE_EXCLUDING_SQL = """
SELECT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
"""


def filter_since(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 8, 1)) -> DataFrame:
    """Orders placed on or after ``day``."""
    return sales.filter_since(read_table(spark, data_dir, "shop_orders"), day)


FILTER_SINCE_SQL = "SELECT * FROM shop_orders WHERE order_date >= DATE '2024-08-01'"


def filter_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Customers who joined in one calendar year."""
    return sales.filter_year(read_table(spark, data_dir, "customers"), year)


FILTER_YEAR_SQL = "SELECT * FROM customers WHERE join_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"


def lookup_by_key(spark: SparkSession, data_dir: str, key: int | None = None) -> DataFrame:
    """Stored rows of one order; without ``key``, the smallest order id.

    The key is a literal by the time the filter is built, so Parquet row
    groups whose min/max exclude it are skipped.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    if key is None:
        key = orders.agg(F.min("order_id")).first()[0]
    return sales.lookup_by_key(orders, "order_id", key)


LOOKUP_BY_KEY_SQL = "SELECT * FROM shop_orders WHERE order_id = (SELECT MIN(order_id) FROM shop_orders)"

# --------------------------------------------------------------------------
# Aggregates


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored order rows, copies included."""
    return sales.count_rows(read_table(spark, data_dir, "shop_orders"))


COUNT_ROWS_SQL = "SELECT COUNT(*) AS total_orders FROM shop_orders"


def sum_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored revenue of delivered orders."""
    return sales.sum_filtered(read_table(spark, data_dir, "shop_orders"))


SUM_FILTERED_SQL = "SELECT SUM(total_amount) AS delivered_revenue FROM shop_orders WHERE status = 'Delivered'"


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean catalogue price per category."""
    return sales.group_avg(read_table(spark, data_dir, "products"))


GROUP_AVG_SQL = "SELECT category, AVG(unit_price) AS avg_unit_price FROM products GROUP BY category"


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest catalogue price per category."""
    return sales.group_min_max(read_table(spark, data_dir, "products"))


GROUP_MIN_MAX_SQL = """
SELECT category, MAX(unit_price) AS max_price, MIN(unit_price) AS min_price
FROM products GROUP BY category
"""


def group_having(spark: SparkSession, data_dir: str, bound: float = 2000) -> DataFrame:
    """Categories whose mean catalogue price is strictly above ``bound``."""
    return sales.group_having(read_table(spark, data_dir, "products"), bound)


GROUP_HAVING_SQL = """
SELECT category, AVG(unit_price) AS avg_unit_price
FROM products GROUP BY category HAVING AVG(unit_price) > 2000
"""


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per status, highest revenue first."""
    return sales.revenue_by_status(read_table(spark, data_dir, "shop_orders"))


REVENUE_BY_STATUS_SQL = """
SELECT status, COUNT(*) AS order_count, SUM(total_amount) AS total_revenue
FROM shop_orders GROUP BY status ORDER BY total_revenue DESC NULLS LAST
"""


def status_revenue_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per status once spacing and case are fixed."""
    return sales.status_revenue_cleaned(read_table(spark, data_dir, "shop_orders"))


STATUS_REVENUE_CLEANED_SQL = """
WITH s AS (
  SELECT status AS raw, total_amount,
         regexp_replace(status, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS t
  FROM shop_orders
)
SELECT upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS status, COUNT(*) AS order_count,
       SUM(total_amount) AS total_revenue, COUNT(DISTINCT raw) AS spellings
FROM s GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST
"""


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and not-delivered order counts in one row."""
    return sales.conditional_counts(read_table(spark, data_dir, "shop_orders"))


CONDITIONAL_COUNTS_SQL = """
SELECT CAST(SUM(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders,
       CAST(SUM(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS not_delivered_orders
FROM shop_orders
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct product categories, exactly as stored."""
    return sales.distinct_values(read_table(spark, data_dir, "products"), "category")


DISTINCT_VALUES_SQL = "SELECT DISTINCT category FROM products"


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products from the highest to the lowest unit price, unknown prices last."""
    return sales.sort_desc(
        read_table(spark, data_dir, "products"), "unit_price", "product_id", "product_name", "unit_price"
    )


SORT_DESC_SQL = """
SELECT product_id, product_name, unit_price FROM products ORDER BY unit_price DESC NULLS LAST
"""


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product labelled Budget, Mid-Range or Premium by its unit price."""
    return sales.price_tiers(read_table(spark, data_dir, "products"))


PRICE_TIERS_SQL = """
SELECT product_id, product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget'
            WHEN unit_price <= 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier
FROM products
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and stored revenue per calendar month and status."""
    return sales.monthly_revenue(read_table(spark, data_dir, "shop_orders"))


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status,
       COUNT(*) AS order_count, SUM(total_amount) AS revenue
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per calendar month."""
    return sales.approx_monthly_customers(read_table(spark, data_dir, "shop_orders"))


# The exact counts the estimates are held to (within 5%).
EXACT_MONTHLY_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""

# --------------------------------------------------------------------------
# Joins


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the names of their customers."""
    return sales.join_inner(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "customers"))


JOIN_INNER_SQL = """
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with the ids and dates of their orders."""
    return sales.join_left(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders"))


JOIN_LEFT_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date
FROM customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored order with its customer's names, kept when the customer is unknown."""
    return sales.join_right(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders"))


JOIN_RIGHT_SQL = """
SELECT o.order_id, o.customer_id, c.first_name, c.last_name
FROM customers c RIGHT JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and orders matched on customer id, unmatched rows of both kept."""
    return sales.join_full(read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders"))


JOIN_FULL_SQL = """
SELECT c.customer_id, c.first_name, o.customer_id AS order_customer_id, o.order_id
FROM customers c FULL OUTER JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with product names and the price charged on the line."""
    return sales.join_three_way(
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "products"),
    )


JOIN_THREE_WAY_SQL = """
SELECT o.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM shop_orders o
JOIN order_items i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who have never placed an order."""
    return sales.customers_without_orders(
        read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders")
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, first_name, last_name, email FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

# --------------------------------------------------------------------------
# Reports

# Value of one distinct order line, as the revenue reports count it.
_LINES_SQL = """
lines AS (
  SELECT DISTINCT item_id, order_id, product_id,
         quantity * unit_price * (1 - COALESCE(discount_pct, 0) / 100) AS value
  FROM order_items
)"""


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue and line count per product category."""
    return sales.category_revenue(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "products"))


CATEGORY_REVENUE_SQL = f"""
WITH {_LINES_SQL}
SELECT p.category, COUNT(DISTINCT l.item_id) AS lines, SUM(l.value) AS revenue
FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.category
"""


def price_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per catalogue price tier of the product sold."""
    return sales.price_tier_revenue(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "products"))


PRICE_TIER_REVENUE_SQL = f"""
WITH {_LINES_SQL}
SELECT CASE WHEN p.unit_price < 1000 THEN 'Budget'
            WHEN p.unit_price <= 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier,
       COUNT(DISTINCT l.item_id) AS lines, SUM(l.value) AS revenue
FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY 1
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten products with the highest line revenue."""
    return sales.top_products_by_revenue(
        read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "products"), k
    )


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {_LINES_SQL},
revenue AS (
  SELECT l.product_id, p.product_name, SUM(l.value) AS revenue
  FROM lines l JOIN products p ON l.product_id = p.product_id
  GROUP BY l.product_id, p.product_name HAVING SUM(l.value) IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, revenue
FROM revenue ORDER BY revenue DESC, product_id LIMIT 10
"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, delivered revenue, first and last order dates."""
    return sales.customer_order_summary(
        read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders")
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
agg AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS orders,
         SUM(CASE WHEN status = 'Delivered' THEN total_amount END) AS delivered_revenue,
         MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
  FROM d GROUP BY customer_id
)
SELECT c.customer_id, CAST(COALESCE(a.orders, 0) AS BIGINT) AS orders, a.delivered_revenue,
       a.first_order_date, a.last_order_date
FROM customers c LEFT JOIN agg a ON c.customer_id = a.customer_id
"""


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered order count and revenue per customer state."""
    return sales.state_revenue(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "customers"))


STATE_REVENUE_SQL = """
SELECT c.state, COUNT(*) AS orders, SUM(o.total_amount) AS revenue
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = 'Delivered' GROUP BY c.state
"""


def premium_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered order count and revenue by premium flag (unknown as its own group)."""
    return sales.premium_revenue(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "customers"))


PREMIUM_REVENUE_SQL = """
SELECT c.is_premium, COUNT(*) AS orders, SUM(o.total_amount) AS revenue
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = 'Delivered' GROUP BY c.is_premium
"""


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consistent order's stored total against the value of its lines."""
    return sales.reconcile_order_totals(
        read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items")
    )


RECONCILE_ORDER_TOTALS_SQL = f"""
WITH {_LINES_SQL},
v AS (
  SELECT order_id, COUNT(*) AS versions, MIN(total_amount) AS total_amount
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id
),
o AS (SELECT order_id, total_amount FROM v WHERE versions = 1 AND total_amount IS NOT NULL),
t AS (SELECT order_id, SUM(value) AS lines_total FROM lines GROUP BY order_id)
SELECT o.order_id, o.total_amount, t.lines_total, ROUND(o.total_amount - t.lines_total, 6) AS difference,
       COALESCE(ABS(ROUND(o.total_amount - t.lines_total, 6)) <= 0.005, false) AS matches
FROM o LEFT JOIN t ON o.order_id = t.order_id
"""


def order_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys stored with more than one different row."""
    return sales.order_key_conflicts(read_table(spark, data_dir, "shop_orders"))


ORDER_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT order_id, customer_id, order_date, status, total_amount, COUNT(*) AS copies
           FROM shop_orders GROUP BY ALL)
SELECT order_id, COUNT(*) AS versions, CAST(SUM(copies) AS BIGINT) AS rows
FROM d GROUP BY order_id HAVING COUNT(*) > 1
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in each later month."""
    return sales.customer_retention(read_table(spark, data_dir, "shop_orders"))


CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM shop_orders
           WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'),
f AS (SELECT customer_id, MIN(m) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, cohort_size, COUNT(*) / cohort_size AS retention
FROM a JOIN f USING (customer_id) JOIN s USING (cohort_month)
GROUP BY cohort_month, date_diff('month', cohort_month, m), cohort_size
"""


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: delivered revenue of distinct orders, order dates and a tier by revenue."""
    return sales.customer_lifetime_value(
        read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders")
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
o AS (SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY order_id HAVING COUNT(*) = 1)),
v AS (
  SELECT c.customer_id, COUNT(*) FILTER (WHERE o.status = 'Delivered') AS delivered_orders,
         SUM(o.total_amount) FILTER (WHERE o.status = 'Delivered') AS delivered_revenue,
         MIN(o.order_date) AS first_order_date, MAX(o.order_date) AS last_order_date
  FROM customers c LEFT JOIN o ON c.customer_id = o.customer_id GROUP BY c.customer_id
),
t AS (SELECT customer_id, NTILE(4) OVER (ORDER BY ROUND(delivered_revenue, 2) DESC, customer_id) AS tier
      FROM v WHERE delivered_revenue IS NOT NULL)
SELECT v.*, CAST(t.tier AS INTEGER) AS tier FROM v LEFT JOIN t ON v.customer_id = t.customer_id
"""


def bought_together(spark: SparkSession, data_dir: str, one_in: int = 10_000) -> DataFrame:
    """Pairs of products that customers buy in the same order, and how much more often than by chance."""
    return sales.bought_together(
        read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "products"), one_in
    )


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE quantity > 0 AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, COUNT(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets * n.n / (CAST(sa.c AS DOUBLE) * sb.c) AS lift
FROM p CROSS JOIN n JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
WHERE baskets * 10000 >= n.n
"""


# --------------------------------------------------------------------------
# SQL text


# The statement the SQL job runs: order count and revenue per status.
STATUS_REVENUE_QUERY = """
SELECT status, COUNT(*) AS order_count, SUM(total_amount) AS total_revenue
FROM shop_orders GROUP BY status ORDER BY total_revenue DESC
"""


def sql_query(spark: SparkSession, data_dir: str, query: str = STATUS_REVENUE_QUERY) -> DataFrame:
    """Run SQL text over the stored tables it names, each visible under its own name."""
    named = [name for name in RETAIL_TABLES if re.search(rf"\b{name}\b", query, re.IGNORECASE)]
    return run_sql(spark, query, read_tables(spark, data_dir, *named))


SQL_QUERY_SQL = REVENUE_BY_STATUS_SQL


# What the saved report holds by default: units and revenue per state and category.
STATE_CATEGORY_QUERY = """
SELECT c.state, p.category, COUNT(*) AS order_lines, SUM(i.quantity) AS units, SUM(i.quantity * i.unit_price) AS gross_revenue
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
JOIN order_items i ON i.order_id = o.order_id JOIN products p ON p.product_id = i.product_id
WHERE o.status = 'Delivered' GROUP BY c.state, p.category
"""


def save_sql_report(
    spark: SparkSession, data_dir: str, query: str = STATE_CATEGORY_QUERY, output: str | None = None
) -> DataFrame:
    """Run SQL text over the stored tables and keep its result at ``output``.

    A later run replaces the result there; ``current_output(spark, output,
    "rows")`` gives its folder to any process. Returns the saved rows.
    """
    return publish_rows(sql_query(spark, data_dir, query), output or output_location(spark, "sql_report"))


SAVE_SQL_REPORT_SQL = STATE_CATEGORY_QUERY
