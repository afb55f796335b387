"""Data-quality and schema jobs over the four sales tables.

Every job takes ``(spark, data_dir)``. The declared tables are read from
their stored names (``orders`` is stored as ``shop_orders``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import clean, quality
from kirana.session import cut_lineage, work_dir
from kirana.sources.outputs import output_location
from kirana.sources.schema import ORDER_ITEMS, ORDER_STATUSES, PRODUCTS, SALES_SPECS, STORED_AS, conform
from kirana.sources.store import TableStore
from kirana.sources.tables import read_table


def sales_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four declared sales tables, keyed by declared name."""
    return {name: read_table(spark, data_dir, stored) for name, stored in STORED_AS.items()}


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that repeat or are null in the four sales tables."""
    return quality.primary_key_report(sales_tables(spark, data_dir), SALES_SPECS)


CHECK_PRIMARY_KEY_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, COUNT(*) AS occurrences FROM customers
  GROUP BY customer_id HAVING COUNT(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'products', product_id, COUNT(*) FROM products
  GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'shop_orders', order_id, COUNT(*) FROM shop_orders
  GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'order_items', item_id, COUNT(*) FROM order_items
  GROUP BY item_id HAVING COUNT(*) > 1 OR item_id IS NULL
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer emails used by more than one customer row."""
    return quality.shared_values(read_table(spark, data_dir, "customers").select("email"), "email")


CHECK_UNIQUE_SQL = """
SELECT email, COUNT(*) AS occurrences FROM customers
WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
"""


def email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails shared by several customers once case and surrounding space are ignored."""
    customers = read_table(spark, data_dir, "customers")
    return quality.folded_collisions(customers, "customer_id", "email")


EMAIL_COLLISIONS_SQL = """
SELECT lower(regexp_replace(email, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS email,
       COUNT(DISTINCT customer_id) AS holders, COUNT(DISTINCT email) AS spellings
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1
"""


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer register with spacing, state case and email case made consistent."""
    return clean.clean_customers(read_table(spark, data_dir, "customers"))


_STRIP = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, {_STRIP.format(c="first_name")} AS first_name, {_STRIP.format(c="last_name")} AS last_name,
       lower({_STRIP.format(c="email")}) AS email, {_STRIP.format(c="city")} AS city,
       array_to_string(list_transform(string_split(lower({_STRIP.format(c="state")}), ' '),
                                      lambda w: upper(w[1:1]) || w[2:]), ' ') AS state,
       join_date, is_premium
FROM customers
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the nineteen required columns."""
    return quality.not_null_report(sales_tables(spark, data_dir), SALES_SPECS)


def _not_null_sql() -> str:
    parts = []
    for spec in SALES_SPECS:
        table = STORED_AS[spec.name]
        for c in spec.required:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each of the six declared value bounds."""
    return quality.range_violations(sales_tables(spark, data_dir), SALES_SPECS)


CHECK_RANGE_SQL = """
SELECT 'products.unit_price > 0' AS rule, COUNT(*) FILTER (WHERE unit_price <= 0) AS violations FROM products
UNION ALL SELECT 'products.stock_qty >= 0', COUNT(*) FILTER (WHERE stock_qty < 0) FROM products
UNION ALL SELECT 'shop_orders.total_amount >= 0', COUNT(*) FILTER (WHERE total_amount < 0) FROM shop_orders
UNION ALL SELECT 'order_items.quantity > 0', COUNT(*) FILTER (WHERE quantity <= 0) FROM order_items
UNION ALL SELECT 'order_items.unit_price > 0', COUNT(*) FILTER (WHERE unit_price <= 0) FROM order_items
UNION ALL SELECT 'order_items.discount_pct from 0 to 100 inclusive',
                 COUNT(*) FILTER (WHERE discount_pct < 0 OR discount_pct > 100) FROM order_items
"""


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses outside the four allowed values."""
    return quality.domain_violations(read_table(spark, data_dir, "shop_orders"), "status", ORDER_STATUSES)


CHECK_DOMAIN_SQL = """
SELECT status, COUNT(*) AS rows FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
GROUP BY status
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys without a parent row over the three declared links."""
    return quality.foreign_key_report(sales_tables(spark, data_dir), SALES_SPECS)


CHECK_FOREIGN_KEY_SQL = """
SELECT 'shop_orders.customer_id' AS link, customer_id AS child_key, COUNT(*) AS rows FROM shop_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'order_items.order_id', order_id, COUNT(*) FROM order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
GROUP BY order_id
UNION ALL
SELECT 'order_items.product_id', product_id, COUNT(*) FROM order_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
GROUP BY product_id
"""


def validate_sales_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report over every rule of the four sales tables, zero counts included."""
    return quality.validation_report(sales_tables(spark, data_dir), SALES_SPECS)


def _validate_sql() -> str:
    parts = []
    for spec in SALES_SPECS:
        t = STORED_AS[spec.name]
        parts.append(
            f"SELECT 'primary_key' AS rule, '{t}' AS table_name, '{spec.key}' AS column_name, "
            f"CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations FROM "
            f"(SELECT COUNT(*) AS n FROM {t} GROUP BY {spec.key} HAVING COUNT(*) > 1 OR {spec.key} IS NULL)"
        )
        for c in spec.unique:
            parts.append(
                f"SELECT 'unique', '{t}', '{c}', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM "
                f"(SELECT COUNT(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"
            )
        for c in spec.required:
            parts.append(f"SELECT 'not_null', '{t}', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {t}")
        for b in spec.bounds:
            cond = []
            if b.low is not None:
                cond.append(f"{b.column} {'<' if b.low_inclusive else '<='} {b.low}")
            if b.high is not None:
                cond.append(f"{b.column} {'>' if b.high_inclusive else '>='} {b.high}")
            parts.append(f"SELECT 'range', '{t}', '{b.column}', COUNT(*) FILTER (WHERE {' OR '.join(cond)}) FROM {t}")
        for c, allowed in spec.domains.items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(
                f"SELECT 'domain', '{t}', '{c}', COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values})) "
                f"FROM {t}"
            )
        for link in spec.links:
            p = STORED_AS[link.parent_table]
            parts.append(
                f"SELECT 'foreign_key', '{t}', '{link.column}', COUNT(*) FROM {t} x WHERE {link.column} IS NOT NULL "
                f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{link.parent_column} = x.{link.column})"
            )
    return "\nUNION ALL\n".join(parts)


VALIDATE_SALES_TABLES_SQL = _validate_sql()


def gate_write(candidate: DataFrame, report: DataFrame, path: str) -> DataFrame:
    """Write ``candidate`` as Parquet at ``path`` only when ``report`` has no violation.

    The report is small (one row per rule) and is computed once, so that the
    decision and the returned rows agree. Returns it with ``accepted`` on every row.
    """
    report = report.sparkSession.createDataFrame(report.collect(), report.schema)
    total = report.agg(F.sum("violations")).first()[0] or 0
    accepted = total == 0
    if accepted:
        candidate.write.mode("errorifexists").parquet(path)
    return report.withColumn("accepted", F.lit(accepted))


def reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate a write of the product rows: report every broken rule, write only when none is."""
    candidate = read_table(spark, data_dir, "products")
    spec_rules = quality.validation_report({"products": candidate}, (PRODUCTS,))
    report = spec_rules.select("rule", "column_name", "violations")
    return gate_write(conform(candidate, PRODUCTS), report, work_dir(spark, "reject_invalid"))


REJECT_INVALID_SQL = """
WITH r AS (
  SELECT 'primary_key' AS rule, 'product_id' AS column_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations
  FROM (SELECT COUNT(*) AS n FROM products GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL)
  UNION ALL SELECT 'not_null', 'product_name', COUNT(*) FILTER (WHERE product_name IS NULL) FROM products
  UNION ALL SELECT 'not_null', 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM products
  UNION ALL SELECT 'not_null', 'brand', COUNT(*) FILTER (WHERE brand IS NULL) FROM products
  UNION ALL SELECT 'not_null', 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM products
  UNION ALL SELECT 'not_null', 'stock_qty', COUNT(*) FILTER (WHERE stock_qty IS NULL) FROM products
  UNION ALL SELECT 'range', 'unit_price', COUNT(*) FILTER (WHERE unit_price <= 0) FROM products
  UNION ALL SELECT 'range', 'stock_qty', COUNT(*) FILTER (WHERE stock_qty < 0) FROM products
)
SELECT rule, column_name, violations, (SELECT SUM(violations) = 0 FROM r) AS accepted FROM r
"""

# --------------------------------------------------------------------------
# Schemas


def table_define(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order lines conformed to the declared order_items schema."""
    return conform(read_table(spark, data_dir, "order_items"), ORDER_ITEMS)


TABLE_DEFINE_SQL = """
SELECT CAST(item_id AS BIGINT) AS item_id, CAST(order_id AS BIGINT) AS order_id,
       CAST(product_id AS BIGINT) AS product_id, CAST(quantity AS BIGINT) AS quantity,
       CAST(unit_price AS DOUBLE) AS unit_price, CAST(discount_pct AS DOUBLE) AS discount_pct
FROM order_items
"""


def load_sales_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Conform the four sales tables to their declarations and write them as Parquet.

    Together they replace the four tables before at ``output``. Returns one row
    per table with the number of rows written, counted from the written files.
    """
    store = TableStore(spark, output or output_location(spark, "sales_tables"), {})
    tables = {spec.name: conform(read_table(spark, data_dir, STORED_AS[spec.name]), spec) for spec in SALES_SPECS}
    store.commit(replaced=tables, tag="load")
    counts = [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in tables
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


LOAD_SALES_TABLES_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
"""


def store_judged(store: TableStore, judged: dict[str, DataFrame], tag: str) -> DataFrame:
    """Commit valid rows and, apart from them, invalid ones; return the keys of the invalid."""
    valid = F.size("failed_rules") == 0
    tables = {}
    for name, rows in judged.items():
        tables[STORED_AS[name]] = rows.where(valid).drop("failed_rules")
        tables[f"{STORED_AS[name]}_quarantine"] = rows.where(~valid)
    store.commit(replaced=tables, tag=tag)
    reports = [quality.quarantined_keys(store.read(f"{STORED_AS[s.name]}_quarantine"), s) for s in SALES_SPECS]
    return reduce(DataFrame.unionByName, reports)


def load_valid_sales_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the valid rows of the four sales tables and set the others aside.

    Each table at ``output`` holds its valid distinct rows, and ``<table>_quarantine``
    the invalid ones with the rules they break; all eight are replaced together.
    Returns one row per table and key with an invalid row.
    """
    store = TableStore(spark, output or output_location(spark, "valid_sales_tables"), {})
    judged = quality.with_broken_rules(sales_tables(spark, data_dir), SALES_SPECS)
    return store_judged(store, judged, "load valid")


LOAD_VALID_SALES_TABLES_SQL = """
WITH c0 AS (SELECT DISTINCT * FROM customers), p0 AS (SELECT DISTINCT * FROM products),
o0 AS (SELECT DISTINCT * FROM shop_orders), i0 AS (SELECT DISTINCT * FROM order_items),
c AS (
  SELECT customer_id AS key, [
    CASE WHEN COUNT(*) OVER (PARTITION BY customer_id) > 1 THEN 'primary_key' END,
    CASE WHEN email IN (SELECT email FROM c0 GROUP BY email HAVING COUNT(DISTINCT customer_id) > 1) THEN 'unique' END,
    CASE WHEN customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR city IS NULL
           OR state IS NULL OR join_date IS NULL THEN 'not_null' END] AS found FROM c0),
p AS (
  SELECT product_id AS key, [
    CASE WHEN COUNT(*) OVER (PARTITION BY product_id) > 1 THEN 'primary_key' END,
    CASE WHEN product_id IS NULL OR product_name IS NULL OR category IS NULL OR brand IS NULL
           OR unit_price IS NULL OR stock_qty IS NULL THEN 'not_null' END,
    CASE WHEN unit_price <= 0 OR stock_qty < 0 THEN 'range' END] AS found FROM p0),
o AS (
  SELECT order_id AS key, [
    CASE WHEN COUNT(*) OVER (PARTITION BY order_id) > 1 THEN 'primary_key' END,
    CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL
           OR total_amount IS NULL THEN 'not_null' END,
    CASE WHEN total_amount < 0 THEN 'range' END,
    CASE WHEN status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') THEN 'domain' END,
    CASE WHEN customer_id NOT IN (SELECT key FROM c WHERE list_count(found) = 0) THEN 'foreign_key' END] AS found FROM o0),
i AS (
  SELECT item_id AS key, [
    CASE WHEN COUNT(*) OVER (PARTITION BY item_id) > 1 THEN 'primary_key' END,
    CASE WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR line_no IS NULL OR quantity IS NULL
           OR unit_price IS NULL THEN 'not_null' END,
    CASE WHEN quantity <= 0 OR unit_price <= 0 OR discount_pct < 0 OR discount_pct > 100 THEN 'range' END,
    CASE WHEN order_id NOT IN (SELECT key FROM o WHERE list_count(found) = 0)
           OR product_id NOT IN (SELECT key FROM p WHERE list_count(found) = 0) THEN 'foreign_key' END] AS found FROM i0),
a AS (SELECT 'customers' AS table_name, * FROM c UNION ALL SELECT 'products', * FROM p
      UNION ALL SELECT 'shop_orders', * FROM o UNION ALL SELECT 'order_items', * FROM i)
SELECT table_name, key, list_sort(list_distinct(flatten(list(found)))) AS failed_rules, COUNT(*) AS versions
FROM a WHERE list_count(found) > 0 GROUP BY table_name, key
"""


def repair_sales_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Repair the text of the sales tables, store what is valid then, and report what the repair changed.

    ``output`` holds the same eight tables as for ``load_valid_sales_tables``,
    with repaired text. Returns one row per table and key that has an invalid row
    only before the repair (``valid`` is true) or only after it.
    """
    store = TableStore(spark, output or output_location(spark, "repaired_sales_tables"), {})
    before: dict[str, DataFrame] = {}
    after: dict[str, DataFrame] = {}
    for spec in SALES_SPECS:
        given = read_table(spark, data_dir, STORED_AS[spec.name])
        repaired = clean.repair_text(given, spec.domains)
        if repaired is given:  # no text: only the parents' validity may differ
            before[spec.name], after[spec.name] = quality.judge_rows(given, spec, before, after)
        else:
            (before[spec.name],) = quality.judge_rows(given, spec, before)
            (after[spec.name],) = quality.judge_rows(repaired, spec, after)
    left = store_judged(store, after, "repair")
    invalid = F.size("failed_rules") > 0
    found = reduce(DataFrame.unionByName, [quality.quarantined_keys(before[s.name].where(invalid), s) for s in SALES_SPECS])
    both = found.withColumn("valid", F.lit(True)).unionByName(left.withColumn("valid", F.lit(False)))
    changed = both.groupBy("table_name", "key").agg(
        F.count("*").alias("checks"), F.first("valid").alias("valid"), F.first("failed_rules").alias("failed_rules")
    )
    return changed.where("checks = 1").drop("checks")


_STRIPPED_SQL = "regexp_replace({0}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS {0}"


def _stripped_sql(*columns: str) -> str:
    return ", ".join(_STRIPPED_SQL.format(c) for c in columns)


REPAIR_SALES_TABLES_SQL = f"""
WITH before AS (SELECT * FROM ({LOAD_VALID_SALES_TABLES_SQL})),
after AS (
  WITH customers AS (SELECT * REPLACE (lower(email) AS email) FROM
         (SELECT * REPLACE ({_stripped_sql("first_name", "last_name", "email", "city", "state")}) FROM main.customers)),
  products AS (SELECT * REPLACE ({_stripped_sql("product_name", "category", "brand")}) FROM main.products),
  shop_orders AS (SELECT * REPLACE (CASE lower(status) WHEN 'pending' THEN 'Pending' WHEN 'shipped' THEN 'Shipped'
         WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' ELSE status END AS status) FROM
         (SELECT * REPLACE ({_stripped_sql("status")}) FROM main.shop_orders))
  SELECT * FROM ({LOAD_VALID_SALES_TABLES_SQL}))
SELECT table_name, key, true AS valid, failed_rules FROM before ANTI JOIN after USING (table_name, key)
UNION ALL
SELECT table_name, key, false, failed_rules FROM after ANTI JOIN before USING (table_name, key)
"""


def merge_duplicate_customers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge customers who registered one email several times, and move their orders.

    ``output`` then holds the merged ``customers`` and all ``shop_orders``, each
    order under the account that was kept. Returns one row per person with the
    ids merged into theirs and the number of their orders.
    """
    store = TableStore(spark, output or output_location(spark, "merged_customers"), {})
    customers, orders = read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "shop_orders")
    duplicates = cut_lineage(clean.duplicate_customers(customers))
    merged, moved = clean.merge_customers(customers, duplicates), clean.move_orders(orders, duplicates)
    store.commit(replaced={"customers": merged, "shop_orders": moved}, tag="merge customers")
    gone = duplicates.where("customer_id != kept_id").groupBy(F.col("kept_id").alias("customer_id"))
    placed = store.read("shop_orders").select("customer_id", "order_id").distinct().groupBy("customer_id")
    people = store.read("customers").select("customer_id", "email")
    return (
        people.join(gone.agg(F.array_sort(F.collect_set("customer_id")).alias("merged_ids")), "customer_id", "left")
        .join(placed.agg(F.count("*").alias("orders")), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
            "email",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        )
    )


MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH e AS (SELECT customer_id, NULLIF(lower(email), '') AS email FROM (SELECT customer_id, {_stripped_sql("email")} FROM customers)),
k AS (SELECT customer_id, email, CASE WHEN email IS NULL THEN customer_id ELSE MIN(customer_id) OVER (PARTITION BY email) END AS kept FROM e),
o AS (SELECT kept, COUNT(DISTINCT order_id) AS orders FROM shop_orders JOIN k USING (customer_id) GROUP BY kept)
SELECT k.kept AS customer_id, COALESCE(list(k.customer_id ORDER BY k.customer_id) FILTER (WHERE k.customer_id <> k.kept), []) AS merged_ids,
       ANY_VALUE(k.email) AS email, COALESCE(ANY_VALUE(o.orders), 0) AS orders
FROM k LEFT JOIN o USING (kept) GROUP BY k.kept
"""
