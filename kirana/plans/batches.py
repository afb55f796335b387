"""Jobs that check and apply incoming order batches.

Every job takes ``(spark, data_dir)`` and reads the stored tables and the
incoming batches below ``data_dir``. Stored tables are never modified:
changes are committed as new versions in a ``TableStore`` below the
session's shared checkpoint folder (or ``state_dir`` when given, which also
lets a stopped run resume).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators import batches as ops
from kirana.session import work_dir
from kirana.sources.outputs import output_location
from kirana.sources.store import ARRIVAL_DAY, Part, TableStore
from kirana.sources.tables import read_table, table_path

STORED = ("shop_orders", "order_items", "products", "customers")
ORDER_ROWS = ("batch_id", "received_at", "order_id", "customer_id", "order_date", "status", "total_amount")
LINE_ROWS = ("batch_id", "received_at", "item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct")

BATCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("applied", T.BooleanType()),
        T.StructField("failed_rules", T.ArrayType(T.StringType())),
        T.StructField("orders_added", T.LongType()),
        T.StructField("lines_added", T.LongType()),
        T.StructField("products_changed", T.LongType()),
    ]
)


def _store(spark: SparkSession, data_dir: str, state_dir: str | None, job: str) -> TableStore:
    root = state_dir or work_dir(spark, job)
    return TableStore(spark, root, {name: table_path(data_dir, name) for name in STORED})


def _prepare(store: TableStore, batches: DataFrame, lines: DataFrame) -> ops.Prepared:
    return ops.prepare(
        batches,
        lines,
        store.read("shop_orders"),
        store.read("order_items"),
        store.read("products"),
        store.read("customers"),
    )


def _incoming(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_batches"), read_table(spark, data_dir, "batch_lines")


def first_deliveries(batches: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """The first delivery (earliest ``received_at`` over order and line rows) of every batch."""
    keys = batches.select(*ops.KEY)
    if lines is not None:
        keys = keys.unionByName(lines.select(*ops.KEY))
    return keys.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))


def _delivery_rows(df: DataFrame, batch_id: int, received_at) -> DataFrame:
    return df.where((F.col("batch_id") == F.lit(batch_id)) & (F.col("received_at") == ops.wall_clock(received_at)))


def _first_delivery_of(batches: DataFrame, batch_id: int):
    return batches.where(F.col("batch_id") == F.lit(batch_id)).agg(F.min("received_at")).first()[0]


# --------------------------------------------------------------------------
# Checking


def report_columns(report: DataFrame, *columns: str) -> DataFrame:
    """Delivery key and ``columns``, with ``received_at`` as a session-zone timestamp."""
    return report.select("batch_id", F.col("received_at").cast("timestamp").alias("received_at"), *columns)


def batch_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery checked alone against the stored tables, none applied."""
    batches, lines = _incoming(spark, data_dir)
    prep = ops.prepare(batches, lines, *[read_table(spark, data_dir, n) for n in STORED])
    return report_columns(ops.static_report(prep), "valid", "failed_rules")


def first_valid_batch(spark: SparkSession, data_dir: str) -> int | None:
    """Smallest batch id whose first delivery breaks no rule."""
    batches, lines = _incoming(spark, data_dir)
    firsts = first_deliveries(batches, lines)
    prep = ops.prepare(
        batches.join(firsts, ops.KEY, "left_semi"),
        lines.join(firsts, ops.KEY, "left_semi"),
        *[read_table(spark, data_dir, n) for n in STORED],
    )
    return ops.static_report(prep).where("valid").agg(F.min("batch_id")).first()[0]


def first_batch_with_zero_quantity(spark: SparkSession, data_dir: str) -> int | None:
    """Smallest batch id whose first delivery holds a line of quantity 0."""
    batches, lines = _incoming(spark, data_dir)
    firsts = first_deliveries(batches, lines)
    zero = lines.where(F.col("quantity") == 0).join(firsts, ops.KEY, "left_semi")
    return zero.agg(F.min("batch_id")).first()[0]


# --------------------------------------------------------------------------
# One delivery


def process_delivery(
    spark: SparkSession, data_dir: str, batch_id: int, state_dir: str | None = None
) -> DataFrame:
    """Check the first delivery of ``batch_id`` and apply it all or nothing.

    Every rule is checked before anything is written. When the delivery
    passes, the new orders, new lines and lowered stock are written and
    committed together as one new version; the new orders are then read
    back by key. On failure nothing is written and every table stays as it
    was. Returns one row: batch_id, applied, failed_rules, orders_added,
    lines_added, products_changed.
    """
    store = _store(spark, data_dir, state_dir, "order_batch")
    batches, lines = _incoming(spark, data_dir)
    received_at = _first_delivery_of(batches.select(*ops.KEY).unionByName(lines.select(*ops.KEY)), batch_id)
    if received_at is None:
        raise ValueError(f"no incoming batch has the id {batch_id}")
    b = _delivery_rows(batches, batch_id, received_at)
    ls = _delivery_rows(lines, batch_id, received_at)
    rules = list(ops.static_report(_prepare(store, b, ls)).first()["failed_rules"])
    if rules:
        return spark.createDataFrame([(batch_id, False, rules, 0, 0, 0)], BATCH_RESULT_SCHEMA)
    key = b.select(*ops.KEY).distinct()
    products = store.read("products")
    taken = ops.units_taken(ls, key)
    store.commit(
        appended={"shop_orders": ops.applied_orders(b, key), "order_items": ops.applied_lines(ls, key, store.read("order_items"))},
        replaced={"products": ops.lower_stock(products, taken)},
        tag=f"batch {batch_id}",
    )
    new_orders = store.read("shop_orders").join(b.select("order_id"), "order_id", "left_semi")
    orders_added = new_orders.count()
    lines_added = store.read("order_items").join(ls.select("item_id"), "item_id", "left_semi").count()
    changed = taken.join(products.select("product_id"), "product_id", "left_semi").count()
    return spark.createDataFrame(
        [(batch_id, True, [], orders_added, lines_added, changed)], BATCH_RESULT_SCHEMA
    )


def apply_order_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Apply one incoming batch all or nothing; by default the first batch that passes every rule.

    No row when no batch qualifies.
    """
    if batch_id is None:
        batch_id = first_valid_batch(spark, data_dir)
    if batch_id is None:
        return spark.createDataFrame([], BATCH_RESULT_SCHEMA)
    return process_delivery(spark, data_dir, batch_id)


def reject_order_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Refuse a batch that breaks a rule; by default the first batch holding a zero quantity.

    No row when no batch qualifies.
    """
    if batch_id is None:
        batch_id = first_batch_with_zero_quantity(spark, data_dir)
    if batch_id is None:
        return spark.createDataFrame([], BATCH_RESULT_SCHEMA)
    return process_delivery(spark, data_dir, batch_id)


def append_rows(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Append the orders of one batch's first delivery to the stored orders.

    Nothing is checked or removed. The rows are committed as an appended
    part of the orders table and the new version is returned.
    """
    batches, _ = _incoming(spark, data_dir)
    if batch_id is None:
        batch_id = batches.agg(F.min("batch_id")).first()[0]
    received_at = _first_delivery_of(batches, batch_id)
    store = _store(spark, data_dir, None, "append_rows")
    rows = _delivery_rows(batches, batch_id, received_at).select(
        "order_id", "customer_id", "order_date", "status", "total_amount"
    )
    store.commit(appended={"shop_orders": rows}, tag=f"append batch {batch_id}")
    return store.read("shop_orders")


APPEND_ROWS_SQL = """
WITH b AS (SELECT * FROM order_batches WHERE batch_id = (SELECT MIN(batch_id) FROM order_batches)),
first AS (SELECT * FROM b WHERE received_at = (SELECT MIN(received_at) FROM b))
SELECT order_id, customer_id, order_date, status, total_amount FROM shop_orders
UNION ALL
SELECT order_id, customer_id, order_date, status, total_amount FROM first
"""


def update_by_key(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Products with stock lowered by the quantities of one batch's first delivery.

    By default the batch with the smallest id among the lines. A batch without
    lines changes no product.
    """
    products, lines = read_table(spark, data_dir, "products"), read_table(spark, data_dir, "batch_lines")
    if batch_id is None:
        batch_id = lines.agg(F.min("batch_id")).first()[0]
    received_at = _first_delivery_of(lines, batch_id)
    if received_at is None:
        return products
    taken = _delivery_rows(lines, batch_id, received_at).groupBy("product_id")
    return ops.lower_stock(products, taken.agg(F.sum("quantity").alias("units_taken")))


UPDATE_BY_KEY_SQL = """
WITH l AS (SELECT * FROM batch_lines WHERE batch_id = (SELECT MIN(batch_id) FROM batch_lines)),
first AS (SELECT * FROM l WHERE received_at = (SELECT MIN(received_at) FROM l)),
taken AS (SELECT product_id, SUM(quantity) AS q FROM first GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.brand, p.unit_price,
       p.stock_qty - COALESCE(t.q, 0) AS stock_qty
FROM products p LEFT JOIN taken t ON p.product_id = t.product_id
"""

# --------------------------------------------------------------------------
# Every delivery in arrival order


def apply_deliveries(store: TableStore, orders: DataFrame, lines: DataFrame, tag: str, epoch: int | None = None) -> None:
    """Decide newly arrived rows, each delivery all or nothing, and commit the result.

    Tables that grow are kept in one folder per day of arrival. The days from
    the first new arrival on are decided again with the new rows, against the
    tables without those days, and written anew. Earlier days, and rows that
    other jobs added, are not written again.
    """
    keys = orders.select("received_at").unionByName(lines.select("received_at"))
    first = str(keys.agg(F.to_date(F.min("received_at"))).first()[0])

    def reopened(part: Part) -> bool:
        return part.day is not None and part.day >= first

    parts, products = store.parts(), store.read("products")
    state = {name: store.read_parts([p for p in parts[name] if not reopened(p)]) for name in STORED}
    again = {
        name: store.read_parts(days)
        for name in ("incoming_orders", "incoming_lines", "delivery_report")
        if (days := [p for p in parts.get(name, []) if reopened(p)])
    }
    if "incoming_lines" in again:
        applied = again["delivery_report"].where("applied").select(*ops.KEY)
        returned = ops.units_taken(again["incoming_lines"], applied)
        products = ops.lower_stock(products, returned.withColumn("units_taken", -F.col("units_taken")))
        lines = again["incoming_lines"].unionByName(lines)
    if "incoming_orders" in again:
        orders = again["incoming_orders"].unionByName(orders)
    prep = ops.prepare(orders, lines, state["shop_orders"], state["order_items"], products, state["customers"])
    report = ops.apply_in_arrival_order(prep).report
    applied = report.where("applied").select(*ops.KEY)
    orders, lines, report = (rows.withColumn(ARRIVAL_DAY, F.to_date("received_at")) for rows in (orders, lines, report))
    store.commit(
        by_day={
            "incoming_orders": orders,
            "incoming_lines": lines,
            "shop_orders": ops.applied_orders(orders, applied, ARRIVAL_DAY),
            "order_items": ops.applied_lines(lines, applied, state["order_items"], ARRIVAL_DAY),
            "delivery_report": report,
        },
        replaced={"products": ops.lower_stock(products, ops.units_taken(lines, applied))},
        tag=tag,
        instead_of=reopened,
        epoch=epoch,
    )


def rows_not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of new deliveries, and those that decided deliveries have gained since.

    Only deliveries with more rows than stored are compared row by row.
    """
    counts = rows.groupBy(*ops.KEY).agg(F.count("*").alias("landed"))
    known = stored.groupBy(*ops.KEY).agg(F.count("*").alias("known"))
    grown = counts.join(known, ops.KEY, "left").where(F.col("landed") > F.coalesce("known", F.lit(0))).select(*ops.KEY)
    return rows.join(grown, ops.KEY, "left_semi").select(*rows.columns).exceptAll(
        stored.join(grown, ops.KEY, "left_semi").select(*rows.columns)
    )


def apply_all_deliveries(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> TableStore:
    """Apply every delivery in arrival order, each all or nothing; return the store.

    Run again with the same ``state_dir``, the job takes the rows that are not
    stored yet, so no delivery is applied twice or skipped: not after a stop, and
    not when more have landed since. A delivery that gained rows is decided again.
    """
    store = _store(spark, data_dir, state_dir, "order_batches")
    orders, lines = (rows.select(*columns) for rows, columns in zip(_incoming(spark, data_dir), (ORDER_ROWS, LINE_ROWS)))
    if "delivery_report" in store.parts():
        orders = rows_not_stored(orders, store.read("incoming_orders"))
        lines = rows_not_stored(lines, store.read("incoming_lines"))
        if orders.isEmpty() and lines.isEmpty():
            return store
    apply_deliveries(store, orders, lines, "deliveries")
    return store


def apply_order_batches(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every delivery with whether it was applied and the rules it broke.

    With ``state_dir``, where the changed tables are kept, a later run goes on
    from there.
    """
    store = apply_all_deliveries(spark, data_dir, state_dir)
    return report_columns(store.read("delivery_report"), "applied", "failed_rules")


def stock_after_batches(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Product stock before and after every delivery has been applied in arrival order."""
    store = apply_all_deliveries(spark, data_dir, state_dir)
    before = read_table(spark, data_dir, "products").select("product_id", F.col("stock_qty").alias("stock_before"))
    after = store.read("products").select("product_id", F.col("stock_qty").alias("stock_after"))
    applied = store.read("delivery_report").where("applied").select(*ops.KEY)
    taken = ops.units_taken(store.read("incoming_lines"), applied)
    return (
        before.join(after, "product_id", "inner")
        .join(taken, "product_id", "left")
        .select(
            "product_id",
            "stock_before",
            "stock_after",
            F.coalesce(F.col("units_taken"), F.lit(0)).cast("bigint").alias("units_taken"),
        )
    )


def batch_rule_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Deliveries that broke each rule, per day of arrival, when applied in arrival order."""
    report = apply_all_deliveries(spark, data_dir, state_dir).read("delivery_report")
    broken = report.select(F.explode("failed_rules").alias("rule"), F.to_date("received_at").alias("day"))
    return broken.groupBy("rule", "day").agg(F.count("*").alias("deliveries"))


def product_stock_alerts(
    spark: SparkSession, data_dir: str, reorder_level: int = 200, state_dir: str | None = None
) -> DataFrame:
    """Products at or below the reorder level once every delivery is applied, with units sold a day.

    The days run from the first to the last order date among the deliveries.
    """
    stock = stock_after_batches(spark, data_dir, state_dir).where(F.col("stock_after") <= reorder_level)
    days = F.datediff(F.max("order_date"), F.min("order_date")) + 1
    days = read_table(spark, data_dir, "order_batches").agg(days).first()[0]
    return stock.join(read_table(spark, data_dir, "products").select("product_id", "product_name"), "product_id").select(
        "product_id",
        "product_name",
        "stock_after",
        F.col("units_taken").alias("units_sold"),
        (F.col("units_taken") / F.lit(days)).cast("double").alias("units_per_day"),
    )


# --------------------------------------------------------------------------
# New orders


def build_order_batch(
    carts: DataFrame,
    cart_lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    today: dt.date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Turn carts into new orders, ready to be applied as batches.

    ``carts`` has batch_id, order_id and customer_id, ``cart_lines`` batch_id,
    order_id, item_id, product_id and quantity. New orders are pending, dated
    ``today`` (the current UTC date when None) and priced from the catalogue. A
    cart that breaks a rule is refused whole. The location ``output`` then holds
    ``order_batches``, ``batch_lines`` and ``refused_carts`` with the reasons,
    replacing the ones before. Returns the new orders.
    """
    spark = carts.sparkSession
    store = TableStore(spark, output or output_location(spark, "new_orders"), {})
    today = today or dt.datetime.now(dt.timezone.utc).date()
    judged, priced = ops.priced_carts(carts, cart_lines, products, customers)
    accepted, sent = F.size("reasons") == 0, F.lit(today).cast("timestamp_ntz").alias("received_at")
    orders = judged.where(accepted).select(
        "batch_id", "order_id", "customer_id", F.lit(today).alias("order_date"), F.lit("Pending").alias("status"), "total_amount", sent
    )
    lines = priced.join(judged.where(accepted).select("batch_id", "order_id"), ["batch_id", "order_id"], "left_semi").select(
        "batch_id", "item_id", "order_id", "product_id", "quantity", "unit_price", F.lit(0.0).alias("discount_pct"), sent
    )
    refused = judged.where(~accepted).select("batch_id", "order_id", "customer_id", "reasons")
    store.commit(replaced={"order_batches": orders, "batch_lines": lines, "refused_carts": refused}, tag="new orders")
    return store.read("order_batches").drop("received_at")
