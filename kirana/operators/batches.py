"""Incoming order batches: validate deliveries and apply them all or nothing.

A *delivery* is the rows of ``order_batches`` and ``batch_lines`` sharing
``batch_id`` and ``received_at``; a batch sent twice is two deliveries.
Deliveries are taken in arrival order: ``received_at``, ties by ``batch_id``.

Rules a delivery must pass (rule names as reported):

* ``order_key``  - an order id is null, repeated in the delivery, or stored;
* ``customer``   - an order's customer is unknown;
* ``status``     - a status is null or not exactly one of the four allowed;
* ``total``      - a total is null or negative;
* ``line_order`` - a line's order is neither in the delivery nor stored;
* ``product``    - a line's product is unknown;
* ``quantity``   - a quantity is null or not above 0;
* ``price``      - a line price is null or not above 0;
* ``discount``   - a discount lies outside 0 to 100 (null passes);
* ``line_key``   - an item id is repeated in the delivery or stored;
* ``stock``      - a known product's stock is null or below the delivery's
  summed quantity of it.

Checking each delivery alone against the stored tables is one set of joins
and aggregations (``prepare``). Applying deliveries in arrival order is
a fold: whether a delivery applies depends on which earlier ones did (their
orders and items become "stored", their quantities lower the stock). The
fold is computed as a fixed point over all deliveries at once:

    applied_0     = deliveries passing every rule against the stored tables
    applied_(k+1) = deliveries passing every rule against the stored tables
                    plus the effects of the earlier deliveries in applied_k

Each delivery's decision depends only on earlier decisions, so after a round
every delivery up to and including the first one whose decision changed is
final; the rounds therefore reach the sequential answer exactly, in at most
one round per delivery and, in practice, a handful: a decision changes only
when an earlier one did, and such chains are short - a re-sent batch meets
its first copy, and once a product runs short only the few units left can
change later decisions, for all products in the same round. Each round is a few
joins and aggregations over the deliveries (never over the stored tables)
and its result is checkpointed, so lineage stays short and a lost executor
costs one round at most.

The stock rule needs, for every delivery and product, the quantity taken by
earlier applied deliveries: a running sum per product in arrival order. It
is computed as a parallel prefix sum over range partitions of (product,
arrival) - per-slice totals summed over earlier slices, plus a running sum
within the slice - so that a product sold in a third of all lines never
puts all its deliveries into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, keys_of, present_keys
from kirana.session import cut_lineage
from kirana.sources.schema import ORDER_STATUSES

KEY = ["batch_id", "received_at"]

# Rule names, in the order reports list them (ascending).
RULES = (
    "customer",
    "discount",
    "line_key",
    "line_order",
    "order_key",
    "price",
    "product",
    "quantity",
    "status",
    "stock",
    "total",
)

_ORDER_COLS = ["order_id", "customer_id", "order_date", "status", "total_amount"]
_LINE_COLS = ["item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"]


def wall_clock(value) -> Column:
    """A literal for a ``received_at`` value collected from the table, with no time-zone shift.

    ``received_at`` has no time zone; building the literal from its text keeps
    it equal to the stored value whatever the session and process time zones.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def arrival() -> Column:
    """Arrival order of a delivery, comparable with < and usable in min()."""
    return F.struct(F.col("received_at").alias("t"), F.col("batch_id").alias("b"))


STATIC_FLAGS = (
    "s_order_key", "customer", "status", "total", "product", "quantity", "price", "discount",
    "s_line_key", "s_line_order", "s_stock",
)
DYNAMIC_FLAGS = ("d_order_key", "d_line_key", "d_line_order", "d_stock")


def _any(flags: tuple[str, ...]) -> list[Column]:
    """Per-group "any row true" for each flag, false when no row carries it."""
    return [(F.coalesce(F.max(F.col(c).cast("int")), F.lit(0)) > 0).alias(c) for c in flags]


def _small(df: DataFrame, small: bool) -> DataFrame:
    """``df`` marked for broadcast when the caller has proven it small."""
    return F.broadcast(df) if small else df


@dataclass
class Prepared:
    """The incoming rows with every fact that depends only on the stored tables.

    ``order_facts``: one row per incoming order row - key, ``arr``,
    ``order_id`` and the order rules (``s_order_key``, ``customer``,
    ``status``, ``total``).
    ``line_facts``: one row per incoming line row - key, ``arr``, ids,
    ``quantity``, ``stock0`` (stored stock, null for an unknown product),
    ``orphan`` (order neither in the delivery nor stored) and the line rules.

    Everything else is derived from these two, so materialising them once
    (``materialised``) scans the stored tables once, whatever is computed
    afterwards.
    """

    order_facts: DataFrame
    line_facts: DataFrame

    def materialised(self) -> Prepared:
        return Prepared(cut_lineage(self.order_facts), cut_lineage(self.line_facts))

    @property
    def orders(self) -> DataFrame:
        return self.order_facts.select(*KEY, "arr", "order_id")

    @property
    def lines(self) -> DataFrame:
        return self.line_facts.select(*KEY, "arr", "item_id", "order_id", "orphan")

    @property
    def demand(self) -> DataFrame:
        """Per delivery and known product: ``qty`` (summed quantity) and ``stock0``."""
        return (
            self.line_facts.where(F.col("_product"))
            .groupBy(*KEY, "arr", "product_id", "stock0")
            .agg(F.sum("quantity").alias("qty"))
        )

    @property
    def deliveries(self) -> DataFrame:
        """One row per delivery: key, ``arr`` and one boolean column per static rule."""
        stock_rows = self.demand.select(
            *KEY, "arr", (F.col("stock0").isNull() | (F.col("stock0") < F.col("qty"))).alias("s_stock")
        )
        line_rows = self.line_facts.select(
            *KEY, "arr", "product", "quantity_bad", "price", "discount", "s_line_key", "s_line_order"
        ).withColumnRenamed("quantity_bad", "quantity")
        flag_rows = (
            self.order_facts.drop("order_id")
            .unionByName(line_rows, allowMissingColumns=True)
            .unionByName(stock_rows, allowMissingColumns=True)
            .unionByName(_repeated(self.order_facts, "order_id", "s_order_key"), allowMissingColumns=True)
            .unionByName(_repeated(self.line_facts, "item_id", "s_line_key"), allowMissingColumns=True)
        )
        return flag_rows.groupBy(*KEY).agg(F.min("arr").alias("arr"), *_any(STATIC_FLAGS))


def prepare(
    batches: DataFrame,
    batch_lines: DataFrame,
    stored_orders: DataFrame,
    stored_items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> Prepared:
    """Facts of every incoming order and line row against the stored tables.

    Each source emits flag rows and one aggregation per delivery combines
    them (``Prepared.deliveries``), instead of a chain of joins. Incoming
    keys are looked up in the stored tables by broadcasting the incoming
    keys (their count is bounded by the incoming rows, which are counted
    once) so the stored tables are only scanned, never shuffled.
    """
    orders = batches.select(*KEY, *_ORDER_COLS).withColumn("arr", arrival())
    lines = batch_lines.select(*KEY, *_LINE_COLS).withColumn("arr", arrival())

    small = batches.count() + batch_lines.count() <= BROADCAST_MAX_ROWS
    incoming_orders = orders.select("order_id").unionByName(lines.select("order_id"))
    stored_order_ids = present_keys(stored_orders, "order_id", incoming_orders, small).withColumn("_stored", F.lit(True))
    stored_item_ids = present_keys(stored_items, "item_id", lines, small).withColumn("_stored_item", F.lit(True))
    known_customers = present_keys(customers, "customer_id", orders, small).withColumn("_known", F.lit(True))
    catalogue = bounded_broadcast(
        products.select("product_id", F.col("stock_qty").alias("stock0"), F.lit(True).alias("_product"))
    )

    # Every lookup below holds at most one row per incoming row, so the bound
    # on the incoming rows lets them all be broadcast.
    stored_order_ids = _small(stored_order_ids, small)
    stored_item_ids = _small(stored_item_ids, small)
    known_customers = _small(known_customers, small)
    order_facts = (
        orders.join(stored_order_ids, "order_id", "left")
        .join(known_customers, "customer_id", "left")
        .select(
            *KEY,
            "arr",
            "order_id",
            (F.col("order_id").isNull() | F.col("_stored").isNotNull()).alias("s_order_key"),
            F.col("_known").isNull().alias("customer"),
            (F.col("status").isNull() | ~F.col("status").isin(*ORDER_STATUSES)).alias("status"),
            (F.col("total_amount").isNull() | (F.col("total_amount") < 0)).alias("total"),
        )
    )
    own_orders = _small(orders.select(*KEY, "order_id").distinct().withColumn("_own", F.lit(True)), small)
    line_facts = (
        lines.join(own_orders, [*KEY, "order_id"], "left")
        .join(stored_order_ids, "order_id", "left")
        .join(stored_item_ids, "item_id", "left")
        .join(catalogue, "product_id", "left")
        .select(
            *KEY,
            "arr",
            "item_id",
            "order_id",
            "product_id",
            "quantity",
            "stock0",
            F.coalesce(F.col("_product"), F.lit(False)).alias("_product"),
            (F.col("_own").isNull() & F.col("_stored").isNull()).alias("orphan"),
            F.col("_product").isNull().alias("product"),
            (F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias("quantity_bad"),
            (F.col("unit_price").isNull() | (F.col("unit_price") <= 0)).alias("price"),
            ((F.col("discount_pct") < 0) | (F.col("discount_pct") > 100)).alias("discount"),
            (F.col("item_id").isNull() | F.col("_stored_item").isNotNull()).alias("s_line_key"),
            (F.col("_own").isNull() & F.col("_stored").isNull()).alias("s_line_order"),
        )
    )
    return Prepared(order_facts=order_facts, line_facts=line_facts)


def _repeated(rows: DataFrame, key: str, flag: str) -> DataFrame:
    """Flag rows for deliveries holding a non-null ``key`` value on more than one row.

    Counted with a partially aggregated group-by, so even a value repeated on
    a third of all rows is reduced in the tasks that read it.
    """
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(*KEY, key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*KEY, F.lit(True).alias(flag))
    )


def failed_rules(rule_flags: dict[str, Column]) -> Column:
    """Names of the rules whose flag is true, ascending."""
    names = [F.when(rule_flags[r], F.lit(r)) for r in RULES]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


def static_report(prep: Prepared) -> DataFrame:
    """Each delivery checked alone against the stored tables: key, valid, failed_rules."""
    d = prep.deliveries
    rules = {
        "order_key": F.col("s_order_key"),
        "customer": F.col("customer"),
        "status": F.col("status"),
        "total": F.col("total"),
        "line_order": F.col("s_line_order"),
        "product": F.col("product"),
        "quantity": F.col("quantity"),
        "price": F.col("price"),
        "discount": F.col("discount"),
        "line_key": F.col("s_line_key"),
        "stock": F.col("s_stock"),
    }
    report = d.select(*KEY, failed_rules(rules).alias("failed_rules"))
    return report.select(*KEY, (F.size("failed_rules") == 0).alias("valid"), "failed_rules")


# --------------------------------------------------------------------------
# The fold over deliveries in arrival order


def _static_ok() -> Column:
    bad = ["s_order_key", "customer", "status", "total", "product", "quantity", "price", "discount", "s_line_key"]
    out = F.lit(True)
    for c in bad:
        out = out & ~F.col(c)
    return out


def range_slices(demand: DataFrame) -> DataFrame:
    """Sort (product, arrival) rows into range partitions and remember each row's slice.

    A product with many deliveries spans several slices, so no later window
    holds more than one slice of it. Materialised once per fold, so the slice
    numbers stay fixed across rounds.
    """
    return cut_lineage(
        demand.repartitionByRange("product_id", "arr").withColumn("slice", F.spark_partition_id())
    )


def _taken_before(demand: DataFrame, guess: DataFrame, small: bool = False) -> DataFrame:
    """Quantity of each product taken by applied deliveries arriving before each delivery.

    A parallel running sum over the range slices of ``range_slices``: each
    slice's total per product, summed over the earlier slices of that
    product (a window of at most one row per slice), plus a running sum
    within the slice (a window no larger than one slice).
    """
    d = demand.join(_small(guess, small), KEY, "inner").withColumn(
        "taken", F.when(F.col("applied"), F.col("qty")).otherwise(F.lit(0))
    )
    per_slice = d.groupBy("product_id", "slice").agg(F.sum("taken").alias("slice_taken"))
    earlier_slices = Window.partitionBy("product_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "product_id", "slice", F.coalesce(F.sum("slice_taken").over(earlier_slices), F.lit(0)).alias("offset")
    )
    earlier_in_slice = (
        Window.partitionBy("product_id", "slice").orderBy("arr").rowsBetween(Window.unboundedPreceding, -1)
    )
    within = d.withColumn("within", F.coalesce(F.sum("taken").over(earlier_in_slice), F.lit(0)))
    return within.join(offsets, ["product_id", "slice"], "inner").withColumn(
        "taken_before", F.col("offset") + F.col("within")
    )


def _dynamic_rows(prep: Prepared, demand: DataFrame, guess: DataFrame, small: bool = False) -> DataFrame:
    """Flag rows for the rules that depend on earlier applied deliveries.

    ``guess`` holds every delivery's key and its current ``applied`` flag.
    An order or item counts as stored from the earliest applied delivery
    that holds it; stock counts as taken by applied deliveries that arrived
    earlier. ``small`` says the incoming rows were counted and are few
    enough for the per-round lookups (one row per delivery, order or item)
    to be broadcast.
    """
    o = prep.orders.join(_small(guess, small), KEY, "inner")
    li = prep.lines.join(_small(guess, small), KEY, "inner")
    first_arr = F.min(F.when(F.col("applied"), F.col("arr"))).alias("first_arr")
    first_order = _small(o.groupBy("order_id").agg(first_arr), small)
    first_item = _small(li.groupBy("item_id").agg(first_arr), small)
    order_rows = o.join(first_order, "order_id", "left").select(
        *KEY, (F.col("first_arr") < F.col("arr")).alias("d_order_key")
    )
    line_rows = (
        li.join(first_item, "item_id", "left")
        .join(first_order.withColumnRenamed("first_arr", "order_arr"), "order_id", "left")
        .select(
            *KEY,
            (F.col("first_arr") < F.col("arr")).alias("d_line_key"),
            (F.col("orphan") & (F.col("order_arr").isNull() | (F.col("order_arr") >= F.col("arr")))).alias(
                "d_line_order"
            ),
        )
    )
    stock_rows = _taken_before(demand, guess, small).select(
        *KEY, (F.col("stock0").isNull() | (F.col("stock0") - F.col("taken_before") < F.col("qty"))).alias("d_stock")
    )
    return order_rows.unionByName(line_rows, allowMissingColumns=True).unionByName(
        stock_rows, allowMissingColumns=True
    )


@dataclass
class Fold:
    """Outcome of applying every delivery in arrival order."""

    report: DataFrame  # key, applied, failed_rules
    rounds: int


def apply_in_arrival_order(prep: Prepared) -> Fold:
    """Decide every delivery as if applied one by one in arrival order.

    Runs the fixed-point rounds described in the module notes until no
    decision changes, which takes at most one round per delivery.
    """
    prep = prep.materialised()
    small = prep.order_facts.count() + prep.line_facts.count() <= BROADCAST_MAX_ROWS
    static = cut_lineage(prep.deliveries)
    demand = range_slices(prep.demand)
    first_guess = _static_ok() & ~F.col("s_line_order") & ~F.col("s_stock")
    guess = static.select(*KEY, first_guess.alias("applied"))
    rounds = 0
    while True:
        rounds += 1
        combined = (
            static.unionByName(guess.withColumnRenamed("applied", "_before"), allowMissingColumns=True)
            .unionByName(_dynamic_rows(prep, demand, guess, small), allowMissingColumns=True)
        )
        decided = combined.groupBy(*KEY).agg(
            F.min("arr").alias("arr"), *_any(STATIC_FLAGS), *_any(DYNAMIC_FLAGS), *_any(("_before",))
        )
        applied = _static_ok()
        for flag in DYNAMIC_FLAGS:
            applied = applied & ~F.col(flag)
        decided = cut_lineage(decided.withColumn("applied", applied))
        changed = decided.where(F.col("applied") != F.col("_before")).limit(1).count()
        guess = decided.select(*KEY, "applied")
        if changed == 0:
            break
    rules = {
        "order_key": F.col("s_order_key") | F.col("d_order_key"),
        "customer": F.col("customer"),
        "status": F.col("status"),
        "total": F.col("total"),
        "line_order": F.col("d_line_order"),
        "product": F.col("product"),
        "quantity": F.col("quantity"),
        "price": F.col("price"),
        "discount": F.col("discount"),
        "line_key": F.col("s_line_key") | F.col("d_line_key"),
        "stock": F.col("d_stock"),
    }
    report = decided.select(*KEY, "applied", failed_rules(rules).alias("failed_rules"))
    return Fold(report=report, rounds=rounds)


# --------------------------------------------------------------------------
# Effects of applied deliveries


def applied_orders(batches: DataFrame, applied_keys: DataFrame, *also: str) -> DataFrame:
    """Order rows of the applied deliveries, shaped as stored orders, with the columns ``also``."""
    return batches.join(applied_keys, KEY, "left_semi").select(*_ORDER_COLS, *also)


def applied_lines(batch_lines: DataFrame, applied_keys: DataFrame, stored_items: DataFrame, *also: str) -> DataFrame:
    """Line rows of the applied deliveries, shaped as stored order lines, with the columns ``also``.

    ``line_no`` numbers an order's lines by item id, after the highest number
    that the order already has in ``stored_items``.
    """
    lines = batch_lines.join(applied_keys, KEY, "left_semi")
    small = lines.count() <= BROADCAST_MAX_ROWS
    orders = _small(lines.select("order_id").distinct(), small)
    last = stored_items.join(orders, "order_id", "left_semi").groupBy("order_id").agg(F.max("line_no").alias("_last"))
    number = F.row_number().over(Window.partitionBy("order_id").orderBy("item_id"))
    numbered = lines.withColumn("_number", number).join(_small(last, small), "order_id", "left")
    return numbered.select(
        "item_id", "order_id", "product_id",
        (F.col("_number") + F.coalesce("_last", F.lit(0))).cast("int").alias("line_no"),
        "quantity", "unit_price", "discount_pct", *also,
    )


def units_taken(batch_lines: DataFrame, applied_keys: DataFrame) -> DataFrame:
    """Summed quantity per product over the applied deliveries' lines."""
    return (
        batch_lines.join(applied_keys, KEY, "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_taken"))
    )


def lower_stock(products: DataFrame, taken: DataFrame) -> DataFrame:
    """Products with ``stock_qty`` lowered by ``units_taken``; a null stock stays null.

    Products without taken units are unchanged; taken units of unknown
    products add no row.
    """
    return (
        products.join(taken, "product_id", "left")
        .withColumn("stock_qty", F.col("stock_qty") - F.coalesce(F.col("units_taken"), F.lit(0)))
        .select(*products.columns)
    )


def priced_carts(carts: DataFrame, lines: DataFrame, products: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carts with their ``total_amount`` and the ``reasons`` to refuse them, and their lines with prices.

    Lines are priced beside the catalogue and summed per cart before they meet
    the carts, so neither a popular product nor a busy customer fills one task.
    """
    cart = ["batch_id", "order_id"]
    catalogue = products.select("product_id", "unit_price", F.lit(True).alias("known_product"))
    priced = lines.join(bounded_broadcast(catalogue), "product_id", "left")
    found = priced.groupBy(*cart).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_amount"),
        F.count_if(~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("bad_quantity"),
        F.count_if(F.col("known_product").isNull()).alias("unknown_product"),
        F.count_if(F.col("known_product") & ~F.coalesce(F.col("unit_price") > 0, F.lit(False))).alias("no_price"),
        F.lit(True).alias("has_lines"),
    )
    known = keys_of(customers, "customer_id").withColumn("known_customer", F.lit(True))
    reasons = {
        "customer": F.col("known_customer").isNull(),
        "lines": F.col("has_lines").isNull(),
        "price": F.col("no_price") > 0,
        "product": F.col("unknown_product") > 0,
        "quantity": F.col("bad_quantity") > 0,
    }
    judged = carts.join(found, cart, "left").join(known, "customer_id", "left")
    broken = F.array_compact(F.array(*(F.when(test, F.lit(reason)) for reason, test in reasons.items())))
    return judged.select(*cart, "customer_id", "total_amount", broken.alias("reasons")), priced
