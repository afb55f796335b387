"""Declared schemas of the four sales tables, with their rules and defaults.

Parquet tables carry no primary keys, checks or defaults, so a declaration is
kept here beside the ``StructType``: required columns, key, value bounds,
allowed statuses, links and defaults. ``conform`` shapes a DataFrame to a
declaration; ``kirana.operators.quality`` turns the rules into jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order statuses the orders table allows, compared exactly.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")


@dataclass(frozen=True)
class Bound:
    """A value rule on one column; a null value passes, as in SQL."""

    column: str
    label: str  # how reports name the rule, e.g. "unit_price > 0"
    low: float | None = None
    low_inclusive: bool = True
    high: float | None = None
    high_inclusive: bool = True

    def broken(self) -> Column:
        value = F.col(self.column)
        checks = []
        if self.low is not None:
            checks.append(value < self.low if self.low_inclusive else value <= self.low)
        if self.high is not None:
            checks.append(value > self.high if self.high_inclusive else value >= self.high)
        out = checks[0]
        for extra in checks[1:]:
            out = out | extra
        return F.coalesce(out, F.lit(False))


@dataclass(frozen=True)
class Link:
    """A foreign key: ``column`` refers to ``parent_table.parent_column``.

    ``part_of`` says that rows are parts of their parent, as lines are of an
    order: a parent has few of them, so they can be gathered by it.
    """

    column: str
    parent_table: str
    parent_column: str
    part_of: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    bounds: tuple[Bound, ...] = ()
    unique: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    links: tuple[Link, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


CUSTOMERS = TableSpec(
    name="customers",
    schema=_schema(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("join_date", T.DateType()),
        ("is_premium", T.BooleanType()),
    ),
    key="customer_id",
    required=("first_name", "last_name", "email", "city", "state", "join_date"),
    unique=("email",),
    defaults={"is_premium": False},
)

PRODUCTS = TableSpec(
    name="products",
    schema=_schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("brand", T.StringType()),
        ("unit_price", T.DoubleType()),
        ("stock_qty", T.LongType()),
    ),
    key="product_id",
    required=("product_name", "category", "brand", "unit_price", "stock_qty"),
    bounds=(
        Bound("unit_price", "unit_price > 0", low=0, low_inclusive=False),
        Bound("stock_qty", "stock_qty >= 0", low=0),
    ),
    defaults={"stock_qty": 0},
)

ORDERS = TableSpec(
    name="orders",
    schema=_schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_date", T.DateType()),
        ("status", T.StringType()),
        ("total_amount", T.DoubleType()),
    ),
    key="order_id",
    required=("customer_id", "order_date", "status", "total_amount"),
    bounds=(Bound("total_amount", "total_amount >= 0", low=0),),
    domains={"status": ORDER_STATUSES},
    links=(Link("customer_id", "customers", "customer_id"),),
    defaults={"status": "Pending"},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_schema(
        ("item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.LongType()),
        ("unit_price", T.DoubleType()),
        ("discount_pct", T.DoubleType()),
    ),
    key="item_id",
    required=("order_id", "product_id", "quantity", "unit_price"),
    bounds=(
        Bound("quantity", "quantity > 0", low=0, low_inclusive=False),
        Bound("unit_price", "unit_price > 0", low=0, low_inclusive=False),
        Bound("discount_pct", "discount_pct from 0 to 100 inclusive", low=0, high=100),
    ),
    links=(
        Link("order_id", "orders", "order_id", part_of=True),
        Link("product_id", "products", "product_id"),
    ),
    defaults={"discount_pct": 0.0},
)

SALES_SPECS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# Where each declared table is stored.
STORED_AS = {
    "customers": "customers",
    "products": "products",
    "orders": "shop_orders",
    "order_items": "order_items",
}


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add declared defaults for declared columns the input omits.

    A default applies only to an absent column; an explicit null stays null,
    as with a column left out of an INSERT.
    """
    present = set(df.columns)
    missing = {
        name: F.lit(value).cast(spec.schema[name].dataType)
        for name, value in spec.defaults.items()
        if name not in present
    }
    return df.withColumns(missing) if missing else df


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Shape ``df`` to the declaration: declared columns, types and order.

    Undeclared columns are dropped and absent ones get their default (or null
    when there is none). Values are cast, not checked; checking is a separate
    job so that one bad row does not hide the others.
    """
    df = apply_defaults(df, spec)
    present = set(df.columns)
    cols = []
    for f in spec.schema.fields:
        value = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def rows_to_table(spark: SparkSession, rows: list[tuple], spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """Literal rows, given by position, as a DataFrame of the declared table.

    ``columns`` names the positions when the rows give only some columns, as
    an INSERT with a column list does; the rest get their declared default.
    Values are converted to the declared types by Spark; nothing is checked.
    """
    names = columns or spec.columns
    types = {f.name: f.dataType for f in spec.schema.fields}
    given = T.StructType([T.StructField(n, types[n], True) for n in names])
    return conform(spark.createDataFrame(rows, given), spec)
