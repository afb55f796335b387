"""Stored tables: one Parquet dataset per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the retail data set and what they hold.
RETAIL_TABLES = (
    "customers",  # customer register
    "products",  # product catalogue
    "shop_orders",  # stored orders
    "order_items",  # stored order lines
    "order_batches",  # incoming orders, delivered in batches
    "batch_lines",  # lines of the incoming orders
    "listings",  # scraped product listings as rows
    "listing_files",  # scraped product listings as landed CSV files
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one stored table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
