"""Profiling a table: shape, columns, types, gaps and distinct counts.

Counts over the data are computed in a single aggregation each, with one
expression per column, and unpivoted afterwards; the table is scanned once.
Column names and types come from the schema and need no scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions import sketch
from kirana.functions.missing import is_missing


def _schema_rows(df: DataFrame, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows describing ``df``'s schema, as an inline table planned by Spark."""
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return df.sparkSession.range(1).select(F.inline(F.array(*structs)))


def shape(df: DataFrame) -> DataFrame:
    """Row count (copies counted) and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def columns(df: DataFrame) -> DataFrame:
    """Column names with their 1-based position in table order."""
    schema = T.StructType(
        [T.StructField("position", T.IntegerType(), False), T.StructField("column_name", T.StringType(), False)]
    )
    return _schema_rows(df, [(i + 1, name) for i, name in enumerate(df.columns)], schema)


def dtypes(df: DataFrame) -> DataFrame:
    """Each column's type in Spark's short form (``string``, ``double``, ``bigint``)."""
    schema = T.StructType(
        [T.StructField("column_name", T.StringType(), False), T.StructField("data_type", T.StringType(), False)]
    )
    return _schema_rows(df, [(f.name, f.dataType.simpleString()) for f in df.schema.fields], schema)


def _unpivot(wide: DataFrame, value: str) -> DataFrame:
    return wide.unpivot([], wide.columns, "column_name", value)


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN in floating columns), zeros included."""
    wide = df.agg(
        *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f.name) for f in df.schema.fields]
    )
    return _unpivot(wide, "missing")


def approx_distinct(df: DataFrame, lg_k: int = sketch.LG_K) -> DataFrame:
    """Estimated distinct non-null values per column, from HyperLogLog sketches.

    Each task keeps one sketch per column (``2**lg_k`` small registers), so
    memory does not grow with rows; at the default an estimate is within 5%
    of the exact count with overwhelming probability.
    """
    wide = df.agg(
        *[sketch.approx_count_distinct(F.col(f.name), f.dataType, lg_k).alias(f.name) for f in df.schema.fields]
    )
    return _unpivot(wide, "approx_distinct")


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-k: each task keeps ``n``)."""
    return df.orderBy(order_by).limit(n)
