"""Distinct-count sketches (HyperLogLog, as Spark's built-in DataSketches functions).

A sketch is built in every task and merged in the final aggregation, so the
shuffle carries one compact binary sketch per group and task whatever the
number of rows or distinct values. ``LG_K`` = 16 gives a relative standard
error of about 0.4%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LG_K = 16


def sketch_input(col: Column, dtype: T.DataType) -> Column:
    """A value the sketch accepts (string, integer or binary) that keeps distinct values apart.

    Floating values are written as text with both zeros as one value and NaN
    as one value, as equality in SQL grouping treats them. Text gets a first
    character, because sketches leave out empty strings.
    """
    if isinstance(dtype, T.StringType):
        return F.concat(F.lit("="), col)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.BinaryType)):
        return col
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
    return col.cast("string")


def approx_count_distinct(col: Column, dtype: T.DataType, lg_k: int = LG_K) -> Column:
    """Estimated number of distinct non-null values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(col, dtype), lg_k)).cast("double")
