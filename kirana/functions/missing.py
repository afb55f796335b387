"""Missing values: NaN handling and the text tokens that mean "no value"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts read as missing when parsing CSV files, the same set the common
# pandas reader treats as missing by default (the empty field included).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FLOATING = (T.DoubleType, T.FloatType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """True where the value is null, or NaN for floating columns."""
    if is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so that it fails comparisons as a missing value does.

    In Spark NaN is an ordinary value and ``NaN > 4`` is true.
    """
    return F.when(~F.isnan(col), col)


def null_tokens(col: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Text equal to one of the missing-value tokens becomes null."""
    return F.when(~col.isin(*tokens), col)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating column of ``df``."""
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name) if is_floating(f.dataType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
