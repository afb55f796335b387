"""Cleaning scraped product listings and typed-in customer details.

The listing cleaning job runs, in this order: fill gaps, drop repeated rows, parse
the price text, derive the amount. The order matters: rows that differ only
by a missing versus a zero discount merge (the fill runs first), while rows
that differ only by how the price is written (``₹1,000`` and ``1000``) both
stay (parsing runs after the deduplication).

Everything is one lazy plan of Spark expressions: a scan, one aggregation
(the deduplication, one shuffle) and projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.missing import is_floating, nan_to_null
from kirana.functions.text import folded, parse_currency, strip_space

# Constants that fill the gaps of six listing columns.
FILL_VALUES = {
    "discount": 0.0,
    "what_customers_said": "No Review",
    "seller_name": "Unknown Seller",
    "videos": "No video",
    "seller_information": "Not available",
    "variations": "No variations",
}

# Columns of a listing as scraped, in table order, with their types.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ratings_count", T.LongType()),
        T.StructField("final_price", T.StringType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("what_customers_said", T.StringType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("videos", T.StringType()),
        T.StructField("seller_information", T.StringType()),
        T.StructField("variations", T.StringType()),
        T.StructField("initial_price", T.StringType()),
    ]
)


def fill_missing(df: DataFrame, values: dict[str, object] | None = None) -> DataFrame:
    """Fill gaps (null, or NaN in floating columns) with a constant per column.

    Columns without a constant keep their gaps; a present value, an empty
    string included, is kept. Column order and types are unchanged.
    """
    values = FILL_VALUES if values is None else values
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in values:
            fill = F.lit(values[f.name]).cast(f.dataType)
            gap = c.isNull() | F.isnan(c) if is_floating(f.dataType) else c.isNull()
            c = F.when(gap, fill).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per set of rows equal on every column (null equals null, NaN equals NaN).

    Partially aggregated before the shuffle, so repeated rows are merged in
    the task that read them where possible.
    """
    return df.dropDuplicates()


def drop_streamed_duplicates(df: DataFrame) -> DataFrame:
    """``drop_duplicates`` for a stream: its state holds a 32-byte digest per distinct row.

    Null columns are left out of what is digested, which keeps null and empty
    text apart; both zeros count as one value, as in grouping.
    """
    values = [F.when(F.col(f.name) == 0, F.lit(0.0)).otherwise(F.col(f.name)).alias(f.name) if is_floating(f.dataType) else f.name for f in df.schema]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
    return df.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def derive_amount(price: F.Column, quantity: F.Column) -> F.Column:
    """Price times quantity as a double; null when either is null. No rounding."""
    return price * quantity.cast("double")


def clean_listings(df: DataFrame, strict: bool = True) -> DataFrame:
    """The whole cleaning job over listing rows.

    1. fill the six gap columns; a NaN rating becomes null;
    2. keep one of each set of equal rows;
    3. ``final_price`` text becomes a double;
    4. ``total_amount`` = price x ``ratings_count``.

    Extra columns pass through; ``total_amount`` comes last.
    """
    filled = fill_missing(df)
    if "rating" in filled.columns:
        filled = filled.withColumn("rating", nan_to_null(F.col("rating")))
    unique = drop_streamed_duplicates(filled) if df.isStreaming else drop_duplicates(filled)
    priced = unique.withColumn("final_price", parse_currency(F.col("final_price"), strict))
    return priced.withColumn("total_amount", derive_amount(F.col("final_price"), F.col("ratings_count")))


def seller_summary(cleaned: DataFrame) -> DataFrame:
    """Per seller: listings, mean rating weighted by the number of ratings, and summed amount.

    Only sums are gathered, so a seller with very many listings fills no task.
    """
    weight = F.sum(F.when(F.col("rating").isNotNull(), F.col("ratings_count")))
    return cleaned.groupBy("seller_name").agg(
        F.count("*").alias("listings"),
        (F.sum(F.col("rating") * F.col("ratings_count")) / F.nullif(weight, F.lit(0))).alias("average_rating"),
        F.sum("total_amount").alias("total_amount"),
    )


def filter_threshold(df: DataFrame, threshold: float = 4.0, column: str = "rating") -> DataFrame:
    """Rows rated strictly above ``threshold``; null and NaN ratings are out."""
    c = F.col(column)
    return df.where((c > F.lit(threshold)) & ~F.isnan(c))


def clean_customers(customers: DataFrame) -> DataFrame:
    """The customer register with typed-in text made consistent.

    Names and cities lose surrounding white space; states also get each word
    capitalised (``debeia `` becomes ``Debeia``); emails are trimmed and
    lower-cased. Keys, dates and the premium flag are unchanged, nulls stay
    null, and no row is added or removed. One projection, no shuffle.
    """
    fixes = {
        "first_name": strip_space(F.col("first_name")),
        "last_name": strip_space(F.col("last_name")),
        "city": strip_space(F.col("city")),
        "state": F.initcap(strip_space(F.col("state"))),
        "email": folded(F.col("email")),
    }
    return customers.select(*[fixes.get(c, F.col(c)).alias(c) for c in customers.columns])


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Accounts registered under one email: ``customer_id`` with ``kept_id``, the smallest of them.

    Emails are compared without surrounding white space and case. Only emails
    with several accounts appear; a null or blank one is shared with nobody.
    """
    email = folded(F.col("email"))
    accounts = customers.where(email != "").select("customer_id", email.alias("email"))
    kept = accounts.groupBy("email").agg(F.min("customer_id").alias("kept_id"), F.max("customer_id").alias("last"))
    return accounts.join(kept.where("last > kept_id"), "email").select("customer_id", "kept_id")


def merge_customers(customers: DataFrame, duplicates: DataFrame) -> DataFrame:
    """The register with one row per person: the kept account's, with its email cleaned."""
    gone = duplicates.where("customer_id != kept_id")
    return customers.join(gone, "customer_id", "left_anti").select(
        *(F.nullif(folded(F.col(c)), F.lit("")).alias(c) if c == "email" else F.col(c) for c in customers.columns)
    )


def move_orders(orders: DataFrame, duplicates: DataFrame) -> DataFrame:
    """The orders with merged customers' ids replaced by the kept one."""
    moved = orders.join(duplicates.where("customer_id != kept_id"), "customer_id", "left")
    return moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*orders.columns)


def repair_text(table: DataFrame, domains: dict[str, tuple[str, ...]]) -> DataFrame:
    """Text columns without surrounding white space; emails lower-case; listed values in their own spelling.

    ``domains`` names the allowed values of a column; text that differs from one
    of them only by case takes its spelling, other text stays. A table without
    text is returned itself.
    """
    fixed = {}
    for field in table.schema:
        if isinstance(field.dataType, T.StringType):
            fixed[field.name] = folded(F.col(field.name)) if field.name == "email" else strip_space(F.col(field.name))
    for column, allowed in domains.items():
        spelling = F.create_map(*(F.lit(text) for value in allowed for text in (value.lower(), value)))
        fixed[column] = F.coalesce(spelling[folded(F.col(column))], fixed[column])
    return table.withColumns(fixed) if fixed else table
