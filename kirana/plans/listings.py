"""Listing jobs: profile, clean, parse landed CSV files and write CSV.

Every job takes ``(spark, data_dir)``. Jobs that write also take the ``output``
location, where their result replaces the one before, and return its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.missing import nans_to_nulls
from kirana.functions.text import parse_currency as parse_price
from kirana.operators import clean, profile
from kirana.operators.joins import bounded_broadcast
from kirana.sources.csv import parse_csv_text, read_csv, write_csv
from kirana.sources.outputs import output_location, publish_csv
from kirana.sources.store import TableStore
from kirana.sources.tables import read_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


# --------------------------------------------------------------------------
# Profiling


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the listings table."""
    return profile.shape(_listings(spark, data_dir))


PROFILE_SHAPE_SQL = "SELECT COUNT(*) AS row_count, CAST(11 AS INTEGER) AS column_count FROM listings"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of the listings table in table order."""
    return profile.columns(_listings(spark, data_dir))


PROFILE_COLUMNS_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name
FROM (SELECT column_name, ROW_NUMBER() OVER () AS column_index FROM (DESCRIBE listings))
"""


def profile_dtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data type of each listings column, in Spark's short form."""
    return profile.dtypes(_listings(spark, data_dir))


PROFILE_DTYPES_SQL = """
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'BIGINT' THEN 'bigint' ELSE lower(column_type) END AS data_type
FROM (DESCRIBE listings)
"""


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in the double columns) per listings column."""
    return profile.null_counts(_listings(spark, data_dir))


PROFILE_NULLS_SQL = """
UNPIVOT (
  SELECT COUNT(*) FILTER (WHERE title IS NULL) AS title,
         COUNT(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS rating,
         COUNT(*) FILTER (WHERE ratings_count IS NULL) AS ratings_count,
         COUNT(*) FILTER (WHERE final_price IS NULL) AS final_price,
         COUNT(*) FILTER (WHERE discount IS NULL OR isnan(discount)) AS discount,
         COUNT(*) FILTER (WHERE what_customers_said IS NULL) AS what_customers_said,
         COUNT(*) FILTER (WHERE seller_name IS NULL) AS seller_name,
         COUNT(*) FILTER (WHERE videos IS NULL) AS videos,
         COUNT(*) FILTER (WHERE seller_information IS NULL) AS seller_information,
         COUNT(*) FILTER (WHERE variations IS NULL) AS variations,
         COUNT(*) FILTER (WHERE initial_price IS NULL) AS initial_price
  FROM listings
) ON COLUMNS(*) INTO NAME column_name VALUE missing
"""


def profile_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per listings column."""
    return profile.approx_distinct(_listings(spark, data_dir))


# The exact counts the estimates are held to (within 5%).
EXACT_DISTINCT_SQL = """
UNPIVOT (
  SELECT COUNT(DISTINCT title) AS title, COUNT(DISTINCT rating) AS rating,
         COUNT(DISTINCT ratings_count) AS ratings_count, COUNT(DISTINCT final_price) AS final_price,
         COUNT(DISTINCT discount) AS discount, COUNT(DISTINCT what_customers_said) AS what_customers_said,
         COUNT(DISTINCT seller_name) AS seller_name, COUNT(DISTINCT videos) AS videos,
         COUNT(DISTINCT seller_information) AS seller_information,
         COUNT(DISTINCT variations) AS variations, COUNT(DISTINCT initial_price) AS initial_price
  FROM listings
) ON COLUMNS(*) INTO NAME column_name VALUE approx_distinct
"""

# --------------------------------------------------------------------------
# Cleaning steps

_FILLED_COLUMNS_SQL = """
  title, rating, ratings_count, final_price,
  CASE WHEN discount IS NULL OR isnan(discount) THEN 0.0 ELSE discount END AS discount,
  COALESCE(what_customers_said, 'No Review') AS what_customers_said,
  COALESCE(seller_name, 'Unknown Seller') AS seller_name,
  COALESCE(videos, 'No video') AS videos,
  COALESCE(seller_information, 'Not available') AS seller_information,
  COALESCE(variations, 'No variations') AS variations,
  initial_price"""

# Price text to a number, as the cleaning job reads it.
_PRICE_SQL = """CAST(NULLIF(regexp_replace(replace(replace(replace(final_price, '₹', ''), ',', ''), '"', ''),
                '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '') AS DOUBLE)"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with six gap columns filled by their constants."""
    return clean.fill_missing(_listings(spark, data_dir))


FILL_MISSING_SQL = f"SELECT {_FILLED_COLUMNS_SQL} FROM listings"


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing row per set of rows equal on every column."""
    return clean.drop_duplicates(_listings(spark, data_dir))


DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM listings"


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price text with its value as a double."""
    listings = _listings(spark, data_dir)
    return listings.select("final_price", parse_price(F.col("final_price")).alias("price"))


PARSE_CURRENCY_SQL = f"SELECT final_price, {_PRICE_SQL} AS price FROM listings"


def derive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's parsed price, ratings count and their product."""
    priced = _listings(spark, data_dir).select(
        parse_price(F.col("final_price")).alias("price"), "ratings_count"
    )
    return priced.withColumn("total_amount", clean.derive_amount(F.col("price"), F.col("ratings_count")))


DERIVE_AMOUNT_SQL = f"""
SELECT price, ratings_count, price * ratings_count AS total_amount
FROM (SELECT {_PRICE_SQL} AS price, ratings_count FROM listings)
"""


def filter_threshold(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    """Listings rated strictly above ``threshold``."""
    return clean.filter_threshold(_listings(spark, data_dir), threshold)


FILTER_THRESHOLD_SQL = "SELECT * FROM listings WHERE rating > 4.0 AND NOT isnan(rating)"

# --------------------------------------------------------------------------
# Whole cleaning jobs


def clean_listings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the scraped listings and write the cleaned table as CSV.

    The CSV replaces the one before at ``output``, by default the job's own
    place (``kirana.sources.outputs``).
    """
    cleaned = clean.clean_listings(_listings(spark, data_dir))
    return publish_csv(cleaned, output or output_location(spark, "clean_listings"))


CLEAN_LISTINGS_SQL = f"""
WITH filled AS (
  SELECT title, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, ratings_count, final_price,
         discount, what_customers_said, seller_name, videos, seller_information, variations, initial_price
  FROM (SELECT {_FILLED_COLUMNS_SQL} FROM listings)
),
kept AS (SELECT DISTINCT * FROM filled)
SELECT title, rating, ratings_count, {_PRICE_SQL} AS final_price, discount, what_customers_said,
       seller_name, videos, seller_information, variations, initial_price,
       {_PRICE_SQL} * ratings_count AS total_amount
FROM kept
"""


def seller_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, average rating and amount per seller, from the cleaned listings."""
    return clean.seller_summary(clean.clean_listings(_listings(spark, data_dir)))


SELLER_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL})
SELECT seller_name, COUNT(*) AS listings,
       SUM(rating * ratings_count) / NULLIF(SUM(ratings_count) FILTER (WHERE rating IS NOT NULL), 0) AS average_rating,
       SUM(total_amount) AS total_amount
FROM c GROUP BY seller_name
"""


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listing files, each file name once (a re-landed copy is identical).

    The copies to leave out are found from names and arrival times alone, as
    places in the stored table, so that no file's text is moved to compare it.
    """
    where = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    files = read_table(spark, data_dir, "listing_files").select("file_name", "content", "landed_at", *where)
    landed = files.select("file_name", F.struct("landed_at", "file", "row").alias("place"))
    first = landed.groupBy("file_name").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = landed.join(first, landed["file_name"].eqNullSafe(first["file_name"])).where("place != first")
    later = bounded_broadcast(later.select("place.file", "place.row"))
    return files.join(later, ["file", "row"], "left_anti").select("file_name", "content")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listing CSV files as typed rows, missing-value tokens as nulls."""
    return parse_csv_text(landed_files(spark, data_dir), clean.LISTING_SCHEMA)


def clean_listing_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The whole cleaning job from landed CSV files to a cleaned CSV at ``output``."""
    rows = csv_scan(spark, data_dir).drop("file_name", "record_no")
    return publish_csv(clean.clean_listings(rows), output or output_location(spark, "clean_listing_files"))


def csv_sink(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the listings as CSV at ``output`` and return the rows read back from the files.

    An empty string and a NaN rating come back as null; every other value
    comes back as written.
    """
    listings = _listings(spark, data_dir)
    store = TableStore(spark, output or output_location(spark, "csv_sink"), {})
    path = write_csv(listings, store.new_path("csv"))
    store.commit(written={"csv": path}, tag="csv")
    return nans_to_nulls(read_csv(spark, path, listings.schema, missing=("",)))


CSV_SINK_SQL = """
SELECT NULLIF(title, '') AS title, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, ratings_count,
       NULLIF(final_price, '') AS final_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
       NULLIF(what_customers_said, '') AS what_customers_said, NULLIF(seller_name, '') AS seller_name,
       NULLIF(videos, '') AS videos, NULLIF(seller_information, '') AS seller_information,
       NULLIF(variations, '') AS variations, NULLIF(initial_price, '') AS initial_price
FROM listings
"""
