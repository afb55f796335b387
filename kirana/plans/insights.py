"""Jobs that look ahead or compare: demand, recommendations, segments, seller prices and review words.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Where a result can
be stated exactly, a ``*_SQL`` constant beside the job states it for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.text import parse_currency
from kirana.operators import clean, insights
from kirana.plans.listings import CLEAN_LISTINGS_SQL
from kirana.sources.tables import read_table, read_tables

LAST_KNOWN_DAY = dt.date(2025, 12, 3)


def compare_seller_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What different sellers charge for the same listed product, and who is cheapest."""
    listings = read_table(spark, data_dir, "listings").select("title", "seller_name", "final_price")
    priced = clean.fill_missing(listings).withColumn("final_price", parse_currency(F.col("final_price")))
    return insights.compare_seller_prices(priced)


COMPARE_SELLER_PRICES_SQL = f"""
WITH o AS (
  SELECT lower(regexp_replace(title, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS title, seller_name, MIN(final_price) AS price
  FROM ({CLEAN_LISTINGS_SQL}) WHERE final_price IS NOT NULL GROUP BY 1, 2
)
SELECT title, COUNT(*) AS sellers, MIN(price) AS lowest_price, MAX(price) AS highest_price,
       FIRST(seller_name ORDER BY price, seller_name) AS cheapest_seller
FROM o GROUP BY title HAVING COUNT(*) > 1
"""


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words in customers' reviews that go with high or low ratings, and how strongly."""
    cleaned = clean.clean_listings(read_table(spark, data_dir, "listings"))
    return insights.review_words(cleaned, clean.FILL_VALUES["what_customers_said"])


REVIEW_WORDS_SQL = f"""
WITH r AS (SELECT rating > 4 AS high, list_distinct(regexp_extract_all(lower(what_customers_said), '[\\p{{L}}\\p{{M}}]+')) AS words
           FROM ({CLEAN_LISTINGS_SQL}) WHERE rating IS NOT NULL AND what_customers_said <> 'No Review'),
w AS (SELECT unnest(words) AS word, high FROM r)
SELECT word, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE high) AS high_rated,
       COUNT(*) FILTER (WHERE high) / COUNT(*) / (SELECT NULLIF(COUNT(*) FILTER (WHERE high), 0) / COUNT(*) FROM r) AS lift
FROM w GROUP BY word
"""


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in five segments of similar buying behaviour, the highest revenue first."""
    return insights.segment_customers(*read_tables(spark, data_dir, "customers", "shop_orders").values())


def forecast_demand(spark: SparkSession, data_dir: str, last_day: dt.date = LAST_KNOWN_DAY) -> DataFrame:
    """Units of each product that the four weeks after ``last_day`` will ask for."""
    tables = read_tables(spark, data_dir, "products", "shop_orders", "order_items")
    return insights.forecast_demand(*tables.values(), last_day)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products per customer that go with what they bought and that they have not bought yet."""
    tables = read_tables(spark, data_dir, "customers", "products", "shop_orders", "order_items")
    return insights.recommend_products(*tables.values())


RECOMMEND_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE quantity > 0 AND order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
s AS (SELECT product_id, COUNT(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
l AS (SELECT a, b, n / sqrt(CAST(sa.c AS DOUBLE) * sb.c) AS likeness FROM p JOIN s sa ON sa.product_id = a JOIN s sb ON sb.product_id = b),
k AS (SELECT * FROM l QUALIFY ROW_NUMBER() OVER (PARTITION BY a ORDER BY ROUND(likeness, 9) DESC, b) <= 20),
h AS (SELECT DISTINCT customer_id, product_id FROM shop_orders JOIN b USING (order_id)
      WHERE customer_id IN (SELECT customer_id FROM customers)),
c AS (SELECT customer_id, k.b AS product_id, SUM(likeness) AS score FROM h JOIN k ON k.a = h.product_id GROUP BY ALL)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ROUND(score, 9) DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM c ANTI JOIN h USING (customer_id, product_id) QUALIFY rank <= 5
"""
