"""What customers are likely to do and to like, and how sellers compare.

Everything is reduced to counts or sums per key before rows meet, so a
customer, product or seller with very many rows fills no task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.text import folded
from kirana.operators.joins import bounded_broadcast
from kirana.session import cut_lineage

WORD = r"[\p{L}\p{M}]+"  # letters of any script with their combining marks
FORECAST_DAYS = 28
MOST_LISTS = 250_000  # lists of similar products to broadcast; each is some 600 bytes
SCORES_PER_TASK = 4_000_000  # fit in a task's memory while they are added up


def compare_seller_prices(priced: DataFrame) -> DataFrame:
    """Per product that two sellers or more list: their number, the price range and the cheapest one.

    ``priced`` has title, seller_name and a numeric final_price. Titles are
    compared without surrounding white space and case; a seller's price is the
    lowest of its listings; of equally cheap sellers the first by name is named.
    Listings without a price are left out.
    """
    offers = priced.where("final_price is not null").groupBy(folded(F.col("title")).alias("title"), "seller_name")
    offers = offers.agg(F.min("final_price").alias("price"))
    compared = offers.groupBy("title").agg(
        F.count("*").alias("sellers"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        F.min(F.struct("price", "seller_name"))["seller_name"].alias("cheapest_seller"),
    )
    return compared.where("sellers > 1")


def review_words(cleaned: DataFrame, no_review: str, high: float = 4.0) -> DataFrame:
    """Words of reviews, with how much more often than usual their listings are rated above ``high``.

    ``cleaned`` holds the cleaned listings. A listing without a rating, or whose
    review is ``no_review``, has no review. A word counts once per review.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("what_customers_said"), F.lit(WORD), 0))
    kept = F.col("rating").isNotNull() & (F.col("what_customers_said") != no_review)
    reviews = cut_lineage(cleaned.where(kept).select((F.col("rating") > high).alias("high"), words.alias("words")))
    share = reviews.agg(F.count_if("high") / F.count("*")).first()[0] or None  # unknown when no review is high
    counts = reviews.select("high", F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.count("*").alias("reviews"), F.count_if("high").alias("high_rated"))
    return counts.withColumn("lift", F.col("high_rated") / F.col("reviews") / F.lit(share).cast("double"))


def segment_customers(customers: DataFrame, orders: DataFrame, segments: int = 5, status: str = "Delivered") -> DataFrame:
    """Customers in groups of similar buying: how recently, how often and for how much.

    Orders stored with differing rows, or without a date, are left out. The
    groups come from k-means over the scaled logarithms of the three figures, and
    are numbered by mean revenue, highest first. Fewer distinct customers than
    ``segments`` give fewer groups, and none give an empty result.
    """
    agreed = orders.distinct().groupBy("order_id").agg(
        F.count("*").alias("versions"), *(F.first(c).alias(c) for c in ("customer_id", "order_date", "status", "total_amount"))
    ).where("versions = 1 and order_date is not null")
    revenue = F.sum(F.when(F.col("status") == status, F.col("total_amount")))
    buying = agreed.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("orders"),
        F.coalesce(revenue, F.lit(0.0)).alias("revenue"),
    )
    buying = cut_lineage(buying.join(customers.select("customer_id").distinct(), "customer_id", "left_semi"))
    latest = buying.agg(F.max("last_order_date")).first()[0]
    if latest is None:
        return buying.withColumn("segment", F.lit(None).cast("int"))
    figures = {
        "days": F.log1p(F.datediff(F.lit(latest), "last_order_date")),
        "times": F.log1p("orders"),
        "spent": F.log1p(F.greatest("revenue", F.lit(0.0))),
    }
    steps = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(figures), outputCol="figures"),
            StandardScaler(inputCol="figures", outputCol="features", withMean=True),
            KMeans(k=segments, seed=1, maxIter=100, tol=1e-6, predictionCol="group"),
        ]
    )
    measured = buying.withColumns(figures)
    grouped = steps.fit(measured).transform(measured).select(*buying.columns, "group")
    means = grouped.groupBy("group").agg(F.avg("revenue").alias("mean")).orderBy(F.desc("mean"), "group").collect()
    numbers = F.create_map(*(F.lit(value) for number, row in enumerate(means, 1) for value in (row["group"], number)))
    return grouped.select(*buying.columns, numbers[F.col("group")].cast("int").alias("segment"))


def forecast_demand(products: DataFrame, orders: DataFrame, items: DataFrame, last_day: dt.date, periods: int = 12, recent: int = 3) -> DataFrame:
    """Units of each product expected over the four weeks after ``last_day``.

    All products together are expected to sell as in the last ``recent`` periods
    of four weeks. Each gets its share of the last ``periods``, since one
    product's sales in a few weeks are mostly chance. An order's day is its
    earliest stored date; a line sent twice counts once.
    """
    days = orders.groupBy("order_id").agg(F.min("order_date").alias("day"))
    known = (F.col("day") > F.date_sub(F.lit(last_day), periods * FORECAST_DAYS)) & (F.col("day") <= F.lit(last_day))
    lines = items.where("quantity > 0").select("item_id", "order_id", "product_id", "quantity").dropDuplicates(["item_id"])
    late = F.col("day") > F.date_sub(F.lit(last_day), recent * FORECAST_DAYS)
    sold = lines.join(days.where(known), "order_id").groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.when(late, F.col("quantity")).otherwise(0)).alias("late_units")
    )
    sold = cut_lineage(products.select("product_id").join(sold, "product_id", "left").fillna(0))
    units, late_units = sold.agg(F.sum("units"), F.sum("late_units")).first()
    level = late_units / recent / units if units else 0.0
    return sold.select("product_id", (F.col("units") * F.lit(level)).cast("double").alias("forecast_units"))


def recommend_products(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame, neighbours: int = 20, most: int = 5
) -> DataFrame:
    """Up to ``most`` products per customer that go with earlier purchases and are not among them.

    Two products are alike by the cosine of the baskets that hold them. Each
    product passes its likeness on to its ``neighbours`` most similar ones; a
    customer's score for a product is the sum over what they have bought.
    """

    def best(rows: DataFrame, per: str, value: str, product: str, count: int) -> DataFrame:
        order = Window.partitionBy(per).orderBy(F.round(value, 9).desc(), F.col(product))
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    catalogue = bounded_broadcast(products.select("product_id").distinct())
    sold = items.where("quantity > 0 and order_id is not null").select("order_id", "product_id")
    baskets = cut_lineage(sold.join(catalogue, "product_id", "left_semi").distinct())
    a, b = (baskets.select("order_id", F.col("product_id").alias(side)) for side in ("bought", "other"))
    pairs = a.join(b, "order_id").where("bought < other").groupBy("bought", "other").agg(F.count("*").alias("both"))
    held = bounded_broadcast(baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("baskets")))
    for side in ("bought", "other"):
        pairs = pairs.join(held.select(F.col("product_id").alias(side), F.col("baskets").alias(f"{side}_baskets")), side)
    alike = pairs.select("bought", "other", (F.col("both") / F.sqrt(F.col("bought_baskets") * F.col("other_baskets"))).alias("likeness"))
    alike = alike.unionByName(alike.select(F.col("other").alias("bought"), F.col("bought").alias("other"), "likeness"))
    lists = best(alike, "bought", "likeness", "other", neighbours).groupBy(F.col("bought").alias("product_id"))
    lists = bounded_broadcast(cut_lineage(lists.agg(F.collect_list(F.struct("other", "likeness")).alias("near"))), MOST_LISTS)

    buyers = orders.select("order_id", "customer_id").distinct().join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    history = baskets.join(buyers, "order_id").select("customer_id", "product_id").distinct()
    # A customer's purchases meet in one task before each turns into many scores, so no score is shuffled.
    parts = max(int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), baskets.count() * neighbours // SCORES_PER_TASK)
    history = history.repartition(parts, "customer_id").join(lists, "product_id", "left")
    itself = F.array(F.struct(F.col("product_id").alias("other"), F.lit(None).cast("double").alias("likeness")))
    scores = history.select("customer_id", F.inline(F.concat(F.coalesce("near", F.array()), itself)).alias("product_id", "likeness"))
    scores = scores.groupBy("customer_id", "product_id").agg(F.sum("likeness").alias("score"), F.every(F.col("likeness").isNotNull()).alias("new"))
    return best(scores.where("new"), "customer_id", "score", "product_id", most).select("customer_id", "rank", "product_id", "score")
