"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.tables import materialised


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node each linked node reaches: ``node``, ``root``.

    ``links`` has two long columns, ``a`` and ``b``, in any direction. Each
    round first points a node's larger neighbours, then its smaller ones, at
    the smallest node next to it. Components shrink to stars in a number of
    rounds that follows the logarithm of their size. Only minima are gathered
    per node, so a node with very many links never fills one task. Roots
    themselves are not listed; no links give no rows.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    links, state = materialised(links.distinct()), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        joined = larger.join(least, "a")
        links = materialised(
            joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least).where("a != b").distinct()
        )
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
