"""Ranks over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import cut_lineage


def equal_groups(rows: DataFrame, order: list[Column], groups: int, name: str) -> DataFrame:
    """Cut ``rows``, ranked by ``order``, into consecutive groups numbered from 1 in ``name``.

    Group sizes differ by at most one, larger ones first. Rows are dealt out by
    ranges of the order and written once, so each task ranks its own range; only
    one count per range reaches the driver.
    """
    dealt = cut_lineage(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    counts = {r["_range"]: r["count"] for r in dealt.groupBy("_range").count().collect()}
    before, total = [], 0
    for part in sorted(counts):
        before.append((part, total))
        total += counts[part]
    offsets = rows.sparkSession.createDataFrame(before, "_range int, _before long")
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    size, larger = divmod(total, groups)
    in_larger = larger * (size + 1)
    group = F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - in_larger) / max(size, 1))
    )
    return dealt.join(F.broadcast(offsets), "_range").withColumn(name, (group + 1).cast("int")).select(*rows.columns, name)
