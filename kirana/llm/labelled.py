"""A bounded, repeatable sample of labelled documents for fitting models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out() -> Column:
    """Documents kept for testing: one in ``FOLDS`` by the CRC-32 of the id's digits.

    A null id is never learnt from.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def training_labels(labels: DataFrame, most: int) -> DataFrame:
    """``doc_id`` and ``label`` of up to ``most`` learnable documents per label.

    They are those with the smallest hash of their id, so every run and every
    order of the table gives the same sample. Null labels are left out.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label")).where(~held_out())
    sides = [usable.where(F.col("label") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for side in (0, 1)]
    return reduce(DataFrame.union, sides).distinct()
