"""What the corpus operators share: reading documents and routing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.session import cut_lineage
from kirana.sources.tables import read_table

NO_ID = -(2**63)  # stands for a null doc_id inside the operators; it sorts first
HASH_RANGES = 1 << 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def id_and_text(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, as long and string, without nulls.

    A null text is empty and a null id is ``NO_ID``, so that joins and
    comparisons need no special cases; ``given_id`` restores it.
    """
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def hashed_texts(documents: DataFrame) -> DataFrame:
    """``id_and_text`` with ``text_hash``, which tells apart rows that share an id."""
    return id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as it takes to clash with no column."""
    taken = {column.lower() for column in table.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
    return out


def join_to_documents(documents: DataFrame, results: DataFrame, how: str) -> tuple[DataFrame, list[str]]:
    """The documents as they are, joined to results by ``doc_id`` and ``text_hash``.

    Further columns of ``results`` follow under names that no column of the
    documents has, which are returned too.
    """
    key = unused_names(documents, "document", "text_hash")
    others = [column for column in results.columns if column not in ("doc_id", "text_hash")]
    names = unused_names(documents, *others)
    own = {
        key[0]: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
        key[1]: F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))),
    }
    results = results.select(F.col("doc_id").alias(key[0]), F.col("text_hash").alias(key[1]), *(F.col(a).alias(b) for a, b in zip(others, names)))
    joined = documents.withColumns(own).join(results.hint("shuffle_hash") if how == "left" else results, key, how)
    return joined.select(*documents.columns, *names), names


def given_id(name: str = "doc_id") -> Column:
    """The id as the caller stored it: null where the operator used ``NO_ID``."""
    return F.when(F.col(name) != NO_ID, F.col(name)).alias(name)


def by_hash_range(rows: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """Deal rows out by equal ranges of a uniform 64-bit hash and sort each task's rows.

    Hashes are uniform, so the ranges need no sampling pass over the data.
    """
    width = 64 - (HASH_RANGES.bit_length() - 1)
    return rows.repartition(F.shiftright(key, width)).sortWithinPartitions(key, *order)


def materialised(rows: DataFrame) -> DataFrame:
    """Rows written once to the shared checkpoint folder and read from there."""
    return cut_lineage(rows)
