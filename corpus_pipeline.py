"""From raw documents to packed training sequences, stage by stage.

Low-quality documents go, lines that many documents share are removed, one of
each group of near duplicates stays, sources are mixed to their weights, and
what is left is packed. Each stage is written before the next one reads it, so
a stopped run has lost one stage at most and no plan spans two of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import line_duplicates, mixing, near_duplicates, neighbour_votes, packing
from kirana.llm.tables import read_documents
from kirana.session import work_dir
from kirana.sources.tables import read_table


def with_lengths(documents: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with the text after an edit."""
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their nearest labelled neighbours call good."""
    model = neighbour_votes.fit_neighbours(docs, read_table(spark, sf_dir, "labels"))
    return neighbour_votes.good_documents(docs, model)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return with_lengths(line_duplicates.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the amounts that their sources' weights ask for."""
    return with_lengths(mixing.take_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every token of the mix lies in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    folder, result = work_dir(spark, "corpus"), read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, result, sf_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
