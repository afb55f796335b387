"""Clean landed listing CSV files continuously, one pass per new file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.operators import clean
from kirana.session import work_dir
from kirana.sources.csv import parse_csv_text
from kirana.streaming.sources import stream_table


def cleaned_listing_stream(files: DataFrame) -> DataFrame:
    """The cleaning job as a streaming plan over landed files.

    Two pieces of state are kept in the stream's checkpoint: the file names
    already seen (a re-landed file is skipped) and a digest of each cleaned row
    written (a row equal to an earlier one, in any file, is dropped). Both
    grow with the distinct values seen; on a cluster, a RocksDB state store
    keeps them on local disk instead of executor memory.
    """
    once = files.dropDuplicates(["file_name"]).select("file_name", "content")
    rows = parse_csv_text(once, clean.LISTING_SCHEMA).drop("file_name", "record_no")
    return clean.clean_listings(rows)


def start_listing_stream(files: DataFrame, state_dir: str, trigger: dict | None = None):
    """Start writing cleaned rows as Parquet below ``state_dir``/cleaned.

    The file sink and the checkpoint together write every trigger exactly
    once, so a restarted query neither loses nor repeats a file.
    """
    out = f"{state_dir}/cleaned"
    query = (
        cleaned_listing_stream(files)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start(out)
    )
    return query, out


def stream_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed listing files through the cleaning job; return every cleaned row."""
    state_dir = work_dir(spark, "stream_listing_files")
    query, out = start_listing_stream(stream_table(spark, data_dir, "listing_files"), state_dir)
    query.awaitTermination()
    return spark.read.schema(cleaned_listing_stream_schema(spark)).parquet(out)


def cleaned_listing_stream_schema(spark: SparkSession):
    empty = spark.createDataFrame([], "file_name string, content string")
    return cleaned_listing_stream(empty).schema
