"""Stored tables read as streams."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from kirana.sources.tables import table_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names one file, asked of the store it lies in."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) == 1 and found[0].isFile()


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or a single file).

    New files appearing in a folder are picked up by later triggers. The
    schema is taken from the data once, when the stream is defined.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), max_files_per_trigger)
