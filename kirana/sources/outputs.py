"""Outputs under a stable name, each run's replacing the one before.

An output location is a small ``TableStore``: a run writes new folders there and
commits them as current, so readers see the old output or the new one, never a
mixture, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.session import checkpoint_root
from kirana.sources.csv import write_csv
from kirana.sources.store import TableStore


OUTPUT_DIR = "spark.kirana.output.dir"  # the setting that names where outputs go


def output_location(spark: SparkSession, job: str) -> str:
    """Where a job puts its output when the caller names no place.

    It is the same for every session with the same settings, so a later run
    finds and replaces what an earlier one wrote: below the folder that
    ``OUTPUT_DIR`` names or else the shared ``spark.checkpoint.dir``. Where
    neither is set, it lies beside the session's own checkpoints.
    """
    root = spark.conf.get(OUTPUT_DIR, None) or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/kirana/outputs/{job}"


def current_output(spark: SparkSession, location: str, name: str = "csv") -> str:
    """The folder of the output that is current at a location."""
    return TableStore(spark, location, {}).parts()[name][0].path


def publish_csv(rows: DataFrame, location: str) -> DataFrame:
    """Write rows once, as Parquet and from there as CSV, and make both current.

    Returns the rows read from the written Parquet, so nothing is computed twice
    or held in memory.
    """
    spark = rows.sparkSession
    store = TableStore(spark, location, {})
    stored, text = store.new_path("rows"), store.new_path("csv")
    rows.write.mode("errorifexists").parquet(stored)
    written = spark.read.schema(rows.schema).parquet(stored)
    write_csv(written, text)
    store.commit(written={"rows": stored, "csv": text}, tag="csv")
    return written


def publish_rows(rows: DataFrame, location: str) -> DataFrame:
    """Write rows as Parquet, make them the current output, and return them read back."""
    store = TableStore(rows.sparkSession, location, {})
    store.commit(replaced={"rows": rows}, tag="rows")
    return store.read("rows")
