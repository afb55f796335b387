"""Apply order batch deliveries continuously as they arrive.

Order rows and line rows are read as two streams and merged into one stream
of tagged rows. Each trigger skips itself if it is already committed (a
replayed trigger) and otherwise hands its rows to the same step as the batch
job, ``kirana.plans.batches.apply_deliveries``, which also deals with late
deliveries. The tables always equal applying all deliveries seen in arrival
order.

Stopping and restarting the query resumes from its checkpoint; a trigger that
was committed but not yet acknowledged is recognised by its number in the
newest commit record, so no delivery is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.plans.batches import LINE_ROWS, ORDER_ROWS, STORED, apply_deliveries, report_columns
from kirana.session import work_dir
from kirana.sources.store import TableStore
from kirana.sources.tables import table_path
from kirana.streaming.sources import stream_table

def tagged_rows(order_stream: DataFrame, line_stream: DataFrame) -> DataFrame:
    """One stream of order rows and line rows, told apart by ``kind``."""
    orders = order_stream.select(*ORDER_ROWS).withColumn("kind", F.lit("order"))
    lines = line_stream.select(*LINE_ROWS).withColumn("kind", F.lit("line"))
    return orders.unionByName(lines, allowMissingColumns=True)


def apply_trigger(store: TableStore, rows: DataFrame, epoch: int) -> None:
    """Check and apply the deliveries of one trigger, once."""
    if epoch <= store.epoch() or rows.isEmpty():
        return
    rows = rows.persist()
    try:
        orders = rows.where(F.col("kind") == "order").select(*ORDER_ROWS)
        lines = rows.where(F.col("kind") == "line").select(*LINE_ROWS)
        apply_deliveries(store, orders, lines, f"epoch {epoch}", epoch)
    finally:
        rows.unpersist()


def start_order_batch_stream(
    spark: SparkSession,
    data_dir: str,
    order_stream: DataFrame,
    line_stream: DataFrame,
    state_dir: str,
    trigger: dict | None = None,
):
    """Start applying deliveries from the two streams; returns the query and the store."""
    store = TableStore(spark, state_dir, {n: table_path(data_dir, n) for n in STORED})
    query = (
        tagged_rows(order_stream, line_stream)
        .writeStream.option("checkpointLocation", f"{state_dir}/_checkpoint")
        .foreachBatch(lambda batch, epoch: apply_trigger(store, batch, epoch))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return query, store


def stream_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming batches through the continuous job; return every delivery's decision."""
    state_dir = work_dir(spark, "stream_order_batches")
    query, store = start_order_batch_stream(
        spark,
        data_dir,
        stream_table(spark, data_dir, "order_batches"),
        stream_table(spark, data_dir, "batch_lines"),
        state_dir,
    )
    query.awaitTermination()
    return report_columns(store.read("delivery_report"), "applied", "failed_rules")
