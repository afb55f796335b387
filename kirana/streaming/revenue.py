"""Running order count and revenue per status over a stream of order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.session import work_dir
from kirana.sources.store import TableStore
from kirana.streaming.sources import stream_table


def start_revenue_by_status(orders: DataFrame, state_dir: str, trigger: dict | None = None):
    """Keep the per-status count and revenue current as order rows arrive.

    The aggregation state lives in the stream's checkpoint, so a restarted
    query resumes from the last completed trigger and counts no row twice.
    Each trigger commits the complete result as a new version of the
    ``revenue_by_status`` table in a ``TableStore`` at ``state_dir``; a
    trigger replayed after a failure finds its version and writes nothing.
    Returns the running query and the store.
    """
    store = TableStore(orders.sparkSession, state_dir, {})
    result = orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_revenue")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        if epoch > store.epoch():
            store.commit(replaced={"revenue_by_status": batch}, tag=f"epoch {epoch}", epoch=epoch)

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
        .foreachBatch(publish)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start(), store


def stream_revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored orders through the running aggregation and return its final result."""
    state_dir = work_dir(spark, "stream_revenue_by_status")
    query, store = start_revenue_by_status(stream_table(spark, data_dir, "shop_orders"), state_dir)
    query.awaitTermination()
    return store.read("revenue_by_status").select("status", "order_count", "total_revenue")


STREAM_REVENUE_BY_STATUS_SQL = """
SELECT status, COUNT(*) AS order_count, SUM(total_amount) AS total_revenue FROM shop_orders GROUP BY status
"""
