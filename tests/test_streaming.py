"""Streaming jobs end in the same state as their batch counterparts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import assert_same_rows, plain_rows, spark_rows
from pyspark.sql import functions as F

from kirana.plans import batches as batch_jobs
from kirana.plans import listings as listing_jobs
from kirana.streaming import listing_files, order_batches, revenue
from kirana.streaming.sources import stream_parquet


def test_stream_revenue_by_status(spark, sf, duck):
    got = spark_rows(revenue.stream_revenue_by_status(spark, sf))
    assert_same_rows(got, plain_rows(duck.execute(revenue.STREAM_REVENUE_BY_STATUS_SQL).fetchall()))


def test_stream_revenue_restart_counts_rows_once(spark, sf, duck):
    src = tempfile.mkdtemp(prefix="kirana-src-")
    state = tempfile.mkdtemp(prefix="kirana-state-")
    orders = spark.read.parquet(os.path.join(sf, "shop_orders.parquet"))
    halves = orders.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(os.path.join(src, "part-a"))
    query, store = revenue.start_revenue_by_status(stream_parquet(spark, src + "/part-*"), state)
    query.awaitTermination()
    halves[1].write.parquet(os.path.join(src, "part-b"))
    query, store = revenue.start_revenue_by_status(stream_parquet(spark, src + "/part-*"), state)
    query.awaitTermination()
    got = spark_rows(store.read("revenue_by_status").select("status", "order_count", "total_revenue"))
    assert_same_rows(got, plain_rows(duck.execute(revenue.STREAM_REVENUE_BY_STATUS_SQL).fetchall()))


def test_stream_listing_files_equals_batch_cleaning(spark, sf):
    got = spark_rows(listing_files.stream_listing_files(spark, sf))
    want = spark_rows(listing_jobs.clean_listing_files(spark, sf))
    assert_same_rows(got, want)


def test_stream_order_batches_equals_arrival_order_fold(spark, sf):
    got = spark_rows(order_batches.stream_order_batches(spark, sf))
    want = spark_rows(batch_jobs.apply_order_batches(spark, sf))
    assert_same_rows(got, want)


def _write_chunks(spark, sf, root, bounds):
    """Split the incoming tables by arrival time into numbered chunk folders.

    ``bounds`` lists (chunk number, from, to) in the order chunks land, so a
    chunk of earlier deliveries can land after later ones.
    """
    for name in ("order_batches", "batch_lines"):
        df = spark.read.parquet(os.path.join(sf, f"{name}.parquet"))
        for no, lo, hi in bounds:
            part = df.where((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
            part.coalesce(1).write.parquet(os.path.join(root, name, f"chunk-{no}"))


def test_stream_order_batches_late_chunks_and_restart(spark, sf):
    times = spark.read.parquet(os.path.join(sf, "order_batches.parquet")).agg(
        F.expr("percentile_approx(received_at, array(0.33, 0.66))").alias("q")
    ).first()["q"]
    lo, hi = min(times), max(times)
    start, end = dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)
    root = tempfile.mkdtemp(prefix="kirana-chunks-")
    state = tempfile.mkdtemp(prefix="kirana-state-")
    # The middle third lands last, after the newest deliveries.
    _write_chunks(spark, sf, root, [(1, start, lo), (2, hi, end)])

    def run():
        query, store = order_batches.start_order_batch_stream(
            spark,
            sf,
            stream_parquet(spark, os.path.join(root, "order_batches") + "/chunk-*", 1),
            stream_parquet(spark, os.path.join(root, "batch_lines") + "/chunk-*", 1),
            state,
        )
        query.awaitTermination()
        return store

    run()
    _write_chunks(spark, sf, root, [(3, lo, hi)])
    store = run()
    got = spark_rows(store.read("delivery_report").select("batch_id", "received_at", "applied", "failed_rules"))
    want = spark_rows(batch_jobs.apply_order_batches(spark, sf))
    assert_same_rows(got, want)
    final_products = spark_rows(store.read("products"))
    assert_same_rows(
        final_products,
        spark_rows(batch_jobs.apply_all_deliveries(spark, sf).read("products")),
    )


def test_stream_listing_files_restart_neither_loses_nor_repeats(spark, sf):
    files = spark.read.parquet(os.path.join(sf, "listing_files.parquet"))
    names = sorted(r.file_name for r in files.select("file_name").distinct().collect())
    src = tempfile.mkdtemp(prefix="kirana-landed-")
    state = tempfile.mkdtemp(prefix="kirana-state-")
    first, rest = names[: len(names) // 2], names[len(names) // 2 :]
    files.where(F.col("file_name").isin(first)).write.parquet(os.path.join(src, "landing-1"))

    def run():
        query, out = listing_files.start_listing_stream(stream_parquet(spark, src + "/landing-*", 1), state)
        query.awaitTermination()
        return out

    run()
    # The rest lands, and the first files land a second time.
    files.where(F.col("file_name").isin(rest)).write.parquet(os.path.join(src, "landing-2"))
    files.where(F.col("file_name").isin(first)).write.parquet(os.path.join(src, "landing-3"))
    out = run()
    got = spark_rows(spark.read.parquet(out))
    assert_same_rows(got, spark_rows(listing_jobs.clean_listing_files(spark, sf)))
