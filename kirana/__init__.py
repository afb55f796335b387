"""kirana: retail data jobs on Apache Spark.

The package profiles and cleans scraped product listings, answers sales
questions over customers, products, orders and order lines, checks tables
against declared data-quality rules, and applies batches of new orders all
or nothing. Every job is a DataFrame or Spark SQL plan built from Spark's own
functions, so the same code runs on a laptop or a cluster.

Layout:

* ``kirana.sources``   - table loading, declared schemas, CSV in and out, SQL.
* ``kirana.functions`` - column expressions (price parsing, line value, tiers).
* ``kirana.operators`` - DataFrame-in, DataFrame-out building blocks.
* ``kirana.plans``     - whole jobs of ``(spark, data_dir)`` over stored tables.
* ``kirana.streaming`` - Structured Streaming versions of the jobs.
"""

from kirana.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
