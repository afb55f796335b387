"""Run SQL text over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``query`` with each DataFrame visible under its name.

    Spark parses, optimises and plans the statement; the tables are lazy, so
    filters and projections in the SQL reach the underlying scans. The caller's
    own temporary views of the same names are as before afterwards.
    """
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:
        for name in tables:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
