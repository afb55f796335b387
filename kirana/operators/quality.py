"""Data-quality rules as Spark jobs.

Parquet tables carry no keys or checks, so each declared rule of
``kirana.sources.schema`` becomes a job over a DataFrame:

* row rules (required value, bound, allowed values) for one table are all
  counted in a single aggregation pass over that table;
* key rules (primary key, unique) group by the key once; the partial
  aggregation before the shuffle keeps even a very common value cheap;
* links (foreign keys) count the child rows per key value first, then keep
  the values with no parent through an anti join against the parent's
  distinct keys, so the join sees one row per distinct value on each side.

Rule reports name tables as they are stored (``shop_orders`` holds the
declared ``orders`` table).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.text import folded
from kirana.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, keys_of
from kirana.session import cut_lineage, stage
from kirana.sources.schema import STORED_AS, Link, TableSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stored_name(spec: TableSpec) -> str:
    return STORED_AS.get(spec.name, spec.name)


# --------------------------------------------------------------------------
# Key rules


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, and the null key if any row lacks one.

    Columns: ``key_value``, ``occurrences`` (rows with that value).
    """
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | F.col("key_value").isNull())
    )


def shared_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values held by more than one row; nulls never collide."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def folded_collisions(df: DataFrame, key: str, column: str) -> DataFrame:
    """Values of ``column`` shared by several rows once case and surrounding space are ignored.

    One row per folded value held by more than one ``key``: the folded
    value, ``holders`` (distinct keys) and ``spellings`` (distinct raw
    forms). Rows with a null value never collide.
    """
    raw = df.where(F.col(column).isNotNull()).select(key, F.col(column).alias("_raw"))
    return (
        raw.groupBy(folded(F.col("_raw")).alias(column))
        .agg(F.count_distinct(key).alias("holders"), F.count_distinct("_raw").alias("spellings"))
        .where(F.col("holders") > 1)
    )


def key_violation_rows(df: DataFrame, key: str) -> DataFrame:
    """Number of rows whose key is null or shared with another row (one row, ``violations``)."""
    return repeated_keys(df, key).agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("violations")
    )


def unique_violation_rows(df: DataFrame, column: str) -> DataFrame:
    """Number of rows whose non-null value is shared (one row, ``violations``)."""
    return shared_values(df, column).agg(
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("violations")
    )


# --------------------------------------------------------------------------
# Row rules


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null rows per column, zeros included: ``column_name``, ``null_rows``."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "null_rows")


def row_rule_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of every row rule of ``spec`` in one pass over ``df``.

    Columns: ``rule`` ('not_null', 'range' or 'domain'), ``column_name``,
    ``label`` (the bound as written, for range rules) and ``violations``.
    """
    checks: list[tuple[str, str, str, F.Column]] = []
    for c in spec.required:
        checks.append(("not_null", c, c, F.col(c).isNull()))
    for b in spec.bounds:
        checks.append(("range", b.column, b.label, b.broken()))
    for c, allowed in spec.domains.items():
        checks.append(("domain", c, c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
    wide = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, _, cond) in enumerate(checks)])
    labels = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.lit(label).alias("label"),
                 F.col(f"_{i}").alias("violations"))
        for i, (rule, col, label, _) in enumerate(checks)
    ]
    return wide.select(F.explode(F.array(*labels)).alias("r")).select("r.*")


def range_violations(tables: dict[str, DataFrame], specs: tuple[TableSpec, ...]) -> DataFrame:
    """Rows breaking each declared bound: ``rule`` ('table.column > 0' etc.), ``violations``."""
    frames = []
    for spec in specs:
        if not spec.bounds:
            continue
        counts = row_rule_counts(tables[spec.name].select(*{b.column for b in spec.bounds}), _bounds_only(spec))
        frames.append(
            counts.select(
                F.concat(F.lit(stored_name(spec) + "."), F.col("label")).alias("rule"), "violations"
            )
        )
    return _union(frames)


def _bounds_only(spec: TableSpec) -> TableSpec:
    return TableSpec(name=spec.name, schema=spec.schema, key=spec.key, required=(), bounds=spec.bounds)


def domain_violations(df: DataFrame, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Non-null values outside ``allowed``, with their row counts (``rows``)."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# --------------------------------------------------------------------------
# Links


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child key values with no parent row: ``child_key``, ``rows``."""
    per_key = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("child_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = keys_of(parent, parent_column).withColumnRenamed(parent_column, "child_key")
    return per_key.join(parents, "child_key", "left_anti")


# --------------------------------------------------------------------------
# Reports over the four sales tables


def primary_key_report(tables: dict[str, DataFrame], specs: tuple[TableSpec, ...]) -> DataFrame:
    """Repeated or null keys of every table: ``table_name``, ``key_value``, ``occurrences``."""
    return _union(
        [
            repeated_keys(tables[s.name], s.key).select(
                F.lit(stored_name(s)).alias("table_name"), F.col("key_value").cast("bigint"), "occurrences"
            )
            for s in specs
        ]
    )


def not_null_report(tables: dict[str, DataFrame], specs: tuple[TableSpec, ...]) -> DataFrame:
    """Null rows of every required column: ``table_name``, ``column_name``, ``null_rows``."""
    return _union(
        [
            null_counts(tables[s.name].select(*s.required), list(s.required)).select(
                F.lit(stored_name(s)).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
            for s in specs
        ]
    )


def foreign_key_report(tables: dict[str, DataFrame], specs: tuple[TableSpec, ...]) -> DataFrame:
    """Orphan child keys of every link: ``link``, ``child_key``, ``rows``."""
    frames = []
    for s in specs:
        for link in s.links:
            parent_spec = next(p for p in specs if p.name == link.parent_table)
            frames.append(
                orphan_keys(tables[s.name], link.column, tables[parent_spec.name], link.parent_column).select(
                    F.lit(f"{stored_name(s)}.{link.column}").alias("link"),
                    F.col("child_key").cast("bigint"),
                    F.col("rows").cast("bigint"),
                )
            )
    return _union(frames)


def validation_report(tables: dict[str, DataFrame], specs: tuple[TableSpec, ...]) -> DataFrame:
    """Every rule of every table, zero counts included.

    Columns: ``rule``, ``table_name``, ``column_name``, ``violations`` (rows
    breaking the rule, copies counted).
    """
    frames = []
    for s in specs:
        df = tables[s.name]
        name = F.lit(stored_name(s)).alias("table_name")
        frames.append(
            key_violation_rows(df.select(s.key), s.key).select(
                F.lit("primary_key").alias("rule"), name, F.lit(s.key).alias("column_name"), "violations"
            )
        )
        for c in s.unique:
            frames.append(
                unique_violation_rows(df.select(c), c).select(
                    F.lit("unique").alias("rule"), name, F.lit(c).alias("column_name"), "violations"
                )
            )
        frames.append(
            row_rule_counts(df, s).select("rule", name, "column_name", F.col("violations").cast("bigint"))
        )
        for link in s.links:
            parent = next(p for p in specs if p.name == link.parent_table)
            orphans = orphan_keys(df, link.column, tables[parent.name], link.parent_column)
            frames.append(
                orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations")).select(
                    F.lit("foreign_key").alias("rule"), name, F.lit(link.column).alias("column_name"), "violations"
                )
            )
    return _union(frames)


# --------------------------------------------------------------------------
# Rows with the rules they break


def with_broken_rules(tables: dict[str, DataFrame], specs: tuple[TableSpec, ...]) -> dict[str, DataFrame]:
    """The distinct rows of every table with ``failed_rules``, empty for a valid row.

    ``specs`` lists parents before their children, since a link to an invalid
    row is broken too. Every column is required but those that may be unknown by
    declaration.
    """
    judged: dict[str, DataFrame] = {}
    for spec in specs:
        (judged[spec.name],) = judge_rows(tables[spec.name], spec, judged)
    return judged


def judge_rows(table: DataFrame, spec: TableSpec, *parents: dict[str, DataFrame]) -> list[DataFrame]:
    """The distinct rows of one table with ``failed_rules``, once for each set of judged ``parents``.

    The table is read, made distinct and written once for all of them. Its rows
    meet the parents that they are part of on the way, in the same shuffle. What
    the other rules find is reduced to the offending keys before it meets the
    rows, so a common key is one row there.
    """
    columns, optional = table.columns, {c for c in spec.columns if c not in (spec.key, *spec.required)}

    def valid(judged: dict[str, DataFrame], link: Link) -> DataFrame:
        return judged[link.parent_table].where(F.size("failed_rules") == 0)

    rows, joined = table, [link for link in spec.links if link.part_of]
    for i, judged in enumerate(parents):
        for link in joined:
            mark = f"_{link.column}_{i}"
            known = keys_of(valid(judged, link), link.parent_column).select(F.col(link.parent_column).alias(link.column), F.lit(True).alias(mark))
            rows = rows.join(bounded_broadcast(known), link.column, "left")
    rows = stage(rows.distinct())

    offending = [("primary_key", spec.key, rows.groupBy(spec.key).count().where("count > 1").select(spec.key))]
    for c in spec.unique:
        holders = rows.select(c, spec.key).distinct().groupBy(c).count()
        offending.append(("unique", c, holders.where("count > 1").select(c)))
    offending = [(rule, c, cut_lineage(found)) for rule, c, found in offending]
    results = []
    for i, judged in enumerate(parents):
        broken = {
            "not_null": [F.col(c).isNull() for c in columns if c not in optional],
            "range": [b.broken() for b in spec.bounds],
            "domain": [F.col(c).isNotNull() & ~F.col(c).isin(*allowed) for c, allowed in spec.domains.items()],
            "foreign_key": [F.col(link.column).isNotNull() & F.col(f"_{link.column}_{i}").isNull() for link in joined],
        }
        orphans = [
            ("foreign_key", link.column, cut_lineage(orphan_keys(rows, link.column, valid(judged, link), link.parent_column).select("child_key")))
            for link in spec.links
            if not link.part_of
        ]
        marked, small = rows, True
        for n, (rule, column, found) in enumerate(offending + orphans):
            mark = F.col(f"_broken_{n}")
            found, few = found.toDF(f"_broken_{n}"), found.count() <= BROADCAST_MAX_ROWS
            marked, small = marked.join(F.broadcast(found) if few else found, F.col(column) == mark, "left"), small and few
            broken.setdefault(rule, []).append(mark.isNotNull())
        named = [F.when(reduce(lambda a, b: a | b, found), F.lit(rule)) for rule, found in broken.items() if found]
        marked = marked.select(*columns, F.array_sort(F.array_compact(F.array(*named))).alias("failed_rules"))
        results.append(marked if small else stage(marked))  # so that each use does not shuffle the rows again
    return results


def quarantined_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key with an invalid row: the rules its rows broke and how many rows it has."""
    return rows.groupBy(F.col(spec.key).alias("key")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("failed_rules")))).alias("failed_rules"),
        F.count("*").alias("versions"),
    ).select(F.lit(stored_name(spec)).alias("table_name"), "key", "failed_rules", "versions")
