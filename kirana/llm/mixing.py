"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is as large as the corpus and is handed out in equal blocks of words.
Sources get blocks by highest quotients against their targets. A source's groups
of shards get its blocks the same way against their sizes, and within each group
its shards do, which gives every shard a whole number of blocks. Shards are
handed theirs by Spark, so only totals of whole groups are gathered. A shard then lays its documents in a
seeded order and takes that many blocks from the front, going round again when
its quota is more than it holds.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.tables import NO_ID, join_to_documents, materialised, read_documents
from kirana.llm.words import text_bytes, word_spans

SOURCE_WEIGHTS = (5, 2, 1)  # repeating over the sources in order
MOST_REPEATS = 3  # times a source or document may be used
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 20_000  # of one source, about; bounds what one task orders
GROUP_SHARDS = 1_000  # whose blocks one task hands out
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words each source should give, by weight, at most ``MOST_REPEATS`` times its size.

    Weights follow the sources by code point, null last. What a full source
    cannot give is shared out among the others by weight until none is over.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    free, left = set(order), float(sum(sizes.values()))
    while free:
        total = sum(weights[s] for s in free)
        shares = {s: left * weights[s] / total for s in order if s in free}
        full = {s for s in free if shares[s] > MOST_REPEATS * sizes[s]}
        if not full:
            return targets | shares
        targets |= {s: float(MOST_REPEATS * sizes[s]) for s in full}
        left -= sum(MOST_REPEATS * sizes[s] for s in full)
        free -= full
    return targets


def apportion(votes: Sequence[float], seats: int) -> list[int]:
    """Sainte-Laguë: each seat goes to the highest quotient votes / (2 * seats so far + 1).

    All but the last few seats are known from rounding with a slightly larger
    divisor, which never gives a party too many; ties go to the earlier party.
    """
    total = sum(votes)
    if total <= 0 or seats <= 0:
        return [0] * len(votes)
    sure = max(0, seats - len(votes))
    given = [math.floor(v * sure / total + 0.5) if sure else 0 for v in votes]
    quotients = [(-v / (2 * g + 1), i) for i, (v, g) in enumerate(zip(votes, given)) if v > 0]
    heapq.heapify(quotients)
    for _ in range(seats - sum(given)):
        _, i = quotients[0]
        given[i] += 1
        heapq.heapreplace(quotients, (-votes[i] / (2 * given[i] + 1), i))
    return given


def mix_sources(documents: DataFrame, seed: int = 17) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` of its source and ``taken``, repeats counted
    and at most ``MOST_REPEATS`` times the size. A null text has no words; a
    null source is a source of its own. ``text_hash`` tells apart rows that
    share a ``doc_id``. The same rows and seed give the same mix. The sources
    are a short list: their totals, and one total per ``GROUP_SHARDS`` shards of
    ``SHARD_DOCUMENTS`` documents, are what leaves the executors.
    """
    spark = documents.sparkSession
    sized = materialised(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    targets = source_targets({r["source"]: r["size"] for r in totals})
    sources = spark.createDataFrame(
        [(r["source"], r["size"], targets[r["source"]], math.ceil(r["rows"] / SHARD_DOCUMENTS)) for r in totals],
        "name string, source_size long, target double, shards long",
    )
    sharded = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), "shards")
    )

    shard_sizes = sharded.groupBy("source", "shard").agg(F.sum("size").alias("size")).withColumn("part", F.floor(F.col("shard") / GROUP_SHARDS))
    shard_sizes = materialised(shard_sizes)
    groups = defaultdict(list)
    for r in shard_sizes.groupBy("source", "part").agg(F.sum("size").alias("size")).orderBy("source", "part").collect():
        groups[r["source"]].append((r["part"], r["size"]))
    names = sorted(groups, key=lambda s: (s is None, s or ""))
    blocks = apportion([targets[s] for s in names], round(sum(targets.values()) / BLOCK_WORDS))
    given = {
        (name, part): quota
        for name, own in zip(names, blocks)
        for (part, _), quota in zip(groups[name], apportion([size for _, size in groups[name]], own))
    }
    given = spark.createDataFrame([(*key, quota) for key, quota in given.items()], "given_source string, given_part long, blocks long")

    def hand_out(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("shard")
        quotas = np.array(apportion(own["size"].tolist(), int(own["blocks"].iloc[0])), dtype=np.int64) * BLOCK_WORDS
        return own.assign(quota=np.minimum(quotas, MOST_REPEATS * own["size"]))[["source", "shard", "size", "quota"]]

    of_group = F.col("source").eqNullSafe(F.col("given_source")) & (F.col("part") == F.col("given_part"))
    quotas = (
        shard_sizes.join(given, of_group)
        .groupBy("given_source", "part")
        .applyInPandas(hand_out, "source string, shard long, size long, quota long")
        .toDF("quota_source", "quota_shard", "shard_size", "quota")
    )
    same = F.col("source").eqNullSafe(F.col("quota_source")) & (F.col("shard") == F.col("quota_shard"))
    line = (
        Window.partitionBy("source", "shard")
        .orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "text_hash")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum("size").over(line), F.lit(0))
    rounds = F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1)))
    rest = F.col("quota") - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.least(F.greatest(rest - before, F.lit(0)), "size")
    return sharded.join(quotas, same).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "text_hash"
    )


def take_mix(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed documents themselves, with all their columns.

    A document appears once for every full time the mix takes it. Where a
    shard's quota ends inside a document, that one ends with the last word
    taken. Rows equal in id and text each appear as the most taken of them.
    """
    names = documents.columns
    taken = mix_sources(documents, seed).where("taken > 0")
    taken = taken.groupBy(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text_hash").agg(
        F.max("taken").alias("taken"), F.max("size").alias("size")
    )
    joined, added = join_to_documents(documents, taken, "inner")

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, size = (batch.column(c).to_numpy() for c in added)
            whole, rest = taken // size, taken % size
            documents_only = batch.select(names)
            yield documents_only.take(pa.array(np.repeat(np.arange(batch.num_rows), whole)))
            for row in np.flatnonzero(rest).tolist():
                part = documents_only.slice(row, 1)
                data, offsets = text_bytes(part.column("text"))
                _, ends, _ = word_spans(data, offsets)
                text = pa.array([data[: ends[rest[row] - 1]].tobytes().decode()], pa.string())
                yield part.set_column(part.schema.get_field_index("text"), "text", text)

    return joined.mapInArrow(copy, documents.schema)


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all stored documents."""
    return mix_sources(read_documents(spark, data_dir))
