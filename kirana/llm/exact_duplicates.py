"""Exact duplicates: counting quotient filters, then a check of whole texts.

Every task reduces its documents to 64-bit fingerprints and builds a counting
quotient filter of them: the top bits of a fingerprint, its quotient, name a
run, and the run holds the sorted remainders with a count each. Filters of
different tasks merge without loss, run by run, by adding up the counts of
equal remainders, so a text with a billion copies is one entry per task.

Texts whose fingerprint the merged filters count once are unique and go no
further. The others are compared by the SHA-256 of every byte. Their copies are
counted where they are read, before any are brought together, so that no task
gets all copies of one text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.tables import given_id, id_and_text, materialised, read_documents
from kirana.llm.words import text_bytes
from kirana.operators.joins import bounded_broadcast

RUN_ENTRIES = 50_000  # distinct fingerprints of one run, about; bounds a merge
FILTER_ROWS = 4_000_000  # documents in one filter; a task with more builds several
COUNTED_ROWS = 500_000  # documents whose copies are counted at once
COPIES = ["fingerprint", "digest", "size", "doc_id", "row"]
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z to a-z, all else unchanged


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: id, 64-bit fingerprint and SHA-256 of the lower-cased text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        data = data.tobytes().translate(LOWER)
        texts = [data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.array([xxhash.xxh3_64_intdigest(t) for t in texts], dtype=np.uint64).view(np.int64)),
                pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
            ],
            ["doc_id", "fingerprint", "digest"],
        )


def filter_runs(values: np.ndarray, counts: np.ndarray, quotient_bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """A counting quotient filter as its runs: quotient, sorted remainders, counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    values, counts = values[first], np.add.reduceat(counts, first) if len(first) else counts
    quotients = values >> np.uint64(64 - quotient_bits)
    edges = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1], True]) if len(values) else []
    remainders = values & np.uint64((1 << (64 - quotient_bits)) - 1)
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(quotients[a]), remainders[a:b].tobytes(), counts[a:b].tobytes()


def repeated_fingerprints(prints: DataFrame, quotient_bits: int) -> DataFrame:
    """Fingerprints that the merged filters count more than once."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def built(values: list[np.ndarray]) -> pa.RecordBatch:
            values = np.concatenate(values)
            runs = filter_runs(values, np.ones(len(values), np.int64), quotient_bits)
            return pa.RecordBatch.from_pylist(
                [{"quotient": q, "remainders": r, "counts": c} for q, r, c in runs],
                pa.schema([("quotient", pa.int64()), ("remainders", pa.binary()), ("counts", pa.binary())]),
            )

        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch.column("fingerprint").to_numpy().view(np.uint64))
            rows += batch.num_rows
            if rows >= FILTER_ROWS:
                yield built(waiting)
                waiting, rows = [], 0
        if rows:
            yield built(waiting)

    def merge(key, runs):
        import pandas as pd

        remainders = np.frombuffer(b"".join(runs["remainders"]), np.uint64)
        counts = np.frombuffer(b"".join(runs["counts"]), np.int64)
        values, which = np.unique(remainders, return_inverse=True)
        totals = np.zeros(len(values), np.int64)
        np.add.at(totals, which, counts)
        values = values | np.uint64(int(key[0]) << (64 - quotient_bits))
        return pd.DataFrame({"fingerprint": values[totals > 1].view(np.int64)})

    runs = prints.select("fingerprint").mapInArrow(build, "quotient long, remainders binary, counts binary")
    return runs.groupBy("quotient").applyInPandas(merge, "fingerprint long")


def count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text among many documents: how many have it, and the last of them by id."""

    def counted(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting).sort_by([("doc_id", "ascending"), ("row", "ascending")])
        groups = table.group_by(["fingerprint", "digest"], use_threads=False)
        table = groups.aggregate([("row", "count"), ("doc_id", "last"), ("row", "last")])
        return table.select(["fingerprint", "digest", "row_count", "doc_id_last", "row_last"]).rename_columns(COPIES).to_batches()

    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= COUNTED_ROWS:
            yield from counted(waiting)
            waiting, rows = [], 0
    if rows:
        yield from counted(waiting)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal apart from the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    the group), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased
    text. A null text counts as empty, and empty texts are equal to each other.
    A null id sorts before all others. Of rows that tie for the largest id one
    stays. Other columns are ignored; an empty table gives an empty result.
    """
    prints = materialised(
        id_and_text(documents)
        .mapInArrow(fingerprints, "doc_id long, fingerprint long, digest binary")
        .withColumn("row", F.monotonically_increasing_id())
    )
    quotient_bits = max(4, math.ceil(math.log2(max(1, prints.count()) / RUN_ENTRIES + 1)))
    repeated = materialised(repeated_fingerprints(prints, quotient_bits))
    groups = materialised(
        prints.mapInArrow(count_copies, "fingerprint long, digest binary, size long, doc_id long, row long")
        .join(bounded_broadcast(repeated), "fingerprint")
        .groupBy("fingerprint", "digest")
        .agg(F.sum("size").alias("size"), F.max(F.struct("doc_id", "row")).alias("keep"))
        .where("size > 1")
    )
    joined = prints.join(bounded_broadcast(groups), ["fingerprint", "digest"], "left")
    return joined.select(
        given_id(),
        F.when(F.col("keep").isNull(), given_id())
        .when(F.col("keep.doc_id") != F.lit(-(2**63)), F.col("keep.doc_id"))
        .alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all stored documents."""
    return exact_duplicates(read_documents(spark, data_dir))
