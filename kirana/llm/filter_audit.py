"""How filters on documents overlap, in every order they could run in.

Five filters are judged once on every whole text. A byte transducer driven by a
table reads the UTF-8 text in one pass: its state is whether it stands inside a
word, and each step says whether a word begins or ends and whether the byte
starts a code point or is a capital or a symbol. The words it marks go into a
hash table that compares their bytes, which gives the distinct ones.

Which filters a document fails settles what happens to it in each order, so
documents are counted by their failures first. The orders are then played
through on those few counts, not on documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.tables import NO_ID, read_documents
from kirana.llm.words import SPACES, text_bytes, text_groups
from kirana.sources.tables import read_table

FILTERS = {
    "A": "fewer than LEAST_WORDS words",
    "B": "fewer than LEAST_DISTINCT percent of the words are distinct",
    "C": "more than MOST_CAPITALS percent of the code points are A-Z",
    "D": "holds one of SYMBOLS",
    "E": "the same text as a document with a smaller id",
}
LEAST_WORDS = 100
LEAST_DISTINCT = 80
MOST_CAPITALS = 10
SYMBOLS = b"#$%&*|"

BLOCK_BYTES = 1 << 20  # read in one step; bounds the working memory of a very long text
OUTSIDE, INSIDE = 0, 1  # the states
BEGINS, ENDS, CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16  # what a step can say


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and what a step says, by state and byte."""
    after = np.full(256, INSIDE, np.uint8)
    after[list(SPACES)] = OUTSIDE
    says = np.zeros((2, 256), np.uint8)
    says[OUTSIDE, after == INSIDE] |= BEGINS
    says[INSIDE, after == OUTSIDE] |= ENDS
    says[:, [b for b in range(256) if b & 0xC0 != 0x80]] |= CODE_POINT
    says[:, ord("A") : ord("Z") + 1] |= CAPITAL
    says[:, list(SYMBOLS)] |= SYMBOL
    return after, says


AFTER, SAYS = transducer()


def read_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """One pass over texts that lie one after another: starts and ends of words, and counts per text.

    The state after a byte does not depend on the one before it, so a whole
    block of bytes takes its steps at once. Every text begins outside a word.
    """
    starts, ends = [], []
    counts = {what: np.zeros(len(offsets) - 1, np.int64) for what in (CODE_POINT, CAPITAL, SYMBOL)}
    for at in range(0, len(data), BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES]
        state = np.empty(len(part), np.uint8)
        state[0] = AFTER[data[at - 1]] if at else OUTSIDE
        state[1:] = AFTER[part[:-1]]
        first, last = np.searchsorted(offsets, (at, at + len(part)))
        edges = np.unique(offsets[first:last]) - at
        ends.append(at + edges[state[edges] == INSIDE])  # the end of a text ends its last word
        state[edges] = OUTSIDE
        said = SAYS[state, part]
        starts.append(at + np.flatnonzero(said & BEGINS))
        ends.append(at + np.flatnonzero(said & ENDS))
        for what, count in counts.items():
            count += np.diff(np.searchsorted(np.flatnonzero(said & what), offsets - at))
    if len(data) and AFTER[data[-1]] == INSIDE:
        ends.append([len(data)])
    starts, ends = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (starts, ends))
    return starts, np.sort(ends), counts


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its SHA-256 and the filters it fails by its own text, as letters."""
    for batch in chain.from_iterable(map(text_groups, batches)):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, counts = read_texts(data, offsets)
        first = np.searchsorted(starts, offsets)
        raw, starts, ends = data.tobytes(), starts.tolist(), ends.tolist()
        words, distinct = np.diff(first), []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            distinct.append(len({raw[start:end] for start, end in zip(starts[a:b], ends[a:b])}))
        fails = {
            "A": words < LEAST_WORDS,
            "B": 100 * np.array(distinct, np.int64) < LEAST_DISTINCT * words,
            "C": 100 * counts[CAPITAL] > MOST_CAPITALS * counts[CODE_POINT],
            "D": counts[SYMBOL] > 0,
        }
        failed = ["".join(letter for letter, fail in zip(fails, row) if fail) for row in zip(*(f.tolist() for f in fails.values()))]
        digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(failed, pa.string())],
            ["doc_id", "part", "digest", "failed"],
        )


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by language and failed filters: ``part``, ``failed``, ``n``, ``good``, ``toxic``.

    ``failed`` has the letters of ``FILTERS``. Copies are counted where they are
    read and then per text, so a text with very many copies is a few rows.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    judged = texts.mapInArrow(judge, "doc_id long, part string, digest binary, failed string")
    judged = judged.groupBy("doc_id", "part", "digest", "failed").agg(F.count("*").alias("rows"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = judged.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    groups = marked.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("rows").alias("rows"), F.min(F.struct("doc_id", "rows")).alias("first")
    )
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id") == least, F.col("first.rows")).otherwise(0)
    split = groups.withColumn("originals", originals).select(
        "part",
        "good",
        "toxic",
        F.inline(
            F.array(
                F.struct(F.col("failed"), F.col("originals").alias("n")),
                F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("rows") - F.col("originals")).alias("n")),
            )
        ),
    )
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n"))).alias("good"), F.sum(F.when(F.col("toxic"), F.col("n"))).alias("toxic")
    )


def play_orders(counts: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, over the counts of ``failure_counts``."""
    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    steps = counts.withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("before", "filter")
    )
    fails = F.contains("failed", "filter")
    earlier = F.expr("translate(failed, left(filter_order, before), '') != failed")  # a filter before this one

    def total(condition: Column, value: Column | str = "n") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value)), F.lit(0)).cast("long")

    # A document is removed by the first filter it fails, so each of them removes it in an equal share of the orders.
    share = F.expr(f"n * {len(list(permutations(FILTERS)))} div greatest(length(failed), 1)")
    return steps.groupBy("part", "filter_order", (F.col("before") + 1).alias("step")).agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order of the filters.

    Returns one row per ``part`` (language), ``filter_order`` and ``step``:
    documents ``kept`` after it and ``removed`` by it, those ``redundant``
    because an earlier filter took them, ``unique_fails`` that no other filter
    catches, labelled ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, what the step's filter removes added up over all orders.

    A null text is empty and a null language the empty part. A null id sorts
    before all others; rows that share id and text are not copies of each other.
    A document labelled several times has a label if any row says so. Other
    columns are ignored; an empty table has no parts and gives no rows.
    """
    return play_orders(failure_counts(documents, labels))


def audit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over all stored documents and labels."""
    return audit_filters(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
