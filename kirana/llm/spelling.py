"""Spelling variants in a corpus, grouped under their most frequent form.

Comparing all words with each other is out of reach, and so is looking up every
string one edit away, as there are too many letters to insert. So letters are
first reduced to a few symbols. Words one edit apart reduce to strings at most
one edit apart, whose full neighbourhood is small: each word looks up all
strings near its reduced form among the reduced forms of the others. What meets
there is compared on the original spelling.

Reduced strings are looked up by a 64-bit hash that follows an edit without
reading the whole word again, so even a word of a million letters has cheap
neighbours. Equal strings have equal hashes, and false matches fail the
comparison that follows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.exact_duplicates import LOWER
from kirana.llm.tables import materialised, read_documents
from kirana.llm.words import Powers, mix, text_bytes
from kirana.operators.joins import bounded_broadcast

LEAST_LETTERS = 6
LEAST_COUNT = 5  # occurrences of a word in the corpus
LEAST_RATIO = 5  # times a form must be more frequent than its variant
SLIP_EVERY = 199  # one in so many (document, run) pairs loses a letter
RUNS = re.compile(rf"[A-Za-z\u00C0-\u00FF]{{{LEAST_LETTERS},}}")
SYMBOLS = 8  # a letter's symbol is its code point modulo this, which spreads frequent letters evenly
COUNTED_WORDS = 200_000  # held by a task before they are sent on
BLOCK_KEYS = 1 << 18  # neighbours made at once, about

_POWERS = Powers(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(20250131).integers(1, 2**64, SYMBOLS, dtype=np.uint64)


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their occurrences, added up over many texts before they leave the task."""

    def table(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter[str] = Counter()
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        offsets = offsets.tolist()
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
            text = data[a:b].tobytes().translate(LOWER).decode("utf-8", "replace")
            own = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for word, n in Counter(RUNS.findall(text)).items():
                check = zlib.crc32(word.encode(), own)
                if check % SLIP_EVERY == 0:
                    at = check % len(word)
                    word = word[:at] + word[at + 1 :]
                    if len(word) < LEAST_LETTERS:
                        continue
                counts[word] += n
            if len(counts) >= COUNTED_WORDS:
                yield table(counts)
                counts = Counter()
    yield table(counts)


def count_words(documents: DataFrame) -> DataFrame:
    """Words of ``LEAST_LETTERS`` or more with ``LEAST_COUNT`` occurrences or more: ``word``, ``n``.

    One in ``SLIP_EVERY`` pairs of document and word is written with a letter
    missing, the same one in every run, so that even clean text has variants.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(count_runs, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def reduced(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and reduced forms of a batch's words, those of one length together as the rows of a matrix."""
    ids = batch.column("id").to_numpy()
    words = [word.encode("latin-1") for word in batch.column("word").to_pylist()]
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, BLOCK_KEYS // (2 * SYMBOLS * length))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            letters = np.frombuffer(b"".join(words[row] for row in some), np.uint8).reshape(len(some), length)
            yield ids[some], letters % SYMBOLS


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Hashes of every row's first 0, 1, 2... symbols, before mixing."""
    sums = np.zeros((len(symbols), symbols.shape[1] + 1), np.uint64)
    np.cumsum(_VALUES[symbols] * _POWERS.to(symbols.shape[1] + 1)[0][: symbols.shape[1]], axis=1, out=sums[:, 1:])
    return sums


def neighbour_hashes(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of each row and of all strings one edit from it, some positions at a time."""
    sums, length = prefix_sums(symbols), symbols.shape[1]
    whole, up = sums[:, -1:], _POWERS.to(length + 1)[0]
    base, inverse = np.uint64(_POWERS.base), np.uint64(_POWERS.inverse)
    yield whole
    step = max(1, BLOCK_KEYS // (2 * SYMBOLS * len(symbols)))
    for at in range(0, length + 1, step):
        to = min(length, at + step)
        before, after, own = sums[:, at:to], sums[:, at + 1 : to + 1], symbols[:, at:to]
        yield before + (whole - after) * inverse  # without this symbol
        for other in range(1, SYMBOLS):  # another in its place
            yield before + _VALUES[(own + other) % SYMBOLS] * up[at:to] + (whole - after)
        before = sums[:, at : at + step]
        for value in _VALUES:  # one more before it
            yield before + value * up[at : at + before.shape[1]] + (whole - before) * base


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words exactly one edit apart, both ways: ``id``, ``near``, ``near_word``, ``near_n``.

    ``words`` has ``id``, ``word`` and ``n``. Neighbourhoods travel as hashes
    and ids only; a pair that meets in several places is compared once.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, symbols in reduced(batch):
                yield pa.RecordBatch.from_arrays([pa.array(mix(prefix_sums(symbols)[:, -1]).view(np.int64)), pa.array(ids)], ["key", "near"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, symbols in reduced(batch):
                for keys in neighbour_hashes(symbols):
                    columns = [pa.array(mix(keys.ravel()).view(np.int64)), pa.array(np.repeat(ids, keys.shape[1]))]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "id"])

    spelled = words.select("id", "word")
    met = spelled.mapInArrow(neighbours, "key long, id long").join(bounded_broadcast(spelled.mapInArrow(own, "key long, near long")), "key")
    pairs = met.where("id != near").select("id", "near").distinct()
    others = words.select(F.col("id").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    return pairs.join(spelled, "id").join(others, "near").where(F.levenshtein("word", "near_word", 1) == 1).select("id", *others.columns)


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word of the corpus with the form it is a variant of.

    Words are runs of letters up to U+00FF, with A-Z in lower case; see
    ``count_words``. Returns ``word``, its occurrences ``n``, ``n_near`` other
    words one edit away, and ``form``, the most frequent of them (the first in
    code-point order of equals), with ``form_n``, if it is ``LEAST_RATIO`` times
    as frequent. ``root`` is where following forms ends: the word itself
    without one.

    A null text has no words and a null id counts as an empty one. Repeated rows
    are counted each. Other columns are ignored; an empty table gives no rows.
    """
    words = materialised(count_words(documents).withColumn("id", F.monotonically_increasing_id()))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near_word", "near"))
    near = near_words(words).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= LEAST_RATIO * F.col("n")
    formed = materialised(
        words.join(near, "id", "left").select(
            "id",
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            *(F.when(frequent, F.col(f"best.{c}")).alias(alias) for c, alias in (("near", "form_id"), ("near_word", "form"))),
            F.when(frequent, -F.col("best.order")).alias("form_n"),
        )
    )
    # Each form is LEAST_RATIO times as frequent as the last, which bounds the steps to a root; every round doubles them.
    roots = formed.where("form_id is not null").select("id", F.col("form_id").alias("root"))
    most, steps = formed.agg(F.max("n")).first()[0] or 0, 1
    while LEAST_COUNT * LEAST_RATIO ** (steps + 1) <= most:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("onward"))
        roots = materialised(roots.join(onward, "root", "left").select("id", F.coalesce("onward", "root").alias("root")))
        steps *= 2
    spelled = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    return formed.join(spelled, "id", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants over all stored documents."""
    return spelling_variants(read_documents(spark, data_dir))
