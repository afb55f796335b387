"""Quality rules: document statistics judged by constrained boosted trees.

Two plain rules reject what is too short or repeats itself. The trees judge the
rest from statistics of the whole text. They are fitted on a bounded sample of
labelled documents and may only count symbols, repeated lines and repeated
words against a document, never for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.boosting import Trees, fit_trees
from kirana.llm.labelled import training_labels
from kirana.llm.tables import given_id, id_and_text, materialised, read_documents
from kirana.llm.words import mix, text_bytes, text_groups, window_hashes, word_hashes, word_spans
from kirana.sources.tables import read_table

LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words that may lie in repeated windows
REPEAT_WINDOW = 5
SAMPLE_PER_LABEL = 10_000
GOOD_CHANCE = 0.3  # the trees reject a document below

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits")
# What the trees see, and whether the chance of good quality may rise or fall with it.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "upper": 0, "digits": 0, "line_words": 0}

_SYMBOL, _UPPER, _DIGIT, _START = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_DIGIT[48:58] = True
_START[:128] = _START[192:] = True  # bytes that begin a character


def repeated_words(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which words lie in a window that their own text holds twice or more."""
    windows = window_hashes(hashes, REPEAT_WINDOW)
    row = np.repeat(np.arange(len(words) - 1), np.diff(words))[: len(windows)]
    inside = np.flatnonzero(np.arange(len(windows)) + REPEAT_WINDOW <= words[1:][row])
    keys = mix(windows[inside] + row[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(hashes) + REPEAT_WINDOW, bool)
    repeated[inside[order[1:][same]]] = True
    repeated[inside[order[:-1][same]]] = True
    covered = repeated[: len(hashes)].copy()
    for back in range(1, REPEAT_WINDOW):
        covered[back:] |= repeated[: len(hashes) - back] if len(hashes) > back else False
    return covered


def text_statistics(batch: pa.RecordBatch) -> list[np.ndarray]:
    """``COUNTS`` of every text in the batch."""
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, words = word_spans(data, offsets)

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[edges[1:]] - sums[edges[:-1]]

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
    raw, edges = data.tobytes(), offsets.tolist()
    lines = [[line for line in raw[a:b].split(b"\n") if line.strip()] for a, b in zip(edges[:-1], edges[1:])]
    return [
        np.diff(words),
        per_text(_START[data] & in_word, offsets),
        per_text(_SYMBOL[data], offsets),
        np.array([len(own) - len(set(own)) for own in lines], np.int64),
        per_text(repeated_words(word_hashes(data, starts, ends), words), words),
        np.array([len(own) for own in lines], np.int64),
        per_text(_UPPER[data], offsets),
        per_text(_DIGIT[data], offsets),
    ]


def count_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(text_groups, batches)):
            columns = [pa.array(c.astype(np.int64)) for c in text_statistics(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *COUNTS])

    return id_and_text(documents).mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    words, characters, lines = (np.maximum(counts[c], 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.column_stack(
        [
            np.log(words),
            characters / words,
            counts["n_symbols"] / characters,
            counts["n_dup_lines"] / lines,
            counts["n_repeat_words"] / words,
            counts["n_upper"] / characters,
            counts["n_digits"] / characters,
            np.log(words / lines),
        ]
    )


def fit_rules(counts: DataFrame, labels: DataFrame, most: int = SAMPLE_PER_LABEL) -> Trees:
    """Fit the trees on the counts of at most ``most`` documents per label."""
    sample = F.broadcast(training_labels(labels, most))  # at most 2 * most rows
    rows = counts.join(sample, "doc_id").dropDuplicates(["doc_id", "label"]).orderBy("doc_id", "label").collect()
    table = {c: np.array([r[c] for r in rows], dtype=float) for c in COUNTS}
    return fit_trees(features(table), np.array([r["label"] for r in rows], dtype=float), np.array(list(FEATURES.values())))


def judge(counts: DataFrame, trees: Trees) -> DataFrame:
    """Apply the plain rules and the trees to counted documents."""
    shared = counts.sparkSession.sparkContext.broadcast(trees)

    def chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = shared.value.probability(features({c: batch.column(c).to_numpy() for c in COUNTS}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances)], [*batch.schema.names, "chance"])

    judged = counts.mapInArrow(chance, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", chance double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.select(
        given_id(), *COUNTS[:5], failed.alias("base_failed"), (~failed & (F.col("chance") >= GOOD_CHANCE)).alias("kept"), "chance"
    )


def quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by plain rules and by trees learnt from ``labels``.

    Returns per input row ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and the trees' ``chance`` of good quality. A null or empty text has
    no words and fails the plain rules. Without labels of both kinds the trees
    reject nothing. Other columns are ignored.
    """
    counts = materialised(count_texts(documents))
    return judge(counts, fit_rules(counts, labels))


def judge_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all stored documents with the stored labels."""
    return quality_rules(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
