"""A quality score voted by the nearest labelled documents.

Documents become latent-semantic vectors: counts of hashed character triples,
and of words that repeat the word before, weighted by rarity and projected on
the main directions of the labelled sample. Every document is compared exactly
with all labelled vectors, a block of documents at a time, and its nearest
neighbours vote for their label with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.labelled import held_out, training_labels
from kirana.llm.tables import given_id, id_and_text, read_documents
from kirana.llm.words import text_bytes, text_groups, word_hashes, word_spans
from kirana.sources.tables import read_table

TERM_BITS = 11
TERMS = (1 << TERM_BITS) + 1  # hashed triples, then repeats of the word before
REPEAT_WEIGHT = 6  # one term speaks for all repeats, where the words themselves spread over many
DIMENSIONS = 48
SAMPLE_PER_LABEL = 2500  # labelled documents the model may hold, for each label
NEIGHBOURS = 15
BLOCK_ROWS = 256
BLOCK_BYTES = 1 << 20
GOOD_SCORE = 0.3  # documents at or above count as good


def term_weights(batch: pa.RecordBatch) -> np.ndarray:
    """Damped term counts of each text in a small batch, one row per text."""
    data, offsets = text_bytes(batch.column("text"))
    rows = batch.num_rows
    counts = np.zeros(rows * TERMS)
    for at in range(0, max(0, len(data) - 2), BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES + 2].astype(np.uint32)
        triples = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
        triples = ((triples ^ (triples >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - TERM_BITS)
        places = np.arange(at, at + len(triples))
        row = np.searchsorted(offsets, places[[0, -1]], side="right") - 1
        own = np.repeat(np.arange(row[0], row[1] + 1), np.diff(np.clip(offsets[row[0] : row[1] + 2], at, at + len(triples))))
        inside = places + 3 <= offsets[own + 1]
        first, last = row[0] * TERMS, (row[1] + 1) * TERMS
        counts[first:last] += np.bincount((own[inside] - row[0]) * TERMS + triples[inside], minlength=last - first)
    counts = counts.reshape(rows, TERMS)
    starts, ends, words = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    same = np.zeros(len(hashes) + 1, np.int64)
    same[1:-1] = hashes[1:] == hashes[:-1] if len(hashes) else 0
    same[words[:-1]] = 0  # a text's first word repeats nothing
    sums = np.concatenate(([0], np.cumsum(same)))
    counts[:, -1] = sums[words[1:]] - sums[words[:-1]]
    weights = np.log1p(counts).astype(np.float32)
    weights[:, -1] *= REPEAT_WEIGHT
    return weights


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``BLOCK_ROWS`` texts and about ``BLOCK_BYTES``, one text at least."""
    for batch in batches:
        for group in text_groups(batch, most=BLOCK_BYTES):
            for at in range(0, group.num_rows, BLOCK_ROWS):
                yield group.slice(at, BLOCK_ROWS)


@dataclass
class Neighbours:
    """Labelled latent vectors and what turns a text into one."""

    rarity: np.ndarray  # inverse document frequency per term
    directions: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length one
    labels: np.ndarray

    @classmethod
    def fit(cls, weights: np.ndarray, labels: np.ndarray, seed: int = 5) -> Neighbours:
        rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(0))).astype(np.float32) + 1
        scaled = _unit(weights * rarity)
        # The main directions by subspace iteration, which settles in a few rounds.
        basis = np.random.default_rng(seed).standard_normal((weights.shape[1], DIMENSIONS)).astype(np.float32)
        for _ in range(8):
            basis, _ = np.linalg.qr(scaled.T @ (scaled @ basis))
        return cls(rarity, basis, _unit(scaled @ basis), labels.astype(np.float32))

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest, by similarity; 0.5 where nothing is near."""
        count = min(NEIGHBOURS, len(self.labels))
        if not count:
            return np.full(len(weights), 0.5)
        near = _unit(_unit(weights * self.rarity) @ self.directions) @ self.vectors.T
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** 4
        return np.clip(((votes * self.labels[best]).sum(1) + 5e-4) / (votes.sum(1) + 1e-3), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_neighbours(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_PER_LABEL) -> Neighbours:
    """Fit on at most ``most`` documents per label, none of them held out."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = [row.tobytes() for row in term_weights(batch).astype(np.float16)]
            columns = [batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "weights"])

    sample = F.broadcast(training_labels(labels, most))  # at most 2 * most rows
    texts = id_and_text(documents).join(sample, "doc_id").dropDuplicates(["doc_id", "label"])
    rows = texts.select("doc_id", F.col("label").cast("int").alias("label"), "text").mapInArrow(weigh, "doc_id long, label int, weights binary")
    rows = sorted(rows.collect(), key=lambda r: (r["doc_id"], r["label"]))
    weights = np.frombuffer(b"".join(r["weights"] for r in rows), np.float16).reshape(-1, TERMS)
    return Neighbours.fit(weights.astype(np.float32), np.array([r["label"] for r in rows]))


def scores(batch: pa.RecordBatch, model: Neighbours) -> np.ndarray:
    """The model's scores of a small batch; a text without words has nothing good in it and scores 0."""
    found = model.score(term_weights(batch))
    if len(model.labels):
        _, _, words = word_spans(*text_bytes(batch.column("text")))
        found[np.diff(words) == 0] = 0
    return found


def score_documents(documents: DataFrame, model: Neighbours) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The score runs from 0 to 1 and ``predicted`` is 1 from ``GOOD_SCORE`` up. It
    depends on the whole text alone. A null, empty or blank text scores 0. Without
    labels to learn from, every text scores 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(batch, shared.value))], ["doc_id", "score"])

    scored = id_and_text(documents).mapInArrow(score, "doc_id long, score double").withColumn("doc_id", given_id())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, model: Neighbours) -> DataFrame:
    """The documents scored ``GOOD_SCORE`` or more, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield batch.filter(pa.array(scores(batch, shared.value) >= GOOD_SCORE))

    return documents.mapInArrow(keep, documents.schema)


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents, learnt from the stored labels."""
    documents = read_documents(spark, data_dir)
    return score_documents(documents, fit_neighbours(documents, read_table(spark, data_dir, "labels")))
