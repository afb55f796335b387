"""Repeated passages: a count-min prefilter, then exact groups of what is left.

A window is ``WINDOW_WORDS`` consecutive words. Counting all windows of a large
corpus is too much to ship, so the first pass counts a window by its anchor,
the smallest hash among the half-windows in it. Equal windows have equal
anchors, and anchors are about 13 times fewer than windows. Every task counts
the documents of its anchors in a count-min sketch; merged, the sketches never
count a window too low. The second pass groups exactly the windows whose anchor
may be in two documents, by 128-bit hashes of all their words, so none is lost.

Within a group of texts read together, only the smallest holder of a window
is sent on: the others are known to repeat it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.tables import by_hash_range, given_id, hashed_texts, read_documents
from kirana.llm.words import mix, text_bytes, text_groups, window_hashes, word_hashes, word_spans

WINDOW_WORDS = 50
SKETCH_ROWS = 2
CELLS_PER_ANCHOR = 8
TEXT_PER_ANCHOR = 80  # bytes, about: 6 a word, an anchor in 13 words
MOST_CELLS = 1 << 30  # per row, one bit each: 128 MB; a fuller sketch only lets more windows through
SEGMENT_CELLS = 1 << 20
GROUP_BYTES = 8 << 20  # text whose windows are compared before they are sent on


class Windows:
    """The windows of a group of texts, as arrays with one entry per window."""

    def __init__(self, batch: pa.RecordBatch, size: int):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, words = word_spans(data, offsets)
        self.words = word_hashes(data, starts, ends)
        self.size = size
        counts = np.diff(words)
        rows = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
        before = np.cumsum(np.maximum(counts - size + 1, 0)) - np.maximum(counts - size + 1, 0)
        self.row = rows  # the text's place in the group
        self.position = np.arange(len(rows)) - before[rows]  # of the first word in its text
        self.at = words[:-1][rows] + self.position  # of the first word in the group

    def anchors(self) -> np.ndarray:
        half = (self.size + 1) // 2
        least, width = window_hashes(self.words, half), 1
        span = self.size - half + 1  # half-windows in a window
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < span:
            least = np.minimum(least[: len(least) - span + width], least[span - width :])
        return mix(least[self.at]) if len(self.at) else np.zeros(0, np.uint64)


def sketch_cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """Each anchor's cell in every row of the sketch; rows follow each other."""
    mask = np.uint64((1 << bits) - 1)
    return [((anchors >> np.uint64(32 * row)) & mask) | np.uint64(row << bits) for row in range(SKETCH_ROWS)]


def repeated_anchors(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """The merged sketch as one bit per cell: whether it counts two documents or more."""
    segment_bits = min(bits, SEGMENT_CELLS.bit_length() - 1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells in use by segment; one that two documents use is listed twice."""

        def segments(cells: np.ndarray) -> pa.RecordBatch:
            cells = np.sort(cells)
            cells = cells[np.concatenate(([True, True], cells[2:] != cells[:-2]))[: len(cells)]]
            of = cells >> np.uint64(segment_bits)
            edges = np.concatenate(([0], np.flatnonzero(of[1:] != of[:-1]) + 1, [len(cells)])) if len(cells) else [0]
            inner = (cells & np.uint64((1 << segment_bits) - 1)).astype(np.uint32)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(of[edges[:-1]].astype(np.int64), pa.int64()),
                    pa.array([inner[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()),
                ],
                ["segment", "cells"],
            )

        waiting = []
        for batch in chain.from_iterable(map(text_groups, batches)):
            windows = Windows(batch, size)
            anchors, rows = windows.anchors(), windows.row
            if not len(anchors):
                continue
            new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])))
            anchors, rows = anchors[new], rows[new]
            order = np.argsort(anchors, kind="stable")  # a text's own repeats count once
            anchors, rows = anchors[order], rows[order]
            once = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])))
            waiting += sketch_cells(anchors[once], bits)
            if sum(map(len, waiting)) > 4_000_000:
                yield segments(np.concatenate(waiting))
                waiting = []
        if waiting:
            yield segments(np.concatenate(waiting))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up one segment at a time, however many sketches come in."""

        def done(segment: int, counts: np.ndarray) -> pa.RecordBatch:
            twice = np.packbits(counts > 1, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([twice], pa.binary())], ["segment", "twice"])

        current, counts = None, None
        for batch in batches:
            for segment, cells in zip(batch.column("segment").to_pylist(), batch.column("cells").to_pylist()):
                if segment != current:
                    if counts is not None:
                        yield done(current, counts)
                    current, counts = segment, np.zeros(1 << segment_bits, np.uint8)
                cells = np.frombuffer(cells, np.uint32)
                again = cells[1:][cells[1:] == cells[:-1]]  # listed twice by one sketch
                counts[cells] = np.minimum(counts[cells], 1) + 1
                counts[again] = 2
        if counts is not None:
            yield done(current, counts)

    found = texts.select("text").mapInArrow(sketch, "segment long, cells binary")
    merged = found.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment long, twice binary")
    out = np.zeros(SKETCH_ROWS << bits >> 3, np.uint8)
    length = 1 << segment_bits >> 3
    for row in merged.collect():
        out[row["segment"] * length : (row["segment"] + 1) * length] = np.frombuffer(row["twice"], np.uint8)
    return out


def removed_windows(texts: DataFrame, size: int) -> DataFrame:
    """Windows that repeat one of a smaller document: ``doc_id``, ``text_hash``, ``first``, ``many``."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    most = MOST_CELLS.bit_length() - 1
    bits = min(most, max(16, math.ceil(math.log2(CELLS_PER_ANCHOR * total / TEXT_PER_ANCHOR + 1))))
    sketch = texts.sparkSession.sparkContext.broadcast(repeated_anchors(texts, size, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows to compare; ``many`` > 0 marks a run of windows already known to repeat."""
        for batch in chain.from_iterable(text_groups(b, most=GROUP_BYTES) for b in batches):
            windows = Windows(batch, size)
            anchors = windows.anchors()
            chosen = np.ones(len(anchors), bool)
            for cells in sketch_cells(anchors, bits):
                chosen &= (sketch.value[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0
            chosen = np.flatnonzero(chosen)
            at, row, position = windows.at[chosen], windows.row[chosen], windows.position[chosen]
            high, low = (window_hashes(windows.words, size, which)[at] if len(at) else np.zeros(0, np.uint64) for which in (0, 1))
            ids, hashes = batch.column("doc_id").to_numpy(), batch.column("text_hash").to_numpy()
            order = np.lexsort((ids[row], low, high))
            new = np.ones(len(order), bool)
            new[1:] = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
            least = np.empty(len(order), np.int64)
            least[order] = ids[row][order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else 0
            settled = ids[row] > least
            runs, many = run_lengths(row[settled], position[settled])
            of = np.flatnonzero(settled)[runs]
            open_ = ~settled
            columns = [
                # Known repeats travel under their own document, wherever their copies are.
                np.concatenate((high[open_], mix(ids[row[of]].view(np.uint64) ^ hashes[row[of]].view(np.uint64)))).view(np.int64),
                np.concatenate((low[open_].view(np.int64), np.zeros(len(of), np.int64))),
                np.concatenate((ids[row[open_]], ids[row[of]])),
                np.concatenate((hashes[row[open_]], hashes[row[of]])),
                np.concatenate((position[open_], position[of])).astype(np.int32),
                np.concatenate((np.zeros(open_.sum(), np.int32), many.astype(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["high", "low", "doc_id", "text_hash", "first", "many"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps the windows whose group began with a smaller document."""
        last_high = last_low = last_id = None
        for batch in batches:
            high, low, ids, _, _, many = (c.to_numpy() for c in batch.columns)
            if not len(high):
                continue
            new = np.ones(len(high), bool)
            new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            new[0] = (high[0], low[0]) != (last_high, last_low)
            starts = ids.copy()
            if not new[0]:
                starts[0] = last_id
            group = np.maximum.accumulate(np.where(new, np.arange(len(high)), 0))
            least = starts[group]
            last_high, last_low, last_id = high[-1], low[-1], least[-1]
            keep = pa.array((many > 0) | (ids > least))
            kept = batch.filter(keep)
            lengths = pa.array(np.maximum(kept.column("many").to_numpy(), 1))
            yield pa.RecordBatch.from_arrays([kept.column(c) for c in ("doc_id", "text_hash", "first")] + [lengths], ["doc_id", "text_hash", "first", "many"])

    found = texts.mapInArrow(candidates, "high long, low long, doc_id long, text_hash long, first int, many int")
    return by_hash_range(found, "high", "low", "doc_id").mapInArrow(repeats, "doc_id long, text_hash long, first int, many int")


def run_lengths(row: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring windows begin, and how many windows they hold."""
    if not len(row):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (position[1:] != position[:-1] + 1))))
    return first, np.diff(np.append(first, len(row)))


def repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove words covered by a window that also starts in a smaller document.

    Windows are judged on the input, not on what is left. Returns per input row
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the words that
    stay, joined by one space. A null or empty text has no words, and a text
    shorter than a window loses none. A null id sorts before all others; rows
    with the same id never count as smaller than each other. Other columns are
    ignored.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            data, offsets = data.tobytes(), offsets.tolist()
            rows = []
            for a, b, windows in zip(offsets[:-1], offsets[1:], batch.column("windows")):
                words, removed = data[a:b].split(), 0
                before = len(words)
                if windows.is_valid:
                    first, many = (windows.values.field(i).to_numpy() for i in (0, 1))
                    edges = np.bincount(first, minlength=before + 1) - np.bincount(first + many + window_words - 1, minlength=before + 1)
                    # Windows may overlap, so a run ends where the last of them does.
                    gone = np.cumsum(edges)[:before] > 0
                    removed = int(gone.sum())
                    words = compress(words, (~gone).tolist())
                rows.append((before, removed, hashlib.sha256(b" ".join(words)).hexdigest()))
            columns = list(zip(*rows)) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    texts = hashed_texts(documents)
    windows = removed_windows(texts, window_words).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "many")).alias("windows"))
    marked = texts.join(windows.hint("shuffle_hash"), ["doc_id", "text_hash"], "left").select("doc_id", "text", "windows")
    out = marked.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
    return out.withColumn("doc_id", given_id())


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages among all stored documents."""
    return repeated_passages(read_documents(spark, data_dir))
