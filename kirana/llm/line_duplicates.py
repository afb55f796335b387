"""Repeated lines, found once and kept as one small bitmap per document.

Lines travel as 128-bit hashes with their document and position, dealt out by
ranges of the hash and sorted by document and position, so a task streams each
line's occurrences with the one to keep first. What comes back per document is
a compressed bitmap of the lines that stay, not its text.

A line that many documents share is settled early: a task that reads enough
holders of it at once knows already that all but the last of them lose it, and
sends on only that last one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.tables import by_hash_range, given_id, hashed_texts, join_to_documents, read_documents
from kirana.llm.words import text_bytes, text_groups

LEAST_CHARACTERS = 40  # shorter lines are never removed
LEAST_DOCUMENTS = 5  # documents that must share a line
SPACES = b" \t\n\x0b\x0c\r"
SPREAD = 0x9E3779B97F4A7C15  # odd, so that different ids stay different
GROUP_BYTES = 32 << 20  # text whose lines are compared before they are sent on

LINES = pa.schema(
    [("high", pa.int64()), ("low", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("line", pa.int32()), ("settled", pa.bool_())]
)


def line_keys(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Position and 128-bit hash of every line long enough to count."""
    for position, line in enumerate(text.split(b"\n")):
        key = line.strip(SPACES)
        if len(key) >= LEAST_CHARACTERS and (len(key) >= 4 * LEAST_CHARACTERS or len(key.decode("utf-8", "replace")) >= LEAST_CHARACTERS):
            yield position, xxhash.xxh3_128_digest(key.lower())


def shared_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of lines; those this group of texts already settles are marked.

    ``settled`` rows are to be removed. They travel under a hash of their id and
    text instead of the line's, so that neither a line in every document nor a
    document with many copies gathers in one task.
    """
    for batch in chain.from_iterable(text_groups(b, most=GROUP_BYTES) for b in batches):
        data, offsets = text_bytes(batch.column("text"))
        data, offsets = data.tobytes(), offsets.tolist()
        documents = list(zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist()))
        holders: dict[bytes, list[tuple[int, int]]] = {}
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            for position, key in line_keys(data[a:b]):
                holders.setdefault(key, []).append((row, position))
        out = []
        for key, places in holders.items():
            own = {documents[row] for row, _ in places} if len(places) >= LEAST_DOCUMENTS else ()
            last = max(own)[0] if len(own) >= LEAST_DOCUMENTS else None
            high, low = int.from_bytes(key[:8], "big", signed=True), int.from_bytes(key[8:], "big", signed=True)
            for row, position in places:
                doc_id, text_hash = documents[row]
                if last is not None and doc_id != last:
                    own_hash = (text_hash ^ doc_id * SPREAD) % (1 << 64) - (1 << 63)
                    out.append((own_hash, 0, doc_id, text_hash, position, True))
                else:
                    # One that stays here stands for enough documents when it meets others.
                    out.append((high, low, doc_id, text_hash, position, False))
                    if last is not None:
                        out.append((high, low, doc_id, text_hash, -1, False))
        columns = zip(*out) if out else [[]] * len(LINES)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, LINES)], schema=LINES)


def removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to remove, from occurrences sorted by hash, latest document first.

    The first document met keeps its lines. Later ones are held back until the
    line is known to be in enough documents, which is a few rows at most.
    Position -1 says that the document speaks for enough others.
    """
    key, first, last, seen, held = None, None, None, 0, []
    for batch in batches:
        out = []
        for high, low, doc_id, text_hash, line, settled in zip(*(c.to_pylist() for c in batch.columns)):
            if settled:
                out.append((doc_id, text_hash, line))
                continue
            if (high, low) != key:
                key, first, last, seen, held = (high, low), doc_id, None, 0, []
            if (doc_id, text_hash) != last:
                last, seen = (doc_id, text_hash), seen + 1
            if line < 0:
                seen = max(seen, LEAST_DOCUMENTS)
            elif doc_id != first:
                held.append((doc_id, text_hash, line))
            if seen >= LEAST_DOCUMENTS and held:
                out += held
                held = []
        columns = list(zip(*out)) if out else [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32())],
            ["doc_id", "text_hash", "line"],
        )


def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed positions as a compressed bitmap; lines past its end stay."""
    for batch in batches:
        maps = []
        for lines in batch.column("lines"):
            lines = lines.values.to_numpy(zero_copy_only=False)
            keep = np.ones(int(lines.max()) + 1, dtype=bool)
            keep[lines] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes() + bytes([len(keep) % 8]), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(maps, pa.binary())], ["doc_id", "text_hash", "keep"]
        )


def kept_lines(text: bytes, bitmap: bytes | None) -> tuple[list[bytes], int]:
    """The lines of a text that its bitmap keeps, and how many it had."""
    lines = text.split(b"\n")
    if bitmap is None:
        return lines, len(lines)
    packed = np.frombuffer(zlib.decompress(bitmap), np.uint8)
    keep = np.unpackbits(packed[:-1])[: 8 * (len(packed) - 1) - (-int(packed[-1]) % 8)]
    return [line for i, line in enumerate(lines) if i >= len(keep) or keep[i]], len(lines)


def keep_bitmaps(texts: DataFrame) -> DataFrame:
    """One bitmap per document that loses lines: ``doc_id``, ``text_hash``, ``keep``."""
    found = texts.mapInArrow(shared_lines, "high long, low long, doc_id long, text_hash long, line int, settled boolean")
    ordered = by_hash_range(found, "high", "low", F.desc("doc_id"), "text_hash", "line")
    lines = ordered.mapInArrow(removals, "doc_id long, text_hash long, line int")
    return (
        lines.groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line").alias("lines"))
        .mapInArrow(bitmaps, "doc_id long, text_hash long, keep binary")
    )


def line_duplicates(documents: DataFrame) -> DataFrame:
    """Remove lines that many documents share from all but the last of them.

    A line's key is the line without white space at its ends and with A-Z in
    lower case. Keys of ``LEAST_CHARACTERS`` or more that ``LEAST_DOCUMENTS``
    documents hold stay only in the holder with the largest id. Returns per
    input row ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256`` of the
    lines that stay, joined by a line feed. A null or empty text is one empty
    line. A null id sorts before all others; rows equal in id and text count as
    one document, and rows that tie for the largest id all keep the line. Other
    columns are ignored.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            data, offsets = data.tobytes(), offsets.tolist()
            rows = []
            for a, b, keep in zip(offsets[:-1], offsets[1:], batch.column("keep").to_pylist()):
                lines, before = kept_lines(data[a:b], keep)
                rows.append((before, before - len(lines), hashlib.sha256(b"\n".join(lines)).hexdigest()))
            columns = list(zip(*rows)) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    texts = hashed_texts(documents)
    marked = texts.join(keep_bitmaps(texts).hint("shuffle_hash"), ["doc_id", "text_hash"], "left").select("doc_id", "text", "keep")
    out = marked.mapInArrow(digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
    return out.withColumn("doc_id", given_id())


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, without the lines ``line_duplicates`` drops."""
    names = documents.columns
    marked, (keep_name,) = join_to_documents(documents, keep_bitmaps(hashed_texts(documents)), "left")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, keep in enumerate(batch.column(keep_name).to_pylist()):
                if keep is not None:
                    texts[row] = b"\n".join(kept_lines(texts[row].encode(), keep)[0]).decode()
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return marked.mapInArrow(edit, documents.schema)


def find_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines among all stored documents."""
    return line_duplicates(read_documents(spark, data_dir))
