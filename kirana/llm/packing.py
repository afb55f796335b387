"""Packing token sequences: shortest pack first over the length histogram.

Documents are tokenised and cut into pieces no longer than a sequence. Only
the histogram of piece lengths decides the packing, so its cost depends on the
sequence size and not on the corpus: lengths are placed longest first, each
into the packs with the most room left, and packs filled alike are kept as one
pattern with a count. Patterns are then joined back to the pieces by rank: the
r-th piece of a length takes the r-th slot of that length.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.tables import given_id, id_and_text, materialised, read_documents
from kirana.llm.words import text_bytes, text_groups

SEQUENCE_TOKENS = 2048
END_ID = 1  # follows every document
VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 1_000_000  # words whose ids a task remembers; beyond, it starts afresh
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, task_rank long"

# A word of lower-case Latin letters, and the marks after it. The vocabulary's
# splitting rule always parts the two, so each can be tokenised on its own.
_LETTERS_AND_MARKS = re.compile("([a-zà-öø-ÿ]+)([!-&*-.:;?@|]*)")


class WordTokens:
    """Token ids of white-space-separated words, remembered per task.

    The vocabulary never joins text across white space, so a text's ids are
    those of its words in order.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies write each byte as a printable character.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        other = [b for b in range(256) if b not in set(plain)]
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(other)}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [text.split() for text in texts]
        if len(self.words) > KNOWN_WORDS:
            self.words, self.parts = {}, {}
        known = self.words
        for word in set().union(*split):
            if word not in known:
                known[word] = self._word(word.decode("utf-8", "replace"))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _word(self, word: str) -> bytes:
        simple = _LETTERS_AND_MARKS.fullmatch(word.lower())
        if not simple:
            return self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return self._part(simple[1]) + self._part(simple[2])

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            letters = part.encode().decode("latin-1").translate(self.letters)
            self.parts[part] = self._pack([t.id for t in self.tokenizer.model.tokenize(letters)]) if part else b""
        return self.parts[part]

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


@cache
def word_tokens(path: str) -> WordTokens:
    """The vocabulary of this process, loaded once."""
    return WordTokens(path)


def pieces(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenised documents cut every ``size`` tokens, with each piece's rank in its task."""
    end = struct.pack("<I", END_ID)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, ranks, task = word_tokens(vocabulary), Counter(), TaskContext.get().partitionId()
        for batch in chain.from_iterable(map(text_groups, batches)):
            data, offsets = text_bytes(batch.column("text"))
            data = data.tobytes()
            texts = [data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(texts)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, task, ranks[length]))
                    ranks[length] += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "task_rank"]
            columns = [pa.array(c, pa.int32() if n == "task" else pa.int64()) for n, c in zip(names, zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return id_and_text(documents).mapInArrow(cut, PIECE_SCHEMA)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packs as patterns: how many sequences hold which lengths.

    Lengths are placed longest first, each time into the packs with the most
    room. Every length splits or opens one pattern at most, so there are never
    more than two patterns per length, however many pieces there are.
    """
    patterns: dict[int, list[tuple[int, tuple]]] = {}  # room left: count and lengths, newest first
    rooms: list[int] = []  # the keys of ``patterns``, negated, as a heap

    def put(room: int, count: int, lengths: tuple) -> None:
        if room not in patterns:
            patterns[room] = []
            heapq.heappush(rooms, -room)
        patterns[room].append((count, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while rooms and not patterns[-rooms[0]]:
                del patterns[-heapq.heappop(rooms)]
            room = -rooms[0] if rooms else 0
            if room < length:
                put(size - length, left, (length, None))
                break
            count, lengths = patterns[room].pop()
            taken = min(count, left)
            if count > taken:
                put(room, count - taken, lengths)
            put(room - length, taken, (length, lengths))
            left -= taken

    def listed(lengths: tuple | None) -> tuple[int, ...]:
        out = []
        while lengths:
            out.append(lengths[0])
            lengths = lengths[1]
        return tuple(reversed(out))

    return [(count, listed(lengths)) for room in sorted(patterns) for count, lengths in patterns[room]]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Runs of equal slots, ordered by length and rank: first rank, sequence and offset."""
    used, rows, sequence = Counter(), [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def pack_documents(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, without gaps from 0. Every document ends with
    ``END_ID``, so a null or empty text is a piece of one token. Rows are packed
    on their own, repeated ids and texts included; other columns are ignored.
    ``vocabulary`` is the path of a tokeniser file every executor can open.
    """
    cut = materialised(pieces(documents, vocabulary, size))
    counts = cut.groupBy("length", "task").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = slots(pack_histogram(histogram, size))
    keys = (runs["length"] << 44) + runs["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + rank, side="right") - 1
            columns = [batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            placed = [pa.array(runs["sequence"][at] + rank - runs["rank"][at]), pa.array(runs["offset"][at])]
            yield pa.RecordBatch.from_arrays(columns + placed, schema=schema)

    fields = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = pa.schema([(name, pa.int64()) for name in fields])
    by_task = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("count").over(by_task), F.lit(0)).alias("before"))
    ranked = cut.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("task_rank"))
    placed = ranked.mapInArrow(place, ", ".join(f"{name} long" for name in fields))
    return placed.withColumn("doc_id", given_id())


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all stored documents with the vocabulary in the folder TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_documents(spark, data_dir), vocabulary)
