"""Near duplicates by SimHash, joined on a grid of per-segment bit counts.

A fingerprint's 64 bits are read as 32 segments of two, and each segment is
reduced to its number of set bits. The Manhattan distance of two such vectors
is never more than the number of bits in which the fingerprints differ. So of
any ``parts`` equal parts of the vector, all but ``most_bits`` agree exactly for
linked fingerprints, and meeting in a grid cell made of that many parts loses no
link. Fingerprints that meet are then compared bit by bit.

Cells hold distinct fingerprints only, copies being one entry, and give back a
tree of links rather than all pairs. A cell too full for that is dealt out
again on exact bits, which leaves so few free ones that the new cells are small
by construction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.components import smallest_reachable
from kirana.llm.exact_duplicates import LOWER
from kirana.llm.tables import by_hash_range, given_id, hashed_texts, join_to_documents, materialised, read_documents
from kirana.llm.words import mix, text_bytes

SHINGLE_WORDS = 3
MOST_BITS = 3  # linked fingerprints differ in this many at most
HASH_SEED = 42
PARTS = 6  # of the grid at least; more parts make smaller cells and more rows
CELL_AVERAGE = 64  # fingerprints in a cell by chance, above which the grid is made finer
COUNT_BITS = 48  # of information in the bit counts of 32 segments of two
FINE_PARTS = 16  # for crowded cells: at most 2 ** (MOST_BITS * 4) fingerprints share a fine cell
CELL_FINGERPRINTS = 20_000  # compared within one cell; fuller cells are dealt out again


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority bits of the XXH64 hashes of a text's word shingles."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[min(len(words), shingle_words) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = len(bits) // 255 * 255  # sums of 255 bits fit a byte, which numpy adds fastest
        counts += np.add.reduce(bits[:full].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(0, dtype=np.int64)
        counts += bits[full:].sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every document's whole text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            data, offsets = data.tobytes(), offsets.tolist()
            values = [simhash(data[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            values = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), values], ["doc_id", "text_hash", "fingerprint"]
            )

    return hashed_texts(documents).mapInArrow(read, "doc_id long, text_hash long, fingerprint long")


def segment_counts(values: np.ndarray) -> np.ndarray:
    """The set bits of each two-bit segment, written in the segment's place."""
    return values - ((values >> np.uint64(1)) & np.uint64(0x5555555555555555))


def part_masks(parts: int, width: int, most_bits: int) -> np.ndarray:
    """Bit masks of all choices of ``parts - most_bits`` parts; segments of ``width`` bits stay whole."""
    segments = 64 // width
    edges = [round(i * segments / parts) * width for i in range(parts + 1)]
    own = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    return np.array([sum(chosen) for chosen in combinations(own, parts - most_bits)], dtype=np.uint64)


def grid_parts(fingerprints: int, most_bits: int) -> int:
    """How many parts keep cells small, whatever the number of fingerprints."""
    parts = max(PARTS, most_bits + 1)
    while parts < FINE_PARTS and fingerprints > CELL_AVERAGE * 2 ** (COUNT_BITS * (parts - most_bits) / parts):
        parts += 1
    return parts


def trees(values: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of linked fingerprints as positions, with the first position of each."""
    left = np.arange(len(values))
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        found, at = np.array([root]), 0
        while at < len(found) and len(left):
            some = found[at : at + max(1, (1 << 20) // len(left))]
            near = (np.bitwise_count(values[left][:, None] ^ values[some][None, :]) <= most_bits).any(axis=1)
            found, left, at = np.concatenate((found, left[near])), left[~near], at + len(some)
        if len(found) > 1:
            yield found[1:], root


def deal(points: DataFrame, masks: np.ndarray, counted: bool) -> DataFrame:
    """Every fingerprint in each of its grid cells: ``cell``, ``node``, ``fingerprint``."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                nodes, prints = part.column("node").to_numpy(), part.column("fingerprint").to_numpy()
                values = prints.view(np.uint64)
                values = segment_counts(values) if counted else values
                keys = mix((values[:, None] & masks[None, :]) + np.arange(1, len(masks) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                columns = [keys.ravel().view(np.int64), np.repeat(nodes, len(masks)), np.repeat(prints, len(masks))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "node", "fingerprint"])

    return by_hash_range(points.mapInArrow(cells, "cell long, node long, fingerprint long"), "cell", "node")


def link(cells: DataFrame, most_bits: int, most: int) -> DataFrame:
    """Links ``a``, ``b`` found within cells; a crowded cell gives its members back in ``crowded``."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(a, b, crowded):
            columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(crowded, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["a", "b", "crowded"])

        def linked(nodes, prints, edges):
            """Links of the complete cells between ``edges``."""
            a, b = [], []
            sizes = np.diff(edges)
            for start, size in zip(edges[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                for others, root in trees(prints[start : start + size], most_bits):
                    a.append(nodes[start + others])
                    b.append(np.full(len(others), nodes[start + root]))
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
            return table(a, b, np.ma.masked_all(len(a), np.int64))

        keys = nodes = np.zeros(0, np.int64)
        prints, full = np.zeros(0, np.uint64), None  # the last cell so far; the key of one found crowded
        for batch in batches:
            keys = np.concatenate((keys, batch.column("cell").to_numpy()))
            nodes = np.concatenate((nodes, batch.column("node").to_numpy()))
            prints = np.concatenate((prints, batch.column("fingerprint").to_numpy().view(np.uint64)))
            if not len(keys):
                continue
            edges = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            crowded = (np.diff(edges) > most) | (keys[edges[:-1]] == full if full is not None else False)
            for i in np.flatnonzero(crowded):
                members = slice(edges[i], edges[i + 1])
                yield table(nodes[members], prints[members].view(np.int64), np.ones(edges[i + 1] - edges[i], np.int64))
            keep = np.repeat(~crowded, np.diff(edges))
            full = int(keys[-1]) if crowded[-1] else None
            keys, nodes, prints = keys[keep], nodes[keep], prints[keep]
            if len(keys):
                edges = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
                done = edges[-1] if full is None else len(keys)
                yield linked(nodes, prints, edges if full is None else np.append(edges, done))
                keys, nodes, prints = keys[done:], nodes[done:], prints[done:]
        yield linked(nodes, prints, np.array([0, len(keys)]))

    return cells.mapInArrow(links, "a long, b long, crowded long")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MOST_BITS,
    parts: int | None = None,
    most_in_cell: int = CELL_FINGERPRINTS,
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` as 16 hex digits
    and ``component_id``, the smallest id its group reaches. A text with fewer
    words than a shingle is one shingle; a null text or one without words has
    fingerprint zero and is linked like any other. A null id sorts before all
    others, so its group's ``component_id`` is null. Repeated rows and ids get
    the same group. ``parts`` sets the grid's fineness, which otherwise follows
    the number of fingerprints. Other columns are ignored; an empty table gives no rows.
    """
    return component_ids(documents, shingle_words, most_bits, parts, most_in_cell).select(
        given_id(), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), given_id("component_id")
    )


def component_ids(documents: DataFrame, shingle_words: int, most_bits: int, parts: int | None = None, most_in_cell: int = CELL_FINGERPRINTS) -> DataFrame:
    """Per row ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``, with ``NO_ID`` for null."""
    prints = materialised(fingerprints(documents, shingle_words))
    points = materialised(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    parts = parts or grid_parts(points.count(), most_bits)
    found = materialised(link(deal(points, part_masks(parts, 2, most_bits), True), most_bits, most_in_cell))
    links = found.where("crowded is null").select("a", "b")
    crowded = found.where("crowded is not null").select(F.col("a").alias("node"), F.col("b").alias("fingerprint"))
    if not crowded.isEmpty():
        fine = deal(crowded.distinct(), part_masks(FINE_PARTS, 1, most_bits), False)
        links = links.union(link(fine, most_bits, 1 << 62).select("a", "b"))
    roots = smallest_reachable(links)
    groups = points.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "fingerprint")


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents with all their columns, keeping the smallest id of every group.

    Rows that repeat that id within the group are the same document and stay.
    """
    others = component_ids(documents, shingle_words, most_bits).where("doc_id != component_id")
    kept, _ = join_to_documents(documents, others.select("doc_id", "text_hash"), "left_anti")
    return kept


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all stored documents."""
    return near_duplicates(read_documents(spark, data_dir))
