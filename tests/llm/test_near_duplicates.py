"""SimHash groups against comparing every pair."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from kirana.llm import near_duplicates as nd
from kirana.llm.components import smallest_reachable
from tests.llm.corpus import documents, rows
from tests.llm.test_duplicates import LOWER, order


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, most):
    label = list(range(len(values)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= most:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return [root(i) for i in range(len(values))]


def near_copies():
    texts = [(d, t) for d, t in rows() if d is not None]
    base = " ".join(t or "" for _, t in texts[:12]).split()[:90]
    for i in range(60):
        words = list(base)
        words[(i * 37) % len(words)] = f"changed{i % 50}"
        texts.append((1000 + i, " ".join(words)))
    return texts


@pytest.mark.parametrize("most_in_cell", [nd.CELL_FINGERPRINTS, 3])
def test_groups_match_comparing_every_pair(spark, most_in_cell):
    texts = near_copies()
    values = [plain_simhash(t) for _, t in texts]
    groups = plain_components(values, 3)
    smallest = {}
    for (doc_id, _), g in zip(texts, groups):
        smallest[g] = min(smallest.get(g, doc_id), doc_id)
    want = sorted((d, f"{v:016x}", smallest[g]) for (d, _), v, g in zip(texts, values, groups))
    got = nd.near_duplicates(documents(spark, texts), most_in_cell=most_in_cell).collect()
    assert sorted(map(tuple, got)) == want
    assert len({w[1] for w in want if w[0] >= 1000}) > 3


def test_null_ids_sort_first(spark):
    got = nd.near_duplicates(documents(spark, rows())).collect()
    assert len(got) == len(rows())
    zero = {r.component_id for r in got if r.fingerprint == "0" * 16}
    assert zero == {None}
    assert nd.near_duplicates(documents(spark, [])).collect() == []


def test_linked_fingerprints_always_share_a_cell():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = np.zeros(3000, np.uint64)
    for _ in range(3):
        flips |= np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)
    for masks, embed in ((nd.part_masks(6, 2, 3), nd.segment_counts), (nd.part_masks(16, 1, 3), lambda v: v)):
        a, b = embed(values), embed(values ^ flips)
        assert ((a[:, None] & masks) == (b[:, None] & masks)).any(axis=1).all()


@pytest.mark.parametrize("size", [0, 1, 2, 40])
def test_components_of_paths_and_stars(spark, size):
    links = [(i, i + 1) for i in range(size)] + [(500, 500 + i) for i in range(size)] + [(7000, 7000)]
    got = dict(map(tuple, smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, size + 1)} | {500 + i: 500 for i in range(1, size)}


def test_the_grid_gets_finer_with_more_fingerprints():
    parts = [nd.grid_parts(10**power, nd.MOST_BITS) for power in range(13)]
    assert parts == sorted(parts) and parts[0] == nd.PARTS and parts[8] == nd.PARTS
    for power, chosen in enumerate(parts):
        assert 10**power / 2 ** (nd.COUNT_BITS * (chosen - nd.MOST_BITS) / chosen) <= nd.CELL_AVERAGE
