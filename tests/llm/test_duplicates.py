"""Exact and line duplicates against plain loops over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from kirana.llm import exact_duplicates, line_duplicates
from tests.llm.corpus import documents, rows

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def order(value):
    return -1 if value is None else value


def test_exact_duplicates_match_a_plain_grouping(spark):
    texts = rows()
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[(text or "").translate(LOWER)].append(doc_id)
    want = sorted(
        (
            (doc_id, max(groups[key], key=order), len(groups[key]), hashlib.sha256(key.encode()).hexdigest())
            for doc_id, text in texts
            for key in [(text or "").translate(LOWER)]
        ),
        key=repr,
    )
    got = exact_duplicates.exact_duplicates(documents(spark, texts)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_filters_merge_without_loss():
    values = np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64)
    values = np.concatenate([values, values[:100], values[:10]])
    merged = defaultdict(int)
    for part in np.array_split(values, 7):
        for quotient, remainders, counts in exact_duplicates.filter_runs(part, np.ones(len(part), np.int64), 5):
            left = np.frombuffer(remainders, np.uint64)
            assert (np.diff(left.astype(object)) > 0).all()
            for r, c in zip(left.tolist(), np.frombuffer(counts, np.int64).tolist()):
                merged[quotient << 59 | r] += c
    assert merged == dict(zip(*(x.tolist() for x in np.unique(values, return_counts=True))))


def plain_line_duplicates(texts):
    def key(line):
        return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add((order(doc_id), text or ""))
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [
            line
            for line in lines
            if len(holders.get(key(line), ())) < 5 or max(holders[key(line)])[0] == order(doc_id)
        ]
        yield doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


@pytest.mark.parametrize("group_bytes", [1, 3000, 32 << 20])
def test_line_duplicates_match_a_plain_count(spark, group_bytes, monkeypatch):
    monkeypatch.setattr(line_duplicates, "GROUP_BYTES", group_bytes)
    texts = rows()
    got = line_duplicates.line_duplicates(documents(spark, texts)).collect()
    want = list(plain_line_duplicates(texts))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(w[2] for w in want) > 20


def test_a_bitmap_keeps_lines_past_its_end():
    import zlib

    packed = zlib.compress(np.packbits(np.array([1, 0, 1], bool)).tobytes() + b"\x03")
    assert line_duplicates.kept_lines(b"a\nb\nc\nd", packed) == ([b"a", b"c", b"d"], 4)


def test_only_texts_that_the_filters_repeat_are_compared(spark, monkeypatch):
    table = documents(spark, [(1, "same"), (2, "same"), (3, "other")])
    assert {r.doc_id: r.group_size for r in exact_duplicates.exact_duplicates(table).collect()} == {1: 2, 2: 2, 3: 1}
    monkeypatch.setattr(exact_duplicates, "repeated_fingerprints", lambda prints, bits: prints.select("fingerprint").limit(0))
    assert {r.group_size for r in exact_duplicates.exact_duplicates(table).collect()} == {1}


@pytest.mark.parametrize("find", [exact_duplicates.exact_duplicates, line_duplicates.line_duplicates])
def test_an_empty_table_gives_an_empty_result(spark, find):
    assert find(documents(spark, [])).collect() == []
