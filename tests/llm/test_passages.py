"""Repeated passages against looking up every window in a dictionary."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from kirana.llm import passages, words
from tests.llm.corpus import documents, rows
from tests.llm.test_duplicates import order

WORD = r"[^\x20\x09-\x0D]+"


def plain_passages(texts, size):
    least = {}
    split = [(doc_id, re.findall(WORD, text or "")) for doc_id, text in texts]
    for doc_id, own in split:
        for i in range(len(own) - size + 1):
            key = tuple(own[i : i + size])
            least[key] = min(least.get(key, order(doc_id)), order(doc_id))
    for doc_id, own in split:
        gone = [False] * len(own)
        for i in range(len(own) - size + 1):
            if least[tuple(own[i : i + size])] < order(doc_id):
                gone[i : i + size] = [True] * size
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        yield doc_id, len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("size,group_bytes", [(50, 8 << 20), (7, 2000)])
def test_removed_words_match_a_plain_lookup(spark, size, group_bytes, monkeypatch):
    monkeypatch.setattr(passages, "GROUP_BYTES", group_bytes)
    texts = rows()
    want = list(plain_passages(texts, size))
    got = passages.repeated_passages(documents(spark, texts), size).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(w[2] for w in want) > 1000


def test_an_empty_table_gives_an_empty_result(spark):
    assert passages.repeated_passages(documents(spark, [])).collect() == []


def test_words_and_hashes_match_a_plain_split(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 50)
    texts = [t for _, t in rows()]
    data, offsets = words.text_bytes(pa.array(texts))
    starts, ends, of = words.word_spans(data, offsets)
    plain = [re.findall(WORD, t or "") for t in texts]
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends)] == [w for own in plain for w in own]
    assert np.diff(of).tolist() == [len(own) for own in plain]
    hashes = words.word_hashes(data, starts, ends)
    flat = [w for own in plain for w in own]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    windows = words.window_hashes(hashes, 5)
    keys = [tuple(flat[i : i + 5]) for i in range(len(flat) - 4)]
    assert len(set(zip(keys, windows.tolist()))) == len(set(keys)) == len(set(windows.tolist()))
