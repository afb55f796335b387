"""Packing: every token in exactly one place, and little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from kirana.llm import packing
from tests.llm.corpus import documents, rows

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY)


def test_word_tokens_equal_the_tokenizers_own(tokenizer):
    texts = [t or "" for _, t in rows()] + [
        "it's we'LL O'Neill's 'tis don't'", "ÉCOLE Œuvre ß ẞ İstanbul ΟΔΟΣ ﬁn éte ² ½ 3.14", "<|endoftext|> a<|startoftext|>b",
        "a b c\x1cd\x85e", "x" * 500, "hé, lá; (ñu) \"quoted\" <tag> [a]_b ~c^ `d`", "µm ªº ÿÿ. Ÿ",
    ]
    got = packing.WordTokens(VOCABULARY).encode([t.encode() for t in texts])
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


def test_every_token_is_in_one_piece_and_sequences_have_no_gaps(spark, tokenizer):
    texts = rows()
    got = packing.pack_documents(documents(spark, texts), VOCABULARY, size=256).collect()
    want = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        for start in range(0, len(ids), 256):
            piece = ids[start : start + 256]
            want.append((doc_id, start, len(piece), zlib.crc32(np.array(piece, "<u4").tobytes()), len(ids)))
    assert sorted(((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got), key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert sum(w[2] for w in want) > 0.9 * 256 * len(sequences)


def test_a_histogram_of_any_size_gives_few_patterns():
    rng = np.random.default_rng(5)
    counts = {int(n): int(c) for n, c in zip(rng.permutation(np.arange(1, 2049))[:1500], rng.integers(1, 10**9, 1500))}
    patterns = packing.pack_histogram(counts, 2048)
    placed = defaultdict(int)
    for count, lengths in patterns:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += count
    assert placed == counts
    assert len(patterns) <= 2 * len(counts)


def test_an_empty_table_packs_to_nothing(spark):
    assert packing.pack_documents(documents(spark, []), VOCABULARY).collect() == []
