"""Spelling variants against all pairs of words compared one by one."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from kirana.llm import spelling
from tests.llm.corpus import documents, rows


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[tuple]) -> set[tuple]:
    counts = Counter()
    for doc_id, text in texts:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text):
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None
    out = set()
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, len(near[word]), words.get(forms[word])))
    return out


def made_up() -> list[tuple]:
    """Words with misspellings of misspellings, each rarer than the last, in many documents."""
    rng = random.Random(11)
    texts = []
    for base in ("Receive", "accommodate", "élégante", "straße", "aaaaaaaa", "necessary", "zzzzzz"):
        n, word = 4000, base
        while n >= 5:
            texts += [word] * n
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + rng.choice("abcxyzéÿ") + word[at + 1 :], word[:at] + rng.choice("qrsñ") + word[at:]])
            n //= 6
    texts += [w for w in ("twelve", "twelva", "twelvb") for _ in range(5)] + ["twelvz"] * 40 + ["twelvy"] * 40 + ["seldom"] * 4
    rng.shuffle(texts)
    return [(i, " ".join(texts[i::300])) for i in range(300)]


def test_all_pairs(spark):
    texts = rows() + made_up()
    got = spelling.spelling_variants(documents(spark, texts))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got, want = [tuple(r) for r in got.collect()], plain_variants(texts)
    assert len(got) == len(want) and set(got) == want
    assert sum(form is not None and form != root for _, form, root, *_ in got) >= 5  # chains of forms
    assert ("twelve", "twelvy", "twelvy", 5, 4, 40) in want


def test_a_very_long_word(spark):
    long = "".join(random.Random(2).choices("abcdefghij", k=60_000))
    texts = [(i, long) for i in range(1000, 1030)] + [(i, long[:777] + long[778:]) for i in range(1000, 1005)]
    got = {len(r.word): r for r in spelling.spelling_variants(documents(spark, texts)).collect()}
    assert got[59_999].form == got[59_999].root == got[60_000].word
    assert got[60_000].form is None and got[60_000].n_near == 1


def test_odd_tables(spark):
    assert spelling.spelling_variants(documents(spark, [])).collect() == []
    assert spelling.spelling_variants(documents(spark, [(1, None), (None, "")])).collect() == []


def test_a_neighbourhood_has_every_string_one_edit_away(monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_KEYS", 64)  # few positions at a time
    word = np.array([[1, 1, 5, 0, 7, 7, 2]])
    symbols = word[0].tolist()
    wanted = {tuple(symbols)}
    for i in range(len(symbols) + 1):
        wanted |= {(*symbols[:i], s, *symbols[i:]) for s in range(spelling.SYMBOLS)}
        wanted |= {(*symbols[:i], s, *symbols[i + 1 :]) for s in range(spelling.SYMBOLS) if i < len(symbols)}
        wanted.add((*symbols[:i], *symbols[i + 1 :]))
    hashes = {int(spelling.prefix_sums(np.array([other]))[0, -1]) for other in wanted}
    assert {int(h) for block in spelling.neighbour_hashes(word) for h in block.ravel()} == hashes
