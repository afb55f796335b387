"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

from kirana.llm import decontamination
from kirana.llm.tables import read_documents
from kirana.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.corpus import documents, rows

ITEMS = "item_id long, text string, doc_id long, words string"


def words(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_contamination(texts: list[tuple], items: list[tuple]) -> list[tuple]:
    windows: dict[tuple, set[str]] = {}
    for item_id, text in items:
        own = words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at : at + 10]), set()).add("" if item_id is None else str(item_id))
    out = []
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(own) - size + 1):
                if items_here := windows.get(tuple(own[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= items_here
        out.append((doc_id, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def found(table) -> list[tuple]:
    return sorted(map(tuple, table.collect()), key=repr)


def test_every_window_in_every_text(spark):
    rng = random.Random(4)
    texts = rows()
    items = [(i, " ".join(words(texts[i * 3][1])[5:40])) for i in range(12)]
    items += [(20, "Copper"), (21, "42 quiet"), (22, "RIVER, stone"), (23, "never seen anywhere"), (24, ""), (25, None), (None, "moss river"), (20, "lamp")]
    items += [(30, " ".join(["again"] * 12)), (31, "日本 élan"), (32, " ".join(rng.choices("abc", k=30)))]
    texts += [(500, "Again " * 30), (501, "again " * 9), (502, "x again-again " * 5), (503, items[0][1].upper()), (504, items[1][1].replace(" ", "\n--")), (505, "É élan")]
    table = spark.createDataFrame([(*item, 1, "x") for item in items], ITEMS)
    got = decontamination.contamination(documents(spark, texts), table)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert found(got) == plain_contamination(texts, items)


def test_stored_documents(spark):
    folder = data_dir("sf0.01")
    texts = [tuple(r) for r in read_documents(spark, folder).select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    want = plain_contamination(texts, items)
    assert found(decontamination.find_leaks(spark, folder)) == want
    assert any(row[-1] for row in want)


def test_odd_tables(spark):
    none = spark.createDataFrame([], ITEMS)
    assert decontamination.contamination(documents(spark, []), none).collect() == []
    texts = rows()
    assert found(decontamination.contamination(documents(spark, texts), none)) == plain_contamination(texts, [])
