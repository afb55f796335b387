"""The filter audit against filters that are run one after another on every document."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest

from kirana.llm import filter_audit
from kirana.llm.tables import read_documents
from kirana.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.corpus import documents, rows

LABELS = "doc_id long, quality int, toxic int, text string"


def failed(text: str) -> set[str]:
    """The filters a text fails on its own."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }
    return {letter for letter, fail in fails.items() if fail}


def plain_audit(texts: list[tuple], labels: list[tuple]) -> dict[tuple, list[int]]:
    """Run every order of the filters on every document in turn."""
    first: dict[str, float] = {}
    number = lambda doc_id: float("-inf") if doc_id is None else doc_id
    for doc_id, text, _ in texts:
        first[text or ""] = min(first.get(text or "", float("inf")), number(doc_id))
    marks = [{doc_id for doc_id, *label in labels if label[i] == 1 and doc_id is not None} for i in (0, 1)]
    out, removals = {}, {}
    judged = [(doc_id, part or "", failed(text or "") | ({"E"} if number(doc_id) > first[text or ""] else set())) for doc_id, text, part in texts]
    for order in permutations("ABCDE"):
        for doc_id, part, fails in judged:
            gone = False
            for step, letter in enumerate(order, 1):
                counts = out.setdefault((part, "".join(order), step), [0] * 6)
                if letter in fails:
                    counts[2] += gone
                    counts[3] += len(fails) == 1
                    if not gone:
                        counts[1] += 1
                        counts[4] += doc_id in marks[0]
                        counts[5] += doc_id in marks[1]
                        removals[part, letter] = removals.get((part, letter), 0) + 1
                    gone = True
                counts[0] += not gone
    return {key: [*counts, removals.get((key[0], key[1][key[2] - 1]), 0)] for key, counts in out.items()}


def as_dict(audit) -> dict[tuple, list[int]]:
    return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in audit.collect()}


def test_every_order_as_if_run(spark):
    texts = rows() + [(900, "Long " * 120), (901, "unique words " + " ".join(f"w{i}" for i in range(150))), (902, "É#")]
    table = documents(spark, texts)
    labels = [(doc_id, doc_id % 2, doc_id % 3 % 2, "x") for doc_id in range(0, 150, 2)] + [(4, 1, None, "x"), (None, 1, 1, "x"), (6, None, 1, "x")]
    got = as_dict(filter_audit.audit_filters(table, spark.createDataFrame(labels, LABELS)))
    want = plain_audit([(r.doc_id, r.text, r.lang) for r in table.collect()], [label[:3] for label in labels])
    assert got == want
    assert {part for part, _, _ in got} == {"", "en"}


def test_stored_documents(spark):
    folder = data_dir("sf0.01")
    texts = [tuple(r) for r in read_documents(spark, folder).select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in read_table(spark, folder, "labels").select("doc_id", "quality", "toxic").collect()]
    assert as_dict(filter_audit.audit_corpus(spark, folder)) == plain_audit(texts, labels)


def test_an_empty_table_has_no_parts(spark):
    assert filter_audit.audit_filters(documents(spark, []), spark.createDataFrame([], LABELS)).collect() == []


@pytest.mark.parametrize("block", [1, 3, 7, 1 << 20])
def test_texts_are_read_alike_in_blocks_of_any_size(monkeypatch, block):
    monkeypatch.setattr(filter_audit, "BLOCK_BYTES", block)
    texts = ["", "Aé  B", "", "日本 #x\n", "end", " ", "go on", ""]
    raw = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    data = np.frombuffer(b"".join(raw), np.uint8)
    starts, ends, counts = filter_audit.read_texts(data, offsets)
    assert [data[a:b].tobytes() for a, b in zip(starts, ends)] == [word for text in raw for word in text.split()]
    assert counts[filter_audit.CODE_POINT].tolist() == list(map(len, texts))
    assert counts[filter_audit.CAPITAL].tolist() == [0, 2, 0, 0, 0, 0, 0, 0]
    assert counts[filter_audit.SYMBOL].tolist() == [0, 0, 0, 1, 0, 0, 0, 0]
