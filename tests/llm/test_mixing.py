"""The mix: targets by weight, whole blocks, and the same result every time."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from kirana.llm import mixing
from tests.llm.corpus import documents, rows


def plain_apportion(votes, seats):
    given = [0] * len(votes)
    for _ in range(seats if sum(votes) else 0):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * given[i] + 1), -i))
        given[best] += 1
    return given


@pytest.mark.parametrize("votes", [[5, 2, 1], [1, 1, 1], [0, 3, 0.5], [1000, 1, 1, 1, 1, 1, 1], [0, 0], []])
@pytest.mark.parametrize("seats", [0, 1, 2, 7, 8, 100])
def test_apportion_gives_each_seat_to_the_highest_quotient(votes, seats):
    assert mixing.apportion(votes, seats) == plain_apportion(votes, seats)


def test_targets_stop_at_three_times_a_source():
    targets = mixing.source_targets({"b": 1000, "a": 10, None: 500, "c": 0})
    assert targets == pytest.approx({"a": 30, "b": 2 / 7 * 1480 + 0, "c": 0, None: 5 / 7 * 1480})
    assert sum(targets.values()) == pytest.approx(1510)


def test_the_mix_meets_its_targets(spark):
    texts = rows(size=400)
    table = documents(spark, texts)
    got = mixing.mix_sources(table).collect()
    again = mixing.mix_sources(table.repartition(3)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    sizes = sorted((repr(d), len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for d, t in texts)
    assert sorted((repr(r.doc_id), r["size"]) for r in got) == sizes
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source_size, r.target] += r.taken
    assert len(taken) == 5
    for (_, target), words in taken.items():
        assert abs(words - target) <= mixing.BLOCK_WORDS


def test_many_shards_in_groups_meet_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 12)
    monkeypatch.setattr(mixing, "GROUP_SHARDS", 3)
    texts = [(5 if i % 2 else i, f"{i} " + "word " * (i * 37 % 400)) for i in range(600)]  # half of the rows share an id
    got = mixing.mix_sources(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source_size, r.target] += r.taken
    for (_, target), words in taken.items():
        assert abs(words - target) <= 0.02 * target


def test_an_empty_table_mixes_to_nothing(spark):
    assert mixing.mix_sources(documents(spark, [])).collect() == []
