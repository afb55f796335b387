"""Quality models: statistics against plain counts, verdicts against held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kirana.llm import neighbour_votes, quality_rules
from kirana.llm.boosting import fit_trees
from kirana.llm.tables import read_documents
from kirana.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.corpus import documents, rows


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    many = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def labels(spark):
    return read_table(spark, data_dir("sf0.1"), "labels")


def test_counts_match_plain_counts(spark):
    texts = rows() + [(900, "a b c d e f a b c d e x"), (901, "z " * 30), (902, "x|y <b> #1\n\nsame line\nsame line\n \n "), (903, "a b c d e")]
    got = quality_rules.quality_rules(documents(spark, texts), spark.createDataFrame([], "doc_id long, quality int")).collect()
    want = sorted(((d, *plain_counts(t)) for d, t in texts), key=repr)
    assert sorted((tuple(r)[:6] for r in got), key=repr) == want
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_held_out_labels_agree_with_the_rules(spark, labels):
    table = read_documents(spark, data_dir("sf0.1"))
    got = quality_rules.quality_rules(table, labels).join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    rows = [r for r in got.where("not base_failed").collect()]
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.99
    assert np.mean(bad) < 0.1


def test_held_out_labels_agree_with_the_votes(spark, labels):
    table = read_documents(spark, data_dir("sf0.1"))
    model = neighbour_votes.fit_neighbours(table, labels)
    got = neighbour_votes.score_documents(table, model).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.predicted for r in got if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.98
    assert np.mean(bad) < 0.1
    kept = neighbour_votes.good_documents(table, model)
    assert kept.columns == table.columns
    assert kept.count() == neighbour_votes.score_documents(table, model).where("predicted = 1").count()


def test_odd_texts_get_a_score_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    table = documents(spark, rows())
    got = neighbour_votes.score_documents(table, neighbour_votes.fit_neighbours(table, none)).collect()
    assert len(got) == len(rows()) and {r.score for r in got} == {0.5}
    some = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(1, None), (None, 1), (2, 1)], "doc_id long, quality int")
    got = neighbour_votes.score_documents(table, neighbour_votes.fit_neighbours(table, some)).collect()
    assert len(got) == len(rows()) and all(0 <= r.score <= 1 for r in got)


def test_scores_equal_a_plain_vote_over_all_labelled_vectors(spark):
    table = documents(spark, [(i, t) for i, (_, t) in enumerate(rows())])
    labels = spark.createDataFrame([(i, i % 3 % 2) for i in range(0, 120)], "doc_id long, quality int")
    model = neighbour_votes.fit_neighbours(table, labels)
    assert len(model.labels) > 2 * neighbour_votes.NEIGHBOURS
    texts = {r.doc_id: r.text for r in table.collect()}
    for r in neighbour_votes.score_documents(table, model).collect():
        text = texts[r.doc_id]
        if not (text or "").split():
            assert (r.score, r.predicted) == (0, 0)
            continue
        terms = neighbour_votes.term_weights(pa.RecordBatch.from_arrays([pa.array([text])], ["text"]))[0].astype(float) * model.rarity
        latent = terms @ model.directions
        votes = []
        for vector, label in zip(model.vectors, model.labels):
            cosine = sum(a * b for a, b in zip(latent.tolist(), vector.tolist())) / sum(a * a for a in latent.tolist()) ** 0.5
            votes.append((max(cosine, 0) ** 4, label))
        nearest = sorted(votes, key=lambda vote: vote[0])[-neighbour_votes.NEIGHBOURS :]
        want = (sum(vote * label for vote, label in nearest) + 5e-4) / (sum(vote for vote, _ in nearest) + 1e-3)
        assert r.score == pytest.approx(want, abs=2e-3)


def test_terms_do_not_depend_on_neighbouring_texts(monkeypatch):
    import pyarrow as pa

    texts = [t for _, t in rows()]
    whole = neighbour_votes.term_weights(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]))
    monkeypatch.setattr(neighbour_votes, "BLOCK_BYTES", 97)
    cut = neighbour_votes.term_weights(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]))
    single = np.concatenate([neighbour_votes.term_weights(pa.RecordBatch.from_arrays([pa.array([t], pa.string())], ["text"])) for t in texts])
    assert (whole == cut).all() and (whole == single).all()


def test_constrained_columns_only_push_one_way():
    rng = np.random.default_rng(4)
    x = rng.random((4000, 3))
    y = (x[:, 0] + np.sin(9 * x[:, 1]) / 2 + rng.normal(0, 0.05, 4000) > 0.7).astype(float)
    trees = fit_trees(x, y, np.array([-1, 1, 0]))
    grid = rng.random((200, 3))
    for column, sign in ((0, -1), (1, 1)):
        steps = np.stack([trees.probability(np.where(np.arange(3) == column, v, grid)) for v in np.linspace(0, 1, 30)])
        assert (sign * np.diff(steps, axis=0) >= -1e-12).all()
    free = fit_trees(x, y, np.zeros(3))
    assert ((free.probability(x) > 0.5) == y).mean() > 0.9
