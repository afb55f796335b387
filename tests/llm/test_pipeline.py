"""The corpus pipeline: each stage's decisions take effect on the documents."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kirana.llm import line_duplicates, mixing, near_duplicates
from tests.conftest import data_dir
from tests.llm.corpus import FOOTER, documents, rows


@pytest.fixture(scope="module")
def table(spark):
    return documents(spark, rows(size=300))


@pytest.mark.parametrize("stage", [line_duplicates.drop_repeated_lines, near_duplicates.one_of_each_group, mixing.take_mix])
def test_columns_named_like_the_stages_own_stay(spark, table, stage):
    own = ["_text", "document", "_document", "Text_Hash", "taken", "_taken", "_size", "keep_", "_keep"]
    table = table.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in own})
    got = stage(table)
    assert got.schema == table.schema
    rows = got.select("doc_id", *own).collect()
    assert rows and all(r[name] == (None if r.doc_id is None else f"{name}{r.doc_id}") for r in rows for name in own)


def test_lines_go_and_columns_stay(spark, table):
    got = line_duplicates.drop_repeated_lines(table)
    assert got.schema == table.schema
    texts = got.collect()
    assert len(texts) == table.count()
    assert sum(FOOTER.lower() in (r.text or "").lower() for r in texts) == 1
    lost = {(r.doc_id, r.n_lines - r.n_dropped) for r in line_duplicates.line_duplicates(table).collect()}
    assert lost == {(r.doc_id, (r.text or "").count("\n") + 1) for r in texts}


def test_one_of_each_group_stays(spark, table):
    got = near_duplicates.one_of_each_group(table)
    assert got.schema == table.schema
    groups = {r.component_id for r in near_duplicates.near_duplicates(table).collect()}
    assert {r.doc_id for r in got.collect()} == groups


def test_the_mix_repeats_and_cuts_documents(spark, table):
    unique = table.dropDuplicates(["doc_id", "text"])
    got = mixing.take_mix(unique)
    assert got.schema == table.schema
    words = {}
    for r in got.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    want = {}
    for r in mixing.mix_sources(unique).where("taken > 0").collect():
        want[r.doc_id] = want.get(r.doc_id, 0) + r.taken
    assert words == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_the_pipeline_packs_what_it_keeps(spark, scale):
    got = corpus_pipeline.run(spark, data_dir(scale))
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert got.count() > 100


def test_every_stage_takes_an_empty_table(spark):
    from kirana.llm.tables import read_documents

    docs = read_documents(spark, data_dir("sf0.001")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir("sf0.001"))
        assert result.collect() == []
