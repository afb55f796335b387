"""Secret spans against a plain matcher. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from kirana.llm import secret_scan
from kirana.llm.tables import read_documents
from tests.conftest import data_dir
from tests.llm.corpus import documents, rows

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
LISTED = ("assign", "access", "hex")


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{LISTED[k]}:{a}:{b}" for a, k, b in sorted(found)]


def made_up():
    rng = random.Random(8)
    mixed = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    digits = "".join(rng.choices("0123456789abcdef", k=40))
    return [
        f"Password: 'hunter22' API_KEY={digits} ApiKey = short", f"日本 é😀 AKIA{'Q7' * 8} AKIAQ AKIA{'Z' * 15} {digits}",
        "secret=token:abcdefgh token=password=abcdefgh", f"AKAKIA{'9' * 20}", digits[:23], digits[:24], "token=" * 300 + "abcdef",
        f"see {mixed} here", f"{digits} " * 400, "an-ordinary-identifier-with-many-parts and internationalisation",
        'passwd"=\t"abcdefg', "tokeN:  =abcdefg\ntoKen:\nabcdefg", "",
    ]


@pytest.fixture(scope="module")
def ratios(spark):
    return secret_scan.likelihood_ratios(secret_scan.labelled_strings(read_documents(spark, data_dir("sf0.01"))))


def test_known_forms_match_a_plain_matcher(spark, ratios):
    texts = rows() + [(5000 + i, t) for i, t in enumerate(made_up())]
    got = secret_scan.scan(documents(spark, texts), ratios).collect()
    want = []
    for doc_id, text in texts:
        spans = plain_spans(text or "")
        counts = tuple(sum(s.startswith(kind) for s in spans) for kind in LISTED)
        want.append((doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(made_up()):
        spans = by_id[5000 + i].spans.split(",")
        assert set(plain_spans(text)) <= set(spans)
        starts = [int(s.split(":")[1]) for s in spans if s]
        assert starts == sorted(starts)
    assert by_id[5007].spans == "random:4:44"
    assert by_id[5009].spans == ""


def test_the_models_tell_random_strings_from_words(spark, ratios):
    rng = random.Random(3)
    secrets = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=32)) for _ in range(300)]
    got = secret_scan.scan(documents(spark, list(enumerate(secrets))), ratios).collect()
    assert sum(r.n_random for r in got) >= 290
    stored = secret_scan.scan(read_documents(spark, data_dir("sf0.01")), ratios).collect()
    assert sum(r.n_random > 0 for r in stored) <= 0.01 * len(stored)


@pytest.mark.parametrize("before", ["database_connection_credential=", "/shared/documents/archive/download/attachments/"])
def test_names_and_paths_do_not_hide_a_secret(spark, ratios, before):
    rng = random.Random(5)
    secrets = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=32)) for _ in range(300)]
    texts = [before + secret + after for secret, after in zip(secrets, ["", "/latest/version/information"] * 150)]
    got = secret_scan.scan(documents(spark, list(enumerate(texts))), ratios).collect()
    assert sum(r.n_random for r in got) >= 290
    plain = secret_scan.scan(documents(spark, [(1, before), (2, before * 3), (3, before + "of/the/ordinary/kind")]), ratios).collect()
    assert [r.n_random for r in plain] == [0, 0, 0]


def test_ordinary_names_with_digits_and_separators_are_no_secrets(spark, ratios):
    names = """
        /usr/local/lib/python/dist-packages/numpy/core /2021/03/04/how-the-city-council-works-for-you w3c-html5-css3-level4-spec-2021
        12345678901234567890123 99999999999999999999 SOME_VERY_LONG_CONSTANT_NAME_FOR_TESTS myVeryLongCamelCaseVariableNameForTesting
        /wp-content/uploads/2018/05/summer-photo-1024x768 ISBN-978-0-306-40615-7-978-0-306 +49-30-1234567890-1234567890
        2023-11-05-142233-backup-database-full org/apache/spark/sql/catalyst/expressions/codegen ----------------------------
        /questions/11227809/why-is-processing-a-sorted-array-faster ubuntu-20-04-lts-server-amd64-install 00000000-0000-0000-0000-000000000000
    """.split()
    got = secret_scan.scan(documents(spark, list(enumerate(names))), ratios).collect()
    assert [names[r.doc_id] for r in got if r.spans] == []


def test_a_long_list_costs_no_more_for_each_hash(spark, ratios):
    rng = random.Random(9)
    hashes = ["%040x" % rng.getrandbits(160) for _ in range(16_000)]

    def seconds(n):
        start = time.perf_counter()
        (row,) = secret_scan.scan(documents(spark, [(1, "\n".join(hashes[:n]))]), ratios).collect()
        assert row.n_hex == n
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 2 * seconds(8_000) + 3


def test_odd_tables(spark):
    none = documents(spark, [])
    flat = secret_scan.likelihood_ratios(secret_scan.labelled_strings(none))
    assert set(flat) == {0.0}
    assert secret_scan.scan(none, flat).collect() == []
    assert all(r.n_random == 0 for r in secret_scan.scan(documents(spark, rows()), flat).collect())
