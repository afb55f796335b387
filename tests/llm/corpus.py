"""A small corpus made up for the tests, with the odd rows operators must survive."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, keep string, row long"
FOOTER = "All rights reserved by the people who wrote this page."


def rows(seed: int = 3, size: int = 120) -> list[tuple[int | None, str | None]]:
    """Ids and texts: copies, shared lines and passages, empty, null and long texts."""
    rng = random.Random(seed)
    vocabulary = [w for w in "the of Straße élan and to in moss river stone 42 quiet, lamp. Copper it's x-ray 日本 tin".split()]
    vocabulary += ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    out: list[tuple[int | None, str | None]] = []
    for doc_id in range(size):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 25))) for _ in range(rng.randint(1, 9))]
        if doc_id % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), "  " * (doc_id % 2) + (FOOTER if doc_id % 4 else FOOTER.upper()))
        if doc_id % 5 == 0:
            lines.append(passage)
        out.append((doc_id, ("\r\n" if doc_id % 7 == 0 else "\n").join(lines)))
    out += [(size + i, out[i * 3][1].upper() if i % 2 else out[i * 3][1]) for i in range(20)]
    out += [(size + 20, None), (size + 21, ""), (size + 22, " \t\n "), (size + 23, "word"), (size + 24, "\n\n"), (size + 25, passage * 40)]
    out += [out[4], out[4], (None, out[9][1]), (None, None)]
    return out


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """The rows as a documents table with further columns whose names operators use too."""
    data = [
        (doc_id, text, None if (doc_id or 0) % 11 == 0 else "en", None if (doc_id or 0) % 13 == 0 else f"s{(doc_id or 0) % 4}", None, 7, "x", 1)
        for doc_id, text in texts
    ]
    return spark.createDataFrame(data, SCHEMA).repartition(5)
