"""Versioned table store: changes visible at once, one folder per day, one record read however many there are."""

from __future__ import annotations

import os
import subprocess
import sys

from kirana.sources.outputs import current_output, publish_csv
from kirana.sources.store import TableStore


def test_rows_are_appended_and_days_replaced(spark, tmp_path):
    base = str(tmp_path / "base")
    spark.range(5).write.parquet(base)
    root = tmp_path / "store"
    st = TableStore(spark, str(root), {"t": base})
    assert st.version() == 0 and st.epoch() == -1 and not root.exists() and st.read("t").count() == 5
    st.commit(appended={"t": spark.range(100, 102)}, epoch=3)
    days = spark.range(200, 206).selectExpr("id", "date_add(DATE'2026-01-01', int(id % 3)) AS arrival_day")
    st.commit(by_day={"t": days})
    before = st.parts()["t"]
    assert [p.day for p in before] == [None, None, "2026-01-01", "2026-01-02", "2026-01-03"]
    late = spark.sql("SELECT 300L AS id, DATE'2026-01-02' AS arrival_day")
    st.commit(by_day={"t": late}, instead_of=lambda p: p.day is not None and p.day >= "2026-01-02")
    again = TableStore(spark, str(root), {"t": base})
    after = again.parts()["t"]
    assert again.version() == 3 and again.epoch() == 3
    assert after[:3] == before[:3] and [p.day for p in after[3:]] == ["2026-01-02"]
    first_day = [r.id for r in days.where("arrival_day = '2026-01-01'").collect()]
    assert sorted(r.id for r in again.read("t").collect()) == [0, 1, 2, 3, 4, 100, 101, *first_day, 300]
    assert again.read("t").columns == ["id"]


def test_a_table_without_rows_keeps_its_columns(spark, tmp_path):
    st = TableStore(spark, str(tmp_path / "store"), {})
    st.commit(by_day={"t": spark.range(0).selectExpr("id", "current_date() AS arrival_day")})
    assert st.read("t").columns == ["id"] and st.read("t").isEmpty()


def test_only_the_newest_record_is_read(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    for i in range(6):
        TableStore(spark, root, {}).commit(replaced={"t": spark.range(i)}, tag=f"c{i}")
    for version in range(1, 6):
        files = list((tmp_path / "store" / "_log").glob(f"{version:012d}-*/part-*"))
        assert files
        for file in files:
            file.write_text("not a record")
    assert TableStore(spark, root, {}).read("t").count() == 5


def test_a_later_run_replaces_the_output_and_deletes_nothing(spark, tmp_path):
    location = str(tmp_path / "out")
    publish_csv(spark.range(3).selectExpr("id", "'a' AS text"), location)
    first = current_output(spark, location)
    assert publish_csv(spark.range(4).selectExpr("id", "'b' AS text"), location).count() == 4
    second = current_output(spark, location)
    assert second != first
    assert spark.read.option("header", True).csv(first).count() == 3
    assert spark.read.option("header", True).csv(second).count() == 4


ANOTHER_SESSION = """
import sys
from kirana import build_session
from kirana.sources.outputs import current_output, output_location, publish_rows
spark = build_session("local[1]", extra={"spark.checkpoint.dir": sys.argv[1], "spark.ui.enabled": "false"})
location = output_location(spark, "numbers")
before = spark.read.parquet(current_output(spark, location, "rows")).count() if len(sys.argv) > 3 else 0
publish_rows(spark.range(int(sys.argv[2])).toDF("id"), location)
print(before, spark.read.parquet(current_output(spark, location, "rows")).count())
"""


def test_another_session_finds_and_replaces_the_default_output(tmp_path):
    def run(*args):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        env = {**os.environ, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
        done = subprocess.run([sys.executable, "-c", ANOTHER_SESSION, str(tmp_path), *args], env=env, capture_output=True, text=True, timeout=300)
        return done.stdout.split()

    assert run("3") == ["0", "3"]
    assert run("5", "again") == ["3", "5"]
