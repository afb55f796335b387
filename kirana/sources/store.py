"""Tables that change all or nothing.

Parquet folders cannot be updated in place, and overwriting a folder that a
job is reading from destroys its input. Changed tables are therefore written
as new folders, and a change of several tables becomes visible together by
writing one record that names the folders now current:

    <root>/<table>/v<version>-<id>/                    a table written whole
    <root>/<table>/v<version>-<id>/arrival_day=<day>/  or one folder per day
    <root>/_log/<version>-<id>/                        the record, as JSON

Only the newest record is read, and data folders that it does not name are
ignored. Nothing is deleted or overwritten. One writer per store is assumed (a
store object keeps the record it read until it commits).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ARRIVAL_DAY = "arrival_day"

_LOG_SCHEMA = "version long, table_name string, position int, part string, day string, tag string, epoch long"


@dataclass(frozen=True)
class Part:
    """One folder of a table's rows: those that arrived on ``day``, or rows of no such order."""

    path: str
    day: str | None = None


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base: dict[str, str]):
        """``base``: table name -> Parquet path of the stored table before any change."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base)
        self._newest: tuple[int, list] | None = None

    def _rows(self) -> tuple[int, list]:
        """The newest version and its record, found by name and read once until this store commits."""
        if self._newest is None:
            records = self.spark.read.schema(_LOG_SCHEMA)
            try:
                files = records.option("recursiveFileLookup", True).json(f"{self.root}/_log").inputFiles()
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
                files = []
            newest = max((file.split("/")[-2] for file in files), default=None)
            if newest is None:
                self._newest = (0, [])
            else:
                self._newest = (int(newest.split("-")[0]), records.json(f"{self.root}/_log/{newest}").collect())
        return self._newest

    def version(self) -> int:
        return self._rows()[0]

    def parts(self) -> dict[str, list[Part]]:
        """The current parts of every table, in order."""
        out = {name: [Part(path)] for name, path in self.base.items()}
        listed: dict[str, list[Part]] = {}
        for r in sorted(self._rows()[1], key=lambda r: (r["table_name"], r["position"])):
            listed.setdefault(r["table_name"], []).append(Part(r["part"], r["day"]))
        return out | listed

    def epoch(self) -> int:
        """The last stream trigger committed, also by later commits' records; -1 before any."""
        rows = self._rows()[1]
        return rows[0]["epoch"] if rows else -1

    def read(self, name: str) -> DataFrame:
        return self.read_parts(self.parts()[name])

    def read_parts(self, parts: list[Part]) -> DataFrame:
        """The rows of some parts of one table, as one scan with the first part's columns."""
        schema = self.spark.read.parquet(parts[0].path).schema
        return self.spark.read.schema(schema).parquet(*(p.path for p in parts))

    def new_path(self, name: str) -> str:
        """A fresh folder for the next version's rows of a table.

        It is unique per attempt: a retry after a failed commit never meets
        the folders that the failed attempt left behind.
        """
        return f"{self.root}/{name}/v{self.version() + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _written(self, name: str, rows: DataFrame) -> Part:
        path = self.new_path(name)
        rows.write.mode("errorifexists").parquet(path)
        return Part(path)

    def _written_by_day(self, name: str, rows: DataFrame) -> list[Part]:
        """Rows written as one folder per ``arrival_day``; small days share a task, large ones are split."""
        path = self.new_path(name)
        rows.hint("rebalance", ARRIVAL_DAY).write.mode("errorifexists").partitionBy(ARRIVAL_DAY).parquet(path)
        files = self.spark.read.schema(rows.schema).parquet(path).inputFiles()
        folders = sorted({file.split("/")[-2] for file in files})
        return [Part(f"{path}/{folder}", folder.split("=")[1]) for folder in folders]

    def commit(
        self,
        appended: dict[str, DataFrame] | None = None,
        replaced: dict[str, DataFrame] | None = None,
        tag: str = "",
        written: dict[str, str] | None = None,
        by_day: dict[str, DataFrame] | None = None,
        instead_of: Callable[[Part], bool] = lambda part: False,
        epoch: int | None = None,
    ) -> int:
        """Write the changed tables as a new version and make it visible at once.

        ``appended`` tables gain the given rows; ``replaced`` tables are
        rewritten; ``written`` names folders that the caller has already filled.
        ``by_day`` tables gain rows with an ``arrival_day``, one folder per day,
        in place of the parts that ``instead_of`` picks. All data is there before
        the record, so a failure part-way leaves the previous version current.
        """
        parts = self.parts()
        for name, rows in (appended or {}).items():
            parts[name] = [*parts.get(name, []), self._written(name, rows)]
        for name, rows in (by_day or {}).items():
            kept = [p for p in parts.get(name, []) if not instead_of(p)]
            # A table without any row still needs a folder that holds its columns.
            parts[name] = kept + self._written_by_day(name, rows) or [self._written(name, rows.drop(ARRIVAL_DAY))]
        for name, rows in (replaced or {}).items():
            parts[name] = [self._written(name, rows)]
        parts |= {name: [Part(path)] for name, path in (written or {}).items()}
        new, epoch = self.version() + 1, self.epoch() if epoch is None else epoch
        record = [
            (new, name, position, p.path, p.day, tag, epoch)
            for name in sorted(parts)
            for position, p in enumerate(parts[name])
        ]
        frame = self.spark.createDataFrame(record, _LOG_SCHEMA).coalesce(1)
        frame.write.mode("errorifexists").json(f"{self.root}/_log/{new:012d}-{uuid.uuid4().hex[:12]}")
        self._newest = None
        return new
