"""Versioned table folders: how a job publishes the next version of a table.

Plain Parquet has no MERGE, UPDATE or DELETE, so a job that changes tables writes
the whole next version of each into a new folder and then commits them together by
appending one file to the store's manifest log. Readers follow the newest manifest
line per table, so they never see a half-written version, and the tables a job
changes become visible together. Nothing is ever overwritten or removed: every
write goes to a folder of its own (``root/<table>/version=<label>/run=<id>``), and
a rerun or a replayed micro-batch commits newer lines for the same label. There
must be one writer per store at a time.
"""

from __future__ import annotations

import itertools
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from campusflow.session import work_dir

_MANIFEST_SCHEMA = "seq string, table string, version string, path string, parts array<string>"


class TableStore:
    """Versions of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
        self._writes = itertools.count()

    @classmethod
    def new(cls, spark: SparkSession) -> TableStore:
        """An empty store of its own in the session's shared work folder."""
        return cls(spark, f"{work_dir(spark)}/tables/{uuid.uuid4().hex}")

    def _new_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/version={version}/run={self.run}-{next(self._writes):04d}"

    def _manifest(self) -> str:
        return f"{self.root}/_manifest"

    def put(self, table: str, df: DataFrame, version: str) -> str:
        """Write ``df`` as ``version`` of ``table`` without publishing it yet."""
        path = self._new_path(table, version)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, version: str, paths: dict[str, str | list[str]]) -> None:
        """Publish written table versions together, with one append to the manifest log.

        A version is one folder, or a list of folders whose union is the table (an
        append publishes the stored parts plus the folder of new rows).
        """
        seq = f"{time.time_ns():020d}-{self.run}"
        rows = [
            (seq, table, version, path, None) if isinstance(path, str) else (seq, table, version, path[-1], list(path))
            for table, path in paths.items()
        ]
        self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(self._manifest())

    def write(self, table: str, df: DataFrame, version: str) -> str:
        """Write ``df`` as ``version`` of ``table`` and make it the current version."""
        path = self.put(table, df, version)
        self.commit(version, {table: path})
        return path

    def put_append(self, table: str, new_rows: DataFrame, version: str, on_top_of: list[str]) -> list[str]:
        """Write only ``new_rows``; the version is the folders ``on_top_of`` plus the new one.

        Nothing already stored is copied: the published version lists its parts.
        """
        return [*on_top_of, self.put(table, new_rows, version)]

    def stage(self, table: str, df: DataFrame, version: str) -> DataFrame:
        """Write an intermediate result without publishing it, and read it back.

        Later steps read the written rows instead of recomputing them, and a lost
        executor recomputes from these files rather than from the raw logs.
        """
        path = self._new_path(table, version)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def entries(self, table: str) -> list[tuple[str, str, str]]:
        """Published (seq, version, location) lines of a table, oldest first.

        The location is a folder, or folders joined by newlines for an appended version.
        """
        try:
            log = self.spark.read.schema(_MANIFEST_SCHEMA).json(self._manifest())
            rows = log.filter(log["table"] == table).collect()
        except AnalysisException as error:
            # Only a log that was never written means that nothing is published.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((r["seq"], r["version"], "\n".join(r["parts"]) if r["parts"] else r["path"]) for r in rows)

    def parts(self, table: str, version: str | None = None) -> list[str]:
        """The folders whose union is a published version (the current one by default)."""
        lines = self.entries(table)
        if version is not None:
            lines = [line for line in lines if line[1] == version]
        if not lines:
            raise FileNotFoundError(f"no published version {version or ''} of {table} under {self.root}")
        return lines[-1][2].split("\n")

    def published(self, table: str) -> dict[str, str]:
        """Latest published path per version label."""
        return {version: path for _, version, path in self.entries(table)}

    def current_version(self, table: str) -> str | None:
        lines = self.entries(table)
        return lines[-1][1] if lines else None

    def read(self, table: str, version: str | None = None) -> DataFrame:
        return self.spark.read.parquet(*self.parts(table, version))
