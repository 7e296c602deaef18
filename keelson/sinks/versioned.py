"""Copy-on-write table versions on plain Parquet.

Layout::

    <root>/data/v=<version>-<token>/part-....parquet   one folder per written version
    <root>/_versions/part-....parquet                  manifest: version, folder, written_at

A version is first written to a folder no one reads yet; it becomes current when its
manifest row is appended, as a single file that appears in one step.  Readers therefore see
the old or the new version, never a mix, and a new version never overwrites the folder that
readers are using.  Nothing is deleted: failed attempts leave unreferenced folders.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST_SCHEMA = "version bigint, folder string, written_at timestamp"


class VersionedTable:
    """A table of copy-on-write versions; see the module description."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The version this instance wrote or read last; one writer per table is assumed, so
        # it stays current until this instance writes again.
        self._current: tuple[int, str] | None = None

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.root}/_versions")
        except AnalysisException:
            return None

    def current(self) -> tuple[int, str] | None:
        """``(version, folder)`` of the current version, or ``None`` for an empty table."""
        if self._current is not None:
            return self._current
        manifest = self._manifest()
        if manifest is None:
            return None
        row = manifest.orderBy(F.col("version").desc(), F.col("written_at").desc()).first()
        self._current = (int(row["version"]), row["folder"]) if row else None
        return self._current

    def version(self) -> int | None:
        cur = self.current()
        return cur[0] if cur else None

    def read(self, schema: str | None = None) -> DataFrame:
        cur = self.current()
        if cur is None:
            if schema is None:
                raise FileNotFoundError(f"no version written under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(cur[1])

    def write(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version (default: current + 1) and publish it."""
        if version is None:
            version = (self.version() or 0) + 1
        folder = f"{self.root}/data/v={version:09d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        entry = self.spark.createDataFrame(
            [(version, folder, datetime.now(timezone.utc))], _MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        previous = self.current()
        if previous is None or version >= previous[0]:
            self._current = (version, folder)
        return version
