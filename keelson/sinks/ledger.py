"""The offset ledger as a folder of Parquet files.

Layout::

    <root>/gen=<g>/part-....parquet     commits, one file each
    <root>-replaced/                    per generation: the commit files that it replaces
    <root>-numbers/                     last commit number of each group, saved when compacting
    <root>-starts/                      where a new group starts each partition

A commit appends its rows as a *single* file, which is renamed into place when it is finished, so a
commit is seen whole or not at all.  Compaction writes the next generation,
again a single file, and names the files it replaces.  Readers take the newest generation and every
file that it does not replace, so commits that another process writes meanwhile are never lost.

One writer per consumer group is assumed, as with any offset store.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.offsets import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    commit_rows,
    compact_ledger,
    current_offsets,
    group_positions,
    latest_ledger_rows,
)
from keelson.sources.tables import append_known_rows

STARTS_SCHEMA = "group_id string, topic string, partition int, start bigint"
NUMBERS_SCHEMA = "group_id string, commit_seq bigint"

_GEN = re.compile(r"/gen=(\d+)/")


class OffsetLedger:
    """Append-only ledger of consumer positions with atomic commits and compaction."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._appended_to: int | None = None

    # -- reading -------------------------------------------------------------------------
    def _files(self) -> list[str]:
        """Every commit file that is visible now (no job is run)."""
        try:
            return list(self.spark.read.schema(LEDGER_SCHEMA).parquet(self.root).inputFiles())
        except AnalysisException:
            return []

    @staticmethod
    def _generation_of(file: str) -> int:
        found = _GEN.search(file)
        return int(found.group(1)) if found else 0

    def generation(self) -> int | None:
        """The newest generation, or none when nothing is stored."""
        return max(map(self._generation_of, self._files()), default=None)

    def _live_files(self) -> list[str]:
        """The newest generation's files and older ones that it does not replace."""
        files = self._files()
        newest = max(map(self._generation_of, files), default=0)
        if not newest:
            return files
        replaced = {r.file for r in self._side("replaced", "gen int, file string")
                    .where(F.col("gen") <= newest).select("file").collect()}
        return [f for f in files if f not in replaced]

    def _side(self, name: str, schema: str) -> DataFrame:
        """A table that is kept beside the commits."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}-{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _add_side(self, name: str, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}-{name}")

    def read(self) -> DataFrame:
        """All rows that no compaction has replaced (an empty frame when nothing is stored)."""
        files = self._live_files()
        if not files:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*files).select(*LEDGER_COLUMNS)

    def starts(self, group: str) -> dict[tuple[str, int], int] | None:
        """Saved start offsets of a group, or none when it has never started."""
        rows = self._side("starts", STARTS_SCHEMA).where(F.col("group_id") == group).collect()
        return {(r.topic, r.partition): r.start for r in rows if r.topic is not None} if rows else None

    def save_starts(self, group: str, starts: dict[tuple[str, int], int]) -> None:
        """Save where a group starts; a row without a topic marks a start on an empty log."""
        rows = [(group, t, p, start) for (t, p), start in starts.items()]
        self._add_side("starts", self.spark.createDataFrame([(group, None, None, None), *rows],
                                                            STARTS_SCHEMA))

    def positions(self, group: str) -> DataFrame:
        return group_positions(self.read(), group)

    def current_offsets(self) -> DataFrame:
        return current_offsets(self.read())

    def snapshot(self, group: str) -> tuple[dict[tuple[str, int], int], int]:
        """One small read of a group's state: ``{(topic, partition): next_offset}`` and the
        group's last commit number (0 when it has none).  Tombstoned partitions are absent.
        """
        rows = latest_ledger_rows(self.read().where(F.col("group_id") == group)).collect()
        positions = {(r.topic, r.partition): r.next_offset for r in rows if r.next_offset is not None}
        last = max([r.commit_seq for r in rows if r.commit_seq is not None], default=0)
        return positions, max(int(last), self._compacted_seq(group))

    def commit_ranges(self, group: str, seq: int, ranges: list[tuple[str, int, int, int]],
                      positions: dict[tuple[str, int], int]) -> bool:
        """Append one commit from known ranges ``(topic, partition, from, to)``.

        ``positions`` is the snapshot the batch was verified against.  Nothing is written when
        every partition is already at ``to + 1`` (the batch was committed before).
        """
        if all(positions.get((t, p)) == to + 1 for t, p, _, to in ranges):
            return False
        at = datetime.now(timezone.utc)
        rows = [(group, t, p, seq, frm, to + 1, at) for t, p, frm, to in ranges]
        append_known_rows(self.spark, rows, LEDGER_SCHEMA, self._append_path())
        return True

    def last_commit_seq(self, group: str) -> int:
        row = self.read().where(F.col("group_id") == group).agg(F.max("commit_seq")).first()
        return max(int(row[0] or 0), self._compacted_seq(group))

    def _compacted_seq(self, group: str) -> int:
        """The group's last commit number when the ledger was compacted, which drops tombstones."""
        numbers = self._side("numbers", NUMBERS_SCHEMA).where(F.col("group_id") == group)
        return int(numbers.agg(F.max("commit_seq")).first()[0] or 0)

    # -- writing -------------------------------------------------------------------------
    def seed(self, history: DataFrame) -> None:
        """Start the ledger from an existing history (only when nothing is stored yet)."""
        if self.generation() is not None:
            return
        history.select(*LEDGER_COLUMNS).write.mode("errorifexists").parquet(self._gen_path(0))

    def _append_path(self) -> str:
        """The folder that commits are added to.

        The generation is looked up once, not by listing all commits for each new one.  After a
        compaction elsewhere, readers still take new files of an older generation.
        """
        if self._appended_to is None:
            self._appended_to = self.generation() or 0
        return self._gen_path(self._appended_to)

    def append(self, rows: DataFrame) -> None:
        """Append rows as one atomic commit (a single file)."""
        rows.select(*LEDGER_COLUMNS).coalesce(1).write.mode("append").parquet(self._append_path())

    def commit(self, ranges: DataFrame, group: str, seq: int | None = None) -> DataFrame | None:
        """Record a processed batch's ranges (``topic, partition, from_offset, to_offset``).

        Returns the appended rows, or ``None`` when the batch changes no position (a replay of
        an already committed batch), so committing the same batch twice is a no-op.  The
        commit number and time are fixed before writing, so the rows are deterministic.
        """
        ledger = self.read()
        pos = group_positions(ledger, group)
        changes = ranges.join(pos, ["topic", "partition"], "left").where(
            F.col("next_offset").isNull() | (F.col("to_offset") + 1 != F.col("next_offset")))
        if changes.limit(1).count() == 0:
            return None
        if seq is None:
            seq = self.last_commit_seq(group) + 1
        rows = commit_rows(ranges, group, seq, committed_at=datetime.now(timezone.utc))
        self.append(rows)
        return rows

    def reset(self, group: str, topic: str) -> None:
        """Forget every position of ``(group, topic)`` by appending tombstones.

        The tombstones carry the group's next commit number; earlier history is kept.
        """
        ledger = self.read()
        live = current_offsets(ledger).where(
            (F.col("group_id") == group) & (F.col("topic") == topic))
        if live.limit(1).count() == 0:
            return
        seq = self.last_commit_seq(group) + 1
        at = datetime.now(timezone.utc)
        self.append(live.select(
            "group_id", "topic", "partition", F.lit(seq).cast("bigint").alias("commit_seq"),
            F.lit(None).cast("bigint").alias("from_offset"),
            F.lit(None).cast("bigint").alias("next_offset"),
            F.lit(at).cast("timestamp").alias("committed_at")))

    def compact(self) -> int:
        """Write the next generation holding only current positions; returns its number.

        The last commit numbers and the names of the replaced files are saved first.  A crash before
        the new generation appears leaves the ledger as it was.
        """
        gen, files = self.generation(), self._live_files()
        new_gen = 0 if gen is None else gen + 1
        if not files:
            rows = self.spark.createDataFrame([], LEDGER_SCHEMA)
        else:
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(*files).select(*LEDGER_COLUMNS)
            self._add_side("numbers", rows.groupBy("group_id").agg(F.max("commit_seq").alias("commit_seq")))
            self._add_side("replaced", self.spark.createDataFrame(
                [(new_gen, f) for f in files], "gen int, file string"))
        compact_ledger(rows).coalesce(1).write.mode("errorifexists").parquet(self._gen_path(new_gen))
        return new_gen

    def _gen_path(self, gen: int) -> str:
        return f"{self.root}/gen={gen:06d}"
