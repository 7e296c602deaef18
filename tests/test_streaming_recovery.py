"""Recovery of the verified streams: crashes, replays, lost checkpoints and batch sizes.

The log here is made up for the tests: two topics with two partitions each, written as
segment files one after another so the file source admits them in offset order.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from keelson.sinks.ledger import OffsetLedger
from keelson.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 12, 1, tzinfo=UTC)


def _records(topic, partition, offsets):
    return [(str(o).encode(), f'{{"user":{{"id":{o % 5},"followers_count":{o}}}}}'.encode(), topic, partition, o,
             T0 + dt.timedelta(seconds=o), 0) for o in offsets]


def _segments():
    # Three rounds; round 2 repeats one record of round 1 (a redelivery) and has a hole.
    r1 = _records("a", 0, range(0, 5)) + _records("a", 1, range(100, 103)) + _records("b", 0, range(10, 12))
    r2 = _records("a", 0, [4, 5, 6, 8]) + _records("a", 1, range(103, 106)) + _records("b", 0, [12])
    r3 = _records("a", 0, range(9, 12)) + _records("b", 0, range(13, 15))
    return [r1, r2, r3]


def _expected(start):
    out = set()
    for seg in _segments():
        for key, value, topic, part, off, ts, _ in seg:
            if off >= start.get((topic, part), 0):
                out.add((topic, part, off))
    return out


def _ledger(spark, folder, positions):
    ledger = OffsetLedger(spark, folder)
    rows = [("g", t, p, 1, n - 1, n, T0) for (t, p), n in positions.items()]
    ledger.seed(spark.createDataFrame(rows, "group_id string, topic string, partition int, commit_seq bigint, "
                                            "from_offset bigint, next_offset bigint, committed_at timestamp"))
    return ledger


START = {("a", 0): 2, ("a", 1): 100, ("b", 0): 10}


def test_ledger_commit_twice_compact_and_reset(spark):
    folder = tempfile.mkdtemp(prefix="keelson-ledger-")
    ledger = _ledger(spark, folder, {("a", 0): 5, ("a", 1): 7})
    ranges = spark.createDataFrame([("a", 0, 5, 9)], "topic string, partition int, from_offset bigint, to_offset bigint")
    assert ledger.commit(ranges, "g") is not None
    assert ledger.commit(ranges, "g") is None
    positions, last = ledger.snapshot("g")
    assert positions == {("a", 0): 10, ("a", 1): 7} and last == 2
    ledger.compact()
    ledger.compact()
    assert ledger.snapshot("g")[0] == positions
    ledger.reset("g", "a")
    ledger.reset("g", "a")
    assert ledger.snapshot("g")[0] == {}
    assert ledger.read().where(F.col("next_offset").isNull()).count() == 2


def test_commits_do_not_list_the_ledger_each_time(spark, tmp_path, monkeypatch):
    """Commits that follow another process's compaction still count."""
    ledger, listed = _ledger(spark, str(tmp_path / "ledger"), {("a", 0): 5}), []
    files = OffsetLedger._files
    monkeypatch.setattr(OffsetLedger, "_files", lambda self: listed.append(1) or files(self))
    ledger.commit_ranges("g", 2, [("a", 0, 5, 9)], {("a", 0): 5})
    ledger.commit_ranges("g", 3, [("a", 0, 10, 14)], {("a", 0): 10})
    assert len(listed) <= 1
    OffsetLedger(spark, str(tmp_path / "ledger")).compact()
    ledger.commit_ranges("g", 4, [("a", 0, 15, 19)], {("a", 0): 15})
    assert OffsetLedger(spark, str(tmp_path / "ledger")).snapshot("g") == ({("a", 0): 20}, 4)


def test_a_commit_is_one_file_and_needs_no_spark_job(spark, tmp_path):
    ledger = _ledger(spark, str(tmp_path / "ledger"), {("a", 0): 5})
    held = set(ledger._files())
    spark.sparkContext.setJobGroup("commit", "one commit")
    try:
        ledger.commit_ranges("g", 2, [("a", 0, 5, 9), ("a", 1, 0, 3)], {("a", 0): 5})
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("commit")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(set(ledger._files()) - held) == 1
    assert OffsetLedger(spark, str(tmp_path / "ledger")).snapshot("g") == ({("a", 0): 10, ("a", 1): 4}, 2)


def test_records_meet_only_the_commits_near_them(spark, tmp_path):
    ledger = OffsetLedger(spark, str(tmp_path / "ledger"))
    ranges = [(1, 9_990, 10_009), (2, 10_010, 30_004), (3, 30_005, 30_005)]
    for seq, first, last in ranges:
        ledger.commit_ranges("g", seq, [("a", 0, first, last)], {})
    log = spark.range(9_980, 30_010).selectExpr("'a' AS topic", "0 AS partition", "id AS offset")
    audit = jobs.archive_audit(spark, str(tmp_path / "archive"), ledger, "g", log)
    assert {r.commit_seq: r.expected for r in audit.collect()} == {seq: last - first + 1 for seq, first, last in ranges}
    assert "_block" in audit._jdf.queryExecution().optimizedPlan().toString()
