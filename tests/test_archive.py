"""Merging the files of an archive, and archiving records that commits skipped.

Records here are made up for the tests, unless they come from the test tables.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from keelson.operators.offsets import LEDGER_SCHEMA, in_ranges, skipped_ranges
from keelson.plans import log
from tests import brute
from tests.conftest import data_dir

T0 = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def rows(spark, *values):
    return spark.createDataFrame(values, "topic string, v int").repartition(2)


def contents(sink, **options):
    return Counter(tuple(r) for r in sink.read("v int", **options).collect())


def counts(sink):
    return {r.topic: r.n_files for r in sink.file_counts("v int").collect()}


def commits(spark, *ranges):
    return spark.createDataFrame(
        [("g", topic, part, seq, start, end, T0) for topic, part, seq, start, end in ranges], LEDGER_SCHEMA)


def test_skipped_ranges(spark):
    ledger = commits(
        spark, ("t", 0, 1, 10, 20), ("t", 0, 1, 10, 20), ("t", 0, 2, 30, 40), ("t", 0, 3, 35, 38), ("t", 0, 4, 50, 60),
        ("t", 1, 1, 5, 9), ("t", 1, 2, None, None),
        ("t", 2, 1, 5, 9), ("t", 2, 2, None, 15),
        ("t", 3, 1, 0, 9), ("t", 3, 2, 20, 30), ("t", 3, 3, None, 12),
        ("t", 4, 1, None, 7))
    got = sorted(tuple(r) for r in skipped_ranges(ledger, "g").collect())
    assert got == [("t", 0, 20, 30), ("t", 0, 40, 50), ("t", 2, 9, 15), ("t", 3, 9, 12)]
    assert skipped_ranges(ledger, "other").isEmpty()
    offsets = spark.range(70).selectExpr("'t' topic", "0 partition", "id offset")
    for span in (1, 7, 10_000):
        found = [r.offset for r in in_ranges(offsets, skipped_ranges(ledger, "g"), span).collect()]
        assert sorted(found) == [*range(20, 30), *range(40, 50)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gap_repair_of_the_tables(spark, tmp_path, scale):
    root = os.path.join(data_dir(), scale)
    if not os.path.isdir(root):
        pytest.skip("no such tables in the data folder")
    own = [r for r in brute.table(root, "offset_commits") if r["group_id"] == "archiver"]
    latest, ranges = {}, {}
    for r in own:
        key = r["topic"], r["partition"]
        order = r["commit_seq"], -1 if r["next_offset"] is None else r["next_offset"]
        latest[key] = max(latest.get(key, order), order)
        if r["from_offset"] is not None and r["next_offset"] is not None:
            ranges.setdefault(key, set()).add((r["from_offset"], r["next_offset"]))
    want = {}
    for r in brute.table(root, "log_records"):
        key = r["topic"], r["partition"]
        if key in ranges and min(ranges[key])[0] <= r["offset"] < latest[key][1] and not any(
                a <= r["offset"] < b for a, b in ranges[key]):
            want[*key, r["offset"]] = brute.decode(r["value"])
    got = log.archive_gap_repair_job(spark, root, work=str(tmp_path)).collect()
    assert {tuple(r)[:3]: r.value for r in got} == want and len(got) == len(want)
