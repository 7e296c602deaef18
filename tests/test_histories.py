"""Follower histories and rankings, rewound positions, audiences and repair writes."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from keelson.operators import store_calls
from keelson.operators.audience import audience_overlap
from keelson.plans import installs, log, membership
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def folder(scale: str) -> str:
    root = os.path.join(data_dir(), scale)
    if not os.path.isdir(root):
        pytest.skip(f"no folder {scale}")
    return root


def test_weekly_growth_compares_the_ends_of_each_week(spark):
    root = folder("sf0.01")
    found = log.follower_growth_ranking(spark, root).collect()
    assert found
    for start in sorted({r.week_start for r in found})[:3]:
        ends = [{r.id: r.follower_cnt for r in log.follower_counts_as_of(spark, root, at).collect()}
                for at in (dt.datetime.combine(start, dt.time()) + dt.timedelta(days=d) for d in (0, 7))]
        gains = sorted((ends[0][i] - n, i, n) for i, n in ends[1].items()
                       if n is not None and ends[0].get(i) is not None and n > ends[0][i])
        assert start.weekday() == 0
        assert [(r.rank, -r.gained, r.id, r.follower_cnt) for r in sorted(found, key=lambda r: r.rank)
                if r.week_start == start] == [(n, *g) for n, g in enumerate(gains[:20], 1)]


def test_rewinding_twice_changes_nothing(spark, tmp_path):
    first = log.rewind_offsets_to_time(spark, folder("sf0.01"), ledger_dir=str(tmp_path / "ledger"))
    again = log.rewind_offsets_to_time(spark, folder("sf0.01"), ledger_dir=str(tmp_path / "ledger"))
    moved = {(r.topic, r.partition): r.next_offset for r in first.collect()}
    rows = again.collect()
    assert moved == {(r.topic, r.partition): r.next_offset for r in rows}
    assert all(r.previous_offset == r.next_offset and r.n_replayed == 0 for r in rows)


def test_reach_by_filters_is_close_to_the_exact_one(spark):
    root = folder("sf0.01")
    exact = {r.member: r["count"] for r in installs.exact_device_memberships(spark, root).groupBy("member").count().collect()}
    live = installs.key_expiry(spark, root).where("alive").count()
    rows = membership.app_reach_estimate(spark, root).collect()
    assert len(rows) == 2000
    excess = absent = 0
    for r in rows:
        true = exact.get(r.app_store_id, 0)
        assert true <= r.n_keys <= live
        excess, absent = excess + r.n_keys - true, absent + live - true
        if r.n_keys:
            assert 0 <= r.expected_false_share <= min(1, 0.02 * live / r.n_keys)
        else:
            assert r.expected_false_share is None
    assert excess <= 0.02 * absent
    # Apps on few keys cannot have more false keys than keys, so the rate is read off the top app.
    top = max(rows, key=lambda r: r.n_keys)
    rate = top.expected_false_share * top.n_keys / (live - exact[top.app_store_id])
    assert rate == pytest.approx(excess / absent, rel=0.3)


def test_keys_with_many_members_are_split(spark, monkeypatch):
    held = spark.createDataFrame([("hot", f"app{n:03}") for n in range(150)] + [("b", "app001"), ("b", "app149")],
                                 "key string, member string")
    rows = {(r.app, r.rank): r for r in audience_overlap(held, 3).collect()}
    assert len(rows) == 450
    assert (rows["app001", 1].other_app, rows["app001", 1].n_shared, rows["app001", 1].share) == ("app149", 2, 1.0)
    assert rows["app005", 1].other_app == "app000"


def test_nothing_is_owed_after_the_repair_writes(spark):
    calls = spark.read.parquet(f"{folder('sf0.01')}/store_replies.parquet")
    as_of = "2026-01-02 00:00:00"
    writes = store_calls.repair_writes(calls, as_of)
    assert writes.count() > 0
    repaired = writes.select("key", F.explode("members").alias("member"), "ttl_seconds").select(
        (F.lit(1 << 50) + F.xxhash64("key", "member") % (1 << 40)).alias("call_id"), "key", "member", "ttl_seconds")
    done = repaired.select(
        "call_id", F.col("call_id").alias("request_id"), "key", "member", "ttl_seconds",
        F.lit(1).alias("attempt"), F.timestamp_seconds(F.unix_seconds(F.lit(as_of + "+00:00").cast("timestamp"))).alias("sent_at"),
        F.lit(5).cast("long").alias("elapsed_ms"), F.lit('["OK", 1, 1]').alias("reply"),
        F.lit(None).cast("string").alias("error"))
    assert store_calls.repair_writes(calls.unionByName(done), as_of).count() == 0
