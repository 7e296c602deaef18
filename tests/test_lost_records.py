"""New groups, compaction and backfills lose no record; JSON texts hold exactly one value."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from keelson.functions.payload import parse_user, payload_kind
from keelson.functions.replies import parse_reply
from keelson.operators.store_calls import outcome_metrics
from keelson.plans import log
from keelson.sinks.ledger import OffsetLedger

RANGES = "topic string, partition int, from_offset bigint, to_offset bigint"


def _add_records(spark, folder, topic, partition, offsets):
    rows = [(None, b"{}", topic, partition, n, 0) for n in offsets]
    (spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                 "timestampType int")
     .withColumn("timestamp", F.timestamp_seconds(F.lit(1_700_000_000)))
     .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
     .coalesce(1).write.mode("append").parquet(folder))


@pytest.fixture()
def run():
    return tempfile.mkdtemp(prefix="keelson-lost-")


def test_commit_numbers_survive_reset_and_compaction(spark, run):
    ledger = OffsetLedger(spark, f"{run}/ledger")
    for topic in ("b", "a"):
        ledger.commit(spark.createDataFrame([(topic, 0, 0, 4)], RANGES), "g")
    ledger.reset("g", "a")
    last = ledger.last_commit_seq("g")
    ledger.compact()
    assert ledger.last_commit_seq("g") == ledger.snapshot("g")[1] == last


def test_commits_beside_a_compaction_are_kept(spark, run):
    running, other = (OffsetLedger(spark, f"{run}/ledger") for _ in range(2))
    running.commit(spark.createDataFrame([("a", 0, 0, 2)], RANGES), "g")
    late = running.generation()
    other.compact()
    # A commit of a writer that has not seen the compaction yet goes to the older generation.
    rows = other.read().withColumns({"commit_seq": F.lit(2).cast("long"),
                                     "next_offset": F.lit(6).cast("long")})
    rows.coalesce(1).write.mode("append").parquet(running._gen_path(late))
    assert other.snapshot("g") == ({("a", 0): 6}, 2)
    other.compact()
    assert other.read().count() == 1 and other.snapshot("g") == ({("a", 0): 6}, 2)


def test_second_backfill_adds_to_the_first(spark, sf0001, run):
    weeks = [("2025-12-01", "2025-12-08"), ("2025-12-08", "2025-12-15"), ("2025-12-01", "2025-12-08")]
    counts = [log.log_archive_backfill(spark, sf0001, start=a, end=b, work=run).count() for a, b in weeks]
    alone = log.log_archive_backfill(spark, sf0001, start=weeks[1][0], end=weeks[1][1]).count()
    assert counts[1] == counts[0] + alone and counts[2] == counts[1]


def test_exactly_one_json_value(spark):
    good = ['{"user":{"id":1}}', ' {"user":{"id":1}} \n', '{"e":"x","v":2,"user":{"id":1}}']
    bad = ['{"user":{"id":1}}}garbage', '{"user":{"id":1}},"x":1', '{"user":{"id":1}} {}',
           '{"user":{"id":1}},"e":"1"}', "[1]", "", '{"user":']
    texts = spark.createDataFrame([(t,) for t in good + bad], "t string")
    rows = texts.select("t", parse_user(F.col("t"))[0].alias("good"), payload_kind(F.col("t")).alias("kind"))
    for r in rows.collect():
        assert r.good == (r.t in good) and (r.kind != "invalid") == (r.t in good), r.t


def test_replies_are_one_array_and_status_is_trimmed(spark):
    replies = ['["OK",1,1]', '["OK",1,1]}', '["OK",1,1],"x":1', '["\\tOK\\n",1,1]']
    calls = spark.createDataFrame(
        [(n, n, "k", "m", 60, 1, 5, r, None) for n, r in enumerate(replies)],
        "call_id long, request_id long, key string, member string, ttl_seconds long, attempt int, "
        "elapsed_ms long, reply string, error string")
    flags = [r[0] for r in calls.orderBy("call_id").select(parse_reply(F.col("reply"))["is_array"]).collect()]
    assert flags == [True, False, False, True]
    found = {r[0]: r[1] for r in outcome_metrics(calls).collect()}
    assert found["bf_reserve.succeeded"] == 2 and found["result_array.failed"] == 2
