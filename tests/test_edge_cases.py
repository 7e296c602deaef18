"""Edge cases of the column rules and operators, on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from keelson.functions import (
    age_seconds,
    decode_utf8,
    parse_iso_timestamp,
    parse_local_timestamp,
    parse_user,
)
from keelson.functions.jsonfmt import map_json, struct_json
from keelson.operators import bloom
from keelson.operators import installs as iops
from keelson.operators import membership as mops
from keelson.operators import log as logops
from keelson.operators.store_calls import outcome_metrics
from keelson.session import local_path

UTC = dt.timezone.utc


def _log(spark, payloads):
    rows = [(None if p is None else p.encode() if isinstance(p, str) else p, "t", 0, i,
             dt.datetime(2025, 12, 1, tzinfo=UTC) + dt.timedelta(seconds=i), 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def test_user_rule_cases(spark):
    payloads = [
        '{"user":{"id":1,"followers_count":5},"text":"x"}',
        '{"user":{"id":3000000000,"followers_count":5}}',
        '{"user":{"id":2}}',
        '{"delete":{}}', "", None,
        '{"user":{"id":4,"followers_count":"x"}}', '{"user":{"id":5,',
        '{"user":{"id":6,"followers_count":5.0}}', '{"user":{"id":7,"followers_count":1e2}}',
        '{"user":{"id":8}} trailing', "{'user':{'id':9}}", '[{"user":{"id":10}}]',
        '{"user":{"id":11,"followers_count":3000000000}}', '{"user":{"id":99999999999999999999}}',
        ' \n{"user": {"id": 12,  "followers_count": 7}} ',
    ]
    df = _log(spark, payloads)
    good, user = parse_user(decode_utf8(F.col("value")))
    got = [(r.g, None if r.u is None else (r.u.id, r.u.followers_count))
           for r in df.orderBy("offset").select(good.alias("g"), user.alias("u")).collect()]
    assert got == [
        (True, (1, 5)), (True, (3000000000, 5)), (True, (2, None)), (True, None),
        (False, None), (False, None), (False, None), (False, None), (False, None), (False, None),
        (False, None), (False, None), (False, None), (False, None), (False, None), (True, (12, 7)),
    ]
    projected = {(r.id, r.followers_count) for r in logops.project_user_fields(df).collect()}
    assert projected == {(1, 5), (3000000000, 5), (2, None), (12, 7)}


def test_decode_replaces_invalid_bytes(spark):
    df = _log(spark, [b"a\xffb", b"", None, "café".encode()])
    got = [r.value for r in logops.decode_payload(df).collect()]
    assert got == ["a�b", "", None, "café"]


def test_quarantine_keeps_rejected_text(spark):
    df = _log(spark, ['{"user":{"id":4,"followers_count":"x"}}', '{"user":{"id":5,', None, '{"user":{"id":6}}'])
    rows = {r.offset: r for r in logops.classify_payloads(df).collect()}
    assert (rows[0].accepted, rows[0].rejected_text) == (False, '{"user":{"id":4,"followers_count":"x"}}')
    assert (rows[1].accepted, rows[1].rejected_text) == (False, '{"user":{"id":5,')
    assert (rows[2].accepted, rows[2].rejected_text) == (False, None)
    assert (rows[3].accepted, rows[3].id, rows[3].rejected_text) == (True, 6, None)


def test_strict_mode_rejects_unknown_fields(spark):
    df = _log(spark, ['{"user":{"id":1}}', '{"user":{"id":2},"text":"x"}'])
    strict = {r.offset: r.accepted for r in logops.classify_payloads(df, known_fields=["user"]).collect()}
    assert strict == {0: True, 1: False}


def test_serialize_leaves_out_nulls(spark):
    df = spark.createDataFrame([(7, 5), (7, None)], "id bigint, follower_cnt int")
    got = [r.j for r in df.select(struct_json("id", "follower_cnt").alias("j")).collect()]
    assert got == ['{"id":7,"follower_cnt":5}', '{"id":7}']
    maps = spark.createDataFrame([({"a": 1, "b": None},)], "m map<string,int>")
    assert maps.select(map_json(F.col("m")).alias("j")).first().j == '{"a":1}'


def test_iso_timestamps(spark):
    cases = {
        "2017-12-05T10:00:00.123456+02:00": dt.datetime(2017, 12, 5, 8, 0, 0, 123000),
        "2017-12-05T10:00:00.123456789Z": dt.datetime(2017, 12, 5, 10, 0, 0, 123000),
        "2017-12-05T10:00:00,5+0530": dt.datetime(2017, 12, 5, 4, 30, 0, 500000),
        "2017-12-05T10:00+01": dt.datetime(2017, 12, 5, 9, 0),
        "junk": None, "2017-W49-2": None, "2017-339": None, "2017-12-05 10:00:00Z": None,
        "2017-12-05T10:00:00": None, "2017-12-05": None, "2017-12-05T24:00:00Z": None,
        "2017-02-30T10:00:00Z": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", parse_iso_timestamp(F.col("t")).alias("v")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_local_timestamps(spark):
    df = spark.createDataFrame([("2017-12-05 10:00:00.123",), ("2017-12-05 10:00:00",),
                                ("05/12/2017 10:00",), ("",), (None,), ("2017-13-05 10:00:00.123",)], "t string")
    got = [r.v for r in df.select(parse_local_timestamp(F.col("t"), "+09:00").alias("v")).collect()]
    assert got == [dt.datetime(2017, 12, 5, 1, 0, 0, 123000), None, None, None, None, None]


def test_country_codes(spark):
    rows = spark.createDataFrame([("p1", "usa"), ("p2", "us"), ("p3", "xYz"), ("p4", None), ("p5", "USA "),
                                  ("p6", "Usa")], "postback_id string, country string")
    codes = spark.createDataFrame([("USA", "US", "United")], "alpha3 string, alpha2 string, name string")
    got = {r.postback_id: r.country_code for r in iops.normalize_country_codes(rows, codes).collect()}
    assert got == {"p1": "US", "p2": "us", "p3": "xYz", "p4": None, "p5": "USA ", "p6": "US"}


def test_age_counts_second_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 900000, tzinfo=UTC),)], "ts timestamp")
    got = df.select(age_seconds(F.col("ts"), "2024-01-01 00:00:01.100").alias("a")).first().a
    assert got == 1


def test_time_range_is_half_open(spark):
    start, end = dt.datetime(2025, 12, 8, tzinfo=UTC), dt.datetime(2025, 12, 15, tzinfo=UTC)
    df = spark.createDataFrame([("a", start), ("b", end), ("c", None), ("d", end - dt.timedelta(microseconds=1))],
                               "postback_id string, timestamp timestamp")
    kept = {r.postback_id for r in iops.time_range_filter(df, "2025-12-08 00:00:00", "2025-12-15 00:00:00").collect()}
    assert kept == {"a", "d"}
    first = {r.postback_id for r in iops.time_range_filter(df, "2025-12-08 00:00:00", "2025-12-14 00:00:00").collect()}
    second = {r.postback_id for r in iops.time_range_filter(df, "2025-12-14 00:00:00", "2025-12-15 00:00:00").collect()}
    assert first | second == kept and not first & second


def test_key_expiry_cases(spark):
    as_of = dt.datetime(2026, 1, 1, tzinfo=UTC)
    old = as_of - dt.timedelta(days=366)
    rows = spark.createDataFrame(
        [("p1", "old-only", "app1", old), ("p2", "mixed", "app1", old),
         ("p3", "mixed", "app2", as_of - dt.timedelta(days=3))],
        "postback_id string, dev_id string, advertiser_app_store_id string, timestamp timestamp")
    alive = {r.key: r.alive for r in iops.key_expiry(rows, "2026-01-01 00:00:00").collect()}
    assert alive == {"sp:1:old-only": False, "sp:1:mixed": True}
    members = {(r.key, r.member) for r in iops.exact_memberships(rows, "2026-01-01 00:00:00").collect()}
    assert members == {("sp:1:mixed", "app1"), ("sp:1:mixed", "app2")}


def test_require_keys_keeps_empty_strings(spark):
    rows = spark.createDataFrame([("a", "", "x"), ("b", " ", "x"), ("c", None, "x"), ("d", "dev", None)],
                                 "postback_id string, dev_id string, advertiser_app_store_id string")
    assert {r.postback_id for r in iops.require_keys(rows).collect()} == {"a", "b"}


def test_outcome_counters_skip_later_steps(spark):
    replies = [
        (1, '["OK", 1, 1]', None), (2, '[" NOT_CALLED ", 0, 0]', None), (3, '[1, 1, 1]', None),
        (4, '["OK", "ERR", 1]', None), (5, '["OK", 1]', None), (6, '["ERR x", 2, -2]', None),
        (7, None, "StoreTimeoutError: no reply"), (8, "ERR text", None), (9, '["OK", 1.0, 1]', None),
    ]
    calls = spark.createDataFrame(
        [Row(call_id=i, request_id=i, key="k", member="m", ttl_seconds=1, attempt=1,
             sent_at=dt.datetime(2026, 1, 1), elapsed_ms=1, reply=r, error=e) for i, r, e in replies])
    m = {r.metric: r.value for r in outcome_metrics(calls).collect()}
    assert len(m) == 17
    assert (m["tx.attempt"], m["tx.succeeded"], m["tx.failed"]) == (9, 3, 6)
    assert (m["result_array.succeeded"], m["result_array.failed"]) == (7, 2)
    assert (m["bf_reserve.succeeded"], m["bf_reserve.not_call"], m["bf_reserve.other"], m["bf_reserve.failed"]) \
        == (4, 1, 1, 1)
    assert (m["bf_insert.succeeded"], m["bf_insert.dup"], m["bf_insert.other"], m["bf_insert.failed"]) \
        == (2, 1, 1, 2)
    assert (m["ttl.succeeded"], m["ttl.bigger_value_set"], m["ttl.other"], m["ttl.failed"]) == (1, 1, 1, 1)


def test_expired_keys_answer_no_probe(spark):
    rows = spark.createDataFrame([("old", "a", dt.datetime(2024, 1, 1, tzinfo=UTC)),
                                  ("new", "a", dt.datetime(2025, 12, 30, tzinfo=UTC))],
                                 "key string, member string, timestamp timestamp")
    store = mops.build_store(rows)
    got = {r.key: r.maybe_present for r in bloom.probe(rows.select("key", "member"), store, "2026-01-01").collect()}
    assert got == {"old": False, "new": True}


def test_local_path():
    assert local_path("file:/tmp/a") == "/tmp/a"
    assert local_path("file:///tmp/a") == "/tmp/a"
    assert local_path("/tmp/a") == "/tmp/a"
    try:
        local_path("s3a://bucket/a")
    except ValueError:
        return
    raise AssertionError("a remote path was accepted")
