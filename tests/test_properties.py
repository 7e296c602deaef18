"""Properties: upserts do not depend on how the input is cut, filters have no false negatives,
and the plans keep filters in the scan and Python out of the reports."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.operators import bloom
from keelson.operators import membership as mops
from keelson.operators import offsets as log_ops
from keelson.plans import installs, log, membership
from keelson.functions.timestamps import parse_iso_timestamp
from tests.brute import ledger_audit as replay
from tests.brute import parse_iso

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 12, 1, tzinfo=UTC)

record = st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 100)), st.integers(0, 50))
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _users(spark, recs, start):
    rows = [("t", 0, start + i, T0 + dt.timedelta(seconds=ts), uid, cnt) for i, (uid, cnt, ts) in enumerate(recs)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "id bigint, followers_count int")


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.text(min_size=0, max_size=6)),
                min_size=1, max_size=60))
def test_filters_have_no_false_negatives(spark, pairs):
    rows = spark.createDataFrame([(k, m, T0) for k, m in pairs], "key string, member string, timestamp timestamp")
    store = mops.build_store(rows, 0.01)
    probed = bloom.probe(rows.select("key", "member").distinct(), store)
    assert probed.where(~F.col("maybe_present")).count() == 0
    merged = mops.merge_store(store, rows, "2025-12-02 00:00:00", 0.01)
    assert {(r.key, r.layer) for r in merged.collect()} == {(r.key, 0) for r in store.collect()}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_slice_filters_reach_the_scan(spark, sf001):
    plan = _plan(installs.warehouse_slice_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert "IsNotNull(dev_id)" in plan and "IsNotNull(advertiser_app_store_id)" in plan
    assert "ReadSchema: struct<dev_id:string,advertiser_app_store_id:string,timestamp:timestamp>" in plan


def test_reports_run_without_python(spark, sf001):
    reports = [installs.device_app_summary, installs.clean_install_postbacks, log.payload_kind_counts,
               log.consumer_lag_report, log.offset_ledger_audit, membership.insert_outcomes,
               membership.probe_memberships]
    for report in reports:
        plan = _plan(report(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, report.__name__


ledger_step = st.tuples(st.integers(0, 2), st.integers(0, 3), st.booleans())


@SLOW
@given(st.lists(ledger_step, min_size=1, max_size=12), st.randoms())
def test_ledger_audit_matches_a_replay(spark, steps, rnd):
    """Commits of made-up batches; some skip offsets (gap), re-read them (overlap), miss a
    partition or forget a position (tombstone).  The audit equals a plain replay."""
    nxt = {p: 100 * p for p in range(3)}
    rows = []
    for seq, (part, jump, tomb) in enumerate(steps, start=1):
        for p in range(3):
            if p == part and rnd.random() < 0.3:
                continue                       # partition missing from this commit
            if tomb and p == part:
                rows.append(("g", "t", p, seq, None, None, T0))
                continue
            start = nxt[p] + (jump - 1 if p == part else 0)
            rows.append(("g", "t", p, seq, start, start + 5, T0))
            nxt[p] = start + 5
    schema = ("group_id string, topic string, partition int, commit_seq bigint, from_offset bigint, "
              "next_offset bigint, committed_at timestamp")
    got = {tuple(r) for r in log_ops.ledger_audit(spark.createDataFrame(rows, schema)).collect()}
    want = replay([dict(zip(["group_id", "topic", "partition", "commit_seq", "from_offset", "next_offset",
                             "committed_at"], r)) for r in rows])
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.sampled_from(["a", "b", "c"]), st.integers(0, 400)),
                min_size=2, max_size=30), st.integers(1, 29))
def test_expiry_does_not_depend_on_load_cuts(spark, rows, cut):
    cut = min(cut, len(rows) - 1)
    def df(part):
        return spark.createDataFrame([(k, m, T0 + dt.timedelta(days=d)) for k, m, d in part],
                                     "key string, member string, timestamp timestamp")

    whole = {r.key: r.expires_at for r in mops.store_keys(mops.build_store(df(rows))).collect()}
    first = mops.build_store(df(rows[:cut]))
    merged = mops.merge_store(first, df(rows[cut:]), "2025-01-01 00:00:00")
    assert {r.key: r.expires_at for r in mops.store_keys(merged).collect()} == whole


def test_sharded_filters_have_no_false_negatives(spark):
    """A key with more members than one shard holds is split, and every member is found."""
    members = [f"app{i}" for i in range(200)]
    rows = spark.createDataFrame([("big", m, T0) for m in members] + [("small", "x", T0)],
                                 "key string, member string, timestamp timestamp")
    store = mops.build_store(rows, 0.01, shard_size=40).cache()
    shards = {r.key: r.shards for r in store.select("key", "shards").distinct().collect()}
    assert shards == {"big": 5, "small": 1}
    assert store.where(F.col("key") == "big").count() == 5
    probed = bloom.probe(rows.select("key", "member"), store)
    assert probed.where(~F.col("maybe_present")).count() == 0
    others = spark.createDataFrame([("big", f"other{i}") for i in range(2000)], "key string, member string")
    fp = bloom.probe(others, store).where("maybe_present").count() / 2000
    assert fp <= 0.02
    assert mops.store_summary(store).where(F.col("key") == "big").first().n_members == 200


iso_text = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone, t: f"{y:04d}-{mo:02d}-{d:02d}{t}{h:02d}:{mi:02d}{s}{frac}{zone}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.one_of(st.just(""), st.integers(0, 61).map(lambda v: f":{v:02d}")),
    st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=10).map(lambda v: "." + v)),
    st.sampled_from(["Z", "+02:00", "-0800", "+05", "", "z", "+2:00", "+19:00", "-00:00"]),
    st.sampled_from(["T", " ", "t"]))


@SLOW
@given(st.lists(iso_text, min_size=1, max_size=40))
def test_iso_parser_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_iso_timestamp(F.col("t")).alias("v")).collect()}
    for t in texts:
        want = parse_iso(t)
        want = None if want is None else want.replace(tzinfo=None)
        assert got[t] == want, t
