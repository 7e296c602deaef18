"""Log and upsert reports checked against the plain-Python rules of ``tests.brute``."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from keelson.plans import log as plans
from tests import brute
from tests.conftest import data_dir

AS_OF = dt.datetime(2025, 12, 15, tzinfo=dt.timezone.utc)


def _utc(v: dt.datetime) -> dt.datetime:
    """Spark returns naive UTC times (the session zone is UTC); pyarrow returns aware ones."""
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    """The tables at sf0.01 and the odd copy with nulls and repeated rows and keys."""
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def log_rows(root):
    return brute.table(root, "log_records")


def test_decode_payload(spark, root, log_rows):
    got = Counter((r.topic, r.value) for r in plans.decode_payload(spark, root).collect())
    want = Counter((r["topic"], brute.decode(r["value"])) for r in log_rows)
    assert got == want


def test_json_extract_users(spark, root, log_rows):
    got = Counter((r.topic, r.partition, r.offset, None if r.user is None else tuple(r.user))
                  for r in plans.json_extract_users(spark, root).collect())
    want = Counter((r["topic"], r["partition"], r["offset"], brute.parse_user(r["value"])[1]) for r in log_rows)
    assert got == want


def test_project_user_fields_and_distinct_pairs(spark, root):
    records = brute.user_records(root)
    got = Counter((r.topic, r.partition, r.offset, _utc(r.timestamp), r.id, r.followers_count)
                  for r in plans.project_user_fields(spark, root).collect())
    want = Counter((t, p, o, _utc(ts), i, c) for t, p, o, ts, i, c in records)
    assert got == want
    pairs = {tuple(r) for r in plans.distinct_user_counts(spark, root).collect()}
    assert pairs == {(i, c) for _, _, _, _, i, c in records}


def test_json_parse_quarantine(spark, root, log_rows):
    rows = plans.json_parse_quarantine(spark, root).collect()
    got = Counter((r.topic, r.partition, r.offset, r.accepted, r.id, r.followers_count, r.rejected_text) for r in rows)
    want = Counter()
    for r in log_rows:
        good, user = brute.parse_user(r["value"])
        uid, cnt = user if (good and user) else (None, None)
        want[(r["topic"], r["partition"], r["offset"], good, uid, cnt,
              None if good else brute.decode(r["value"]))] += 1
    assert got == want


def test_payload_kind_counts(spark, root, log_rows):
    kinds = {}
    for r in log_rows:
        kinds[(r["topic"], r["partition"], r["offset"])] = brute.payload_kind(r["value"])
    want = Counter((k[0], v) for k, v in kinds.items())
    got = {(r.topic, r.kind): r.n_records for r in plans.payload_kind_counts(spark, root).collect()}
    assert got == dict(want)


def test_follower_counts_as_of(spark, root):
    best = brute.latest_counts(brute.user_records(root), AS_OF)
    got = {r.id: (r.follower_cnt, r.updated_at) for r in plans.follower_counts_as_of(spark, root).collect()}
    assert set(got) == set(best)
    for uid, (cnt, order) in best.items():
        assert got[uid][0] == cnt
        assert _utc(got[uid][1]) == _utc(order[0])


def test_upsert_latest_and_change_report(spark, root):
    best = brute.latest_counts(brute.user_records(root))
    target = {r["id"]: r["follower_cnt"] for r in brute.table(root, "follower_counts")}
    want = dict(target)
    want.update({uid: cnt for uid, (cnt, _) in best.items()})
    got = {r.id: r.follower_cnt for r in plans.upsert_latest(spark, root).collect()}
    assert got == want
    report = {r.id: (r.old_count, r.new_count, r.action) for r in plans.upsert_change_report(spark, root).collect()}
    assert set(report) == set(best)
    for uid, (cnt, _) in best.items():
        old = target.get(uid)
        action = "insert" if uid not in target else ("unchanged" if old == cnt else "update")
        assert report[uid] == (old, cnt, action)


def test_offset_ledger_audit(spark, root):
    want = brute.ledger_audit(brute.table(root, "offset_commits"))
    got = {tuple(r) for r in plans.offset_ledger_audit(spark, root).collect()}
    assert got == want
    assert {f[4] for f in want} >= {"gap", "overlap", "missing"}


def test_json_parse_quarantine_rerun_replaces(spark, tmp_path):
    root = os.path.join(data_dir(), "sf0.01")
    output = str(tmp_path / "quarantine")
    first = plans.json_parse_quarantine(spark, root, output=output).count()
    again = plans.json_parse_quarantine(spark, root, output=output)
    assert again.count() == first
    assert again.where("accepted").count() + again.where("NOT accepted").count() == first
