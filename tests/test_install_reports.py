"""Install reports without exact SQL: timestamp parsing, cleaning, membership probes, latency."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from keelson.plans import installs, membership, store_calls
from tests import brute


def _utc(v):
    """Naive UTC: Spark returns naive UTC times (the session zone is UTC), pyarrow aware ones."""
    if v is None:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def test_parse_iso_timestamps(spark, sf001):
    rows = installs.parse_iso_timestamps(spark, sf001).collect()
    assert len(rows) == len(brute.table(sf001, "install_postbacks"))
    parsed = 0
    for r in rows:
        want = brute.parse_iso(r.install_time_text)
        assert _utc(r.install_time) == _utc(want), r
        parsed += want is not None
    assert 0 < parsed < len(rows)


def test_clean_install_postbacks(spark, sf001):
    rows = brute.table(sf001, "install_postbacks")
    codes = {r["alpha3"]: r["alpha2"] for r in brute.table(sf001, "country_codes")}
    order = ["received_at", "timestamp", "dev_id", "advertiser_app_store_id", "install_time_text",
             "click_time_local", "country", "platform", "publisher_id"]

    def sort_key(r):
        return tuple((r[c] is not None, r[c]) for c in order)

    chosen = {}
    for r in rows:
        cur = chosen.get(r["postback_id"])
        if cur is None or sort_key(r) < sort_key(cur):
            chosen[r["postback_id"]] = r
    got = {r.postback_id: r for r in installs.clean_install_postbacks(spark, sf001).collect()}
    assert set(got) == set(chosen)
    for pid, r in chosen.items():
        g = got[pid]
        assert g.dev_id == r["dev_id"]
        assert _utc(g.received_at) == _utc(r["received_at"])
        assert _utc(g.timestamp) == _utc(r["timestamp"])
        assert g.platform == (None if r["platform"] is None else r["platform"].strip().lower())
        country = r["country"]
        assert g.country_code == (None if country is None else codes.get(country.upper(), country))
        assert _utc(g.install_time) == _utc(brute.parse_iso(r["install_time_text"]))


def _fp_share(df, truth_col):
    stats = df.where(~F.col(truth_col)).join(
        df.where(F.col(truth_col)).select("key").distinct(), "key", "left_semi").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("maybe_present").alias("fp")).first()
    return stats.fp / max(stats.n, 1)


def test_probe_memberships_has_no_false_negatives(spark, sf001):
    df = membership.probe_memberships(spark, sf001).cache()
    assert df.where(F.col("in_slice") & ~F.col("maybe_present")).count() == 0
    keys_in_slice = df.where("in_slice").select("key").distinct()
    outside = df.join(keys_in_slice, "key", "left_anti")
    assert outside.where("maybe_present").count() == 0
    assert _fp_share(df, "in_slice") <= 0.02


def test_merge_membership_slices(spark, sf001):
    df = membership.merge_membership_slices(spark, sf001).cache()
    assert df.where(F.col("in_loads") & ~F.col("maybe_present")).count() == 0
    assert _fp_share(df, "in_loads") <= 0.02


def test_store_call_latency_ranks(spark, sf001):
    values = sorted(r["elapsed_ms"] for r in brute.table(sf001, "store_replies") if r["elapsed_ms"] is not None)
    n = len(values)
    row = store_calls.store_call_latency(spark, sf001).first()
    assert row.n == n
    for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == got]
        assert positions, got
        assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_install_arrival_delay(spark, sf001):
    by_day: dict[dt.date, list[int]] = {}
    for r in brute.table(sf001, "install_postbacks"):
        if r["timestamp"] is None:
            continue
        ts_s = math.floor(r["timestamp"].timestamp())
        delay = math.floor(r["received_at"].timestamp()) - ts_s
        by_day.setdefault(dt.datetime.fromtimestamp(ts_s, dt.timezone.utc).date(), []).append(delay)
    rows = {r.install_date: r for r in installs.install_arrival_delay(spark, sf001).collect()}
    assert set(rows) == set(by_day)
    for day, delays in by_day.items():
        r, values = rows[day], sorted(delays)
        assert (r.n_rows, r.late_rows, r.max_delay_s) == (len(values), sum(d > 3600 for d in values), values[-1])
        for q, got in ((0.5, r.p50_delay_s), (0.95, r.p95_delay_s), (0.99, r.p99_delay_s)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1


def test_membership_filter_sizes(spark, sf001):
    sizes = membership.membership_filter_sizes(spark, sf001).collect()
    exact = {r.key: r.n_apps for r in installs.store_write_requests(spark, sf001).select(
        "key", F.size("members").alias("n_apps")).collect()}
    assert {r.key: r.members for r in sizes} == exact
    assert all(r.layer == 0 and r.bits % 64 == 0 and r.expected_fp <= 0.005 for r in sizes)


def test_clean_install_postbacks_rerun_replaces(spark, sf001, tmp_path):
    output = str(tmp_path / "clean")
    first = installs.clean_install_postbacks(spark, sf001, output=output).count()
    again = installs.clean_install_postbacks(spark, sf001, output=output)
    assert again.count() == first == again.select("postback_id").distinct().count()
