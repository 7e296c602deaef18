"""The bucketed keyed table, statuses with deletions, lost records, and repaired ledger reports.

Payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest

from keelson.operators import offsets as offs
from keelson.operators.log import without_copies
from keelson.plans import log
from keelson.operators.bloom import probe
from keelson.sinks.filter_store import LAYER_SCHEMA, FilterStore

T0 = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
UPDATES = "id bigint, follower_cnt int, ord bigint, deleted boolean"


def test_backfill_archives_one_of_redelivered_copies(spark, sf0001, tmp_path):
    """The log is written twice over, so each record has copies in other files."""
    rows = spark.read.parquet(f"{sf0001}/log_records.parquet")
    rows.write.parquet(str(tmp_path / "log_records.parquet"))
    rows.write.mode("append").parquet(str(tmp_path / "log_records.parquet"))
    spark.read.parquet(f"{sf0001}/offset_commits.parquet").write.parquet(str(tmp_path / "offset_commits.parquet"))
    assert (log.log_archive_backfill(spark, str(tmp_path)).count() == log.log_archive_backfill(spark, sf0001).count())


def record(spark, offset, payload, partition=0):
    value = payload if isinstance(payload, str) else json.dumps(payload)
    return None, value.encode(), "t", partition, offset, T0 + dt.timedelta(seconds=offset), 0


def test_audit_counts_one_row_per_commit_and_partition(spark):
    rows = [("g", "t", 0, 1, 0, 10, T0), ("g", "t", 0, 2, 10, 20, T0), ("g", "t", 0, 2, 12, 15, T0)]
    assert offs.ledger_audit(spark.createDataFrame(rows, offs.LEDGER_SCHEMA)).count() == 0


@pytest.mark.parametrize("end", ["2025-12-10", "2025-12-05"])
def test_overlapping_backfills_archive_records_once(spark, sf0001, tmp_path, end):
    work = str(tmp_path / "work")
    log.log_archive_backfill(spark, sf0001, start="2025-12-01", end="2025-12-08", work=work)
    both = log.log_archive_backfill(spark, sf0001, start="2025-12-01", end=end, work=work).count()
    longest = max(end, "2025-12-08")
    assert both == log.log_archive_backfill(spark, sf0001, start="2025-12-01", end=longest).count()


def test_a_second_load_adds_only_its_new_filters(spark, tmp_path):
    """A key that expires and returns starts afresh."""
    store = FilterStore(spark, str(tmp_path / "store"))
    day = dt.timedelta(days=1)

    def rows(*members):
        return spark.createDataFrame([(k, m, T0 + d * day) for k, m, d in members],
                                     "key string, member string, timestamp timestamp")

    store.load(rows(("a", "x", 0), ("b", "x", 0), ("gone", "x", -400)), T0)
    files = {f for f in (tmp_path / "store" / "layers").rglob("*.parquet")}
    store.load(rows(("a", "x", 5), ("a", "y", 1), ("gone", "y", 1)), T0)
    assert files <= {f for f in (tmp_path / "store" / "layers").rglob("*.parquet")}
    layers = {(r.key, r.layer, r.created_in) for r in store.read().collect()}
    assert layers == {("a", 0, 1), ("a", 1, 1), ("b", 0, 1), ("gone", 0, 2)}
    candidates = spark.createDataFrame([("a", "x"), ("a", "y"), ("gone", "y")], "key string, member string")
    assert probe(candidates, store.read(), T0).where("maybe_present").count() == 3
    second = store.layers.read(LAYER_SCHEMA, with_batch=True).where("commit_seq = 2")
    assert sorted(r.key for r in second.collect()) == ["a", "gone"]
