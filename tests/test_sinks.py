"""The DB-API upsert sink, the key-value store publisher and the batch folder sink."""

from __future__ import annotations

import os
import sys
import tempfile
from dataclasses import dataclass

from pyspark import cloudpickle

from keelson.operators.store_calls import outcome_metrics, request_results, write_summary
from keelson.sinks.dbapi import SqliteConnector, UpsertTable, create_table, read_table_parallel, upsert
from keelson.sinks.store import RedisBloomClient, publish
from keelson.sinks.versioned import VersionedTable

# The test client below runs inside Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPEC = UpsertTable("t", ("id",), ("cnt",), ("ord",))
TYPES = {"id": "BIGINT", "cnt": "INTEGER", "ord": "BIGINT"}


def _db():
    folder = tempfile.mkdtemp(prefix="keelson-db-")
    connect = SqliteConnector(os.path.join(folder, "t.db"))
    create_table(connect, SPEC, TYPES)
    return connect


def _read(spark, connect):
    return {r.id: r.cnt for r in read_table_parallel(spark, connect, "t", "id bigint, cnt int", "id", 3).collect()}


def test_upsert_inserts_updates_and_ignores_older(spark):
    connect = _db()
    base = spark.createDataFrame([(1, 10, None), (2, 20, None), (-3, None, None)], "id bigint, cnt int, ord bigint")
    upsert(base, connect, SPEC, batch_size=2).collect()
    new = spark.createDataFrame([(1, 11, 5), (4, 40, 5)], "id bigint, cnt int, ord bigint")
    upsert(new, connect, SPEC).collect()
    upsert(new, connect, SPEC).collect()
    older = spark.createDataFrame([(1, 1, 2)], "id bigint, cnt int, ord bigint")
    upsert(older, connect, SPEC).collect()
    assert _read(spark, connect) == {1: 11, 2: 20, -3: None, 4: 40}


def test_identifiers_are_validated():
    bad = UpsertTable("t; DROP TABLE t", ("id",), ("cnt",))
    try:
        bad.statement()
    except ValueError:
        return
    raise AssertionError("an unsafe table name was accepted")


@dataclass(frozen=True)
class FlakyStore:
    """A made-up client for the tests: keys in ``always`` always fail; keys in ``once`` fail
    on their first attempt only.  Failures are counted in a file per key."""

    folder: str
    once: tuple[str, ...]
    always: tuple[str, ...]

    def __call__(self):
        return FlakyStore._Client(self)

    class _Client:
        def __init__(self, spec):
            self.spec = spec

        def add(self, key, members, ttl):
            path = os.path.join(self.spec.folder, key.replace(":", "_"))
            try:
                os.close(os.open(path, os.O_CREAT | os.O_EXCL))
                seen = False
            except FileExistsError:
                seen = True
            if key in self.spec.always or (key in self.spec.once and not seen):
                raise ConnectionError("made-up failure")
            return ["OK", len(members), 1]

        def close(self):
            pass


def test_publish_retries_and_reports(spark):
    folder = tempfile.mkdtemp(prefix="keelson-flaky-")
    requests = spark.createDataFrame(
        [(i, f"sp:1:d{i}", [f"app{i}"], 100) for i in range(6)],
        "request_id long, key string, members array<string>, ttl_seconds long")
    client = FlakyStore(folder, once=("sp:1:d1", "sp:1:d2"), always=("sp:1:d5",))
    calls = publish(requests, client, rate_per_second=1000, max_attempts=3, partitions=2)
    out = f"{folder}/calls"
    calls.write.parquet(out)
    calls = spark.read.parquet(out)
    results = {r.key: (r.attempts, r.ok) for r in request_results(calls).collect()}
    assert results == {"sp:1:d0": (1, True), "sp:1:d1": (2, True), "sp:1:d2": (2, True),
                       "sp:1:d3": (1, True), "sp:1:d4": (1, True), "sp:1:d5": (3, False)}
    summary = write_summary(request_results(calls)).first()
    assert (summary.succeeded, summary.failed) == (5, 1)
    metrics = {r.metric: r.value for r in outcome_metrics(calls).collect()}
    assert metrics["tx.attempt"] == 6 and metrics["result_array.failed"] == 5


def test_publish_sends_a_large_key_once_and_reuses_clients(spark, tmp_path):
    @dataclass(frozen=True)
    class CountingStore:
        """A made-up client that leaves one file for each time it is opened."""
        folder: str

        def __call__(self):
            os.close(tempfile.mkstemp(dir=self.folder)[0])
            return self

        def add(self, key, members, ttl):
            return ["OK", len(members), 1]

        def close(self):
            pass

    rows = [(0, "large", [f"a,{n}" for n in range(2500)], 5)] + [(n, f"k{n}", ["a"], 5) for n in range(1, 200)]
    requests = spark.createDataFrame(rows, "request_id long, key string, members array<string>, ttl_seconds long")
    (tmp_path / "opened").mkdir()
    publish(requests, CountingStore(str(tmp_path / "opened")), partitions=2, threads=3).write.parquet(
        str(tmp_path / "calls"))
    calls = spark.read.parquet(str(tmp_path / "calls"))
    assert calls.count() == 200
    assert calls.where("key = 'large'").first().members == rows[0][2]
    assert len(os.listdir(tmp_path / "opened")) <= 2 * 3


def test_store_password_is_not_printed():
    # A made-up password.
    assert "hunter2" not in repr(RedisBloomClient("localhost", password="hunter2"))


def test_versioned_table_publishes_new_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.version() is None
    v1 = table.write(spark.createDataFrame([(1,)], "a int"))
    first_folder = table.current()[1]
    v2 = table.write(spark.createDataFrame([(2,), (3,)], "a int"))
    assert (v1, v2) == (1, 2)
    assert sorted(r.a for r in table.read().collect()) == [2, 3]
    fresh = VersionedTable(spark, str(tmp_path / "t"))
    assert fresh.version() == 2 and sorted(r.a for r in fresh.read().collect()) == [2, 3]
    assert [r.a for r in spark.read.parquet(first_folder).collect()] == [1]
