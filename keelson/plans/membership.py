"""Membership-set jobs over the install table.

A *load* takes the install rows of a time slice (both ids not null; empty strings count) and
adds each row's app to its device key's set.  Loads that follow each other go to a
:class:`~keelson.sinks.filter_store.FilterStore`, where each only adds files: a reader is never
disturbed, and a failed load leaves the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.installs import RETENTION_SECONDS, expiry_of, instant, ttl_seconds
from keelson.operators import installs as iops
from keelson.operators.audience import audience_overlap, member_reach
from keelson.operators.bloom import filter_sizes
from keelson.operators import membership as mops
from keelson.session import new_run_dir, work_dir
from keelson.operators.store_calls import outcome_metrics, request_results, with_reply_status, write_summary
from keelson.sinks.filter_store import FilterStore
from keelson.sinks.store import publish
from keelson.sinks.versioned import VersionedTable
from keelson.sources.tables import read_table

INSTALLS = "install_postbacks"
DECEMBER = ("2025-12-01 00:00:00", "2026-01-01 00:00:00")
NOVEMBER = ("2025-11-01 00:00:00", "2025-12-01 00:00:00")
AS_OF = "2026-01-01 00:00:00"
#: Order in which the rows of one load reach the store.
APPLY_ORDER = ["received_at", "postback_id", "timestamp", "dev_id", "advertiser_app_store_id"]


def _load_rows(spark: SparkSession, root: str, start, end) -> DataFrame:
    return iops.keyed_rows(read_table(spark, root, INSTALLS), start, end)


def build_membership_filters(spark: SparkSession, root: str, start=DECEMBER[0], end=DECEMBER[1],
                             error_rate: float = 0.01) -> DataFrame:
    """The filter store of one slice: one row per key, layer and shard (see ``keelson.operators.bloom``)."""
    return mops.build_store(_load_rows(spark, root, start, end), error_rate)


def _per_key_requests(requests: DataFrame) -> DataFrame:
    """Requests that hold one key each are identified by a hash of the key."""
    return requests.withColumn("request_id", F.xxhash64("key"))


def publish_requests(spark: SparkSession, requests: DataFrame, client_factory, output: str,
                     rate_per_second: float | None = None, max_attempts: int = 3) -> DataFrame:
    """Publish requests once, keep the call log as a table, and return that stored copy."""
    publish(requests, client_factory, rate_per_second, max_attempts).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def install_membership_job(spark: SparkSession, root: str, client_factory=None, start=DECEMBER[0],
                           end=DECEMBER[1], as_of=AS_OF, error_rate: float = 0.01,
                           work: str | None = None, rate_per_second: float | None = 20000.0) -> DataFrame:
    """Build the slice's filters, write them as a new store version, and report per key.

    With ``client_factory``, each key's members and longest lifetime are also published to a key-value
    store with retries, and the call log, its write summary and the outcome counters are kept under
    ``work``.  Without one, the outcomes that the load has in an empty store are kept there.

    Output per key: ``n_members`` (distinct apps) and ``expires_at`` (newest install,
    fraction dropped, plus the retention: as_of plus the key's longest remaining TTL).
    """
    work = work or new_run_dir(spark, "install_membership_job")
    store = VersionedTable(spark, f"{work}/filters")
    rows = _load_rows(spark, root, start, end)
    store.write(mops.build_store(rows, error_rate, load_no=1))
    if client_factory is None:
        mops.outcome_totals(_outcomes(rows, as_of)).write.parquet(f"{work}/reports/outcome_totals")
    else:
        requests = _per_key_requests(iops.store_write_requests(read_table(spark, root, INSTALLS), start, end, as_of))
        calls = publish_requests(spark, requests, client_factory, f"{work}/calls", rate_per_second)
        write_summary(request_results(calls)).write.parquet(f"{work}/reports/write_summary")
        outcome_metrics(calls).write.parquet(f"{work}/reports/outcome_metrics")
    return mops.store_summary(store.read()).select("key", "n_members", "expires_at")


def keyed_store_sink(spark: SparkSession, root: str, client_factory=None, start=DECEMBER[0], end=DECEMBER[1],
                     as_of=AS_OF, work: str | None = None,
                     rate_per_second: float | None = 20000.0) -> DataFrame:
    """Write every install row of the slice to a store, one request per row; per-row results.

    Without ``client_factory``, nothing is sent: each row gets the reply of an empty store that takes the
    rows in the order in which they were received.
    """
    if client_factory is None:
        return insert_outcomes(spark, root, start, end, as_of)
    work = work or new_run_dir(spark, "keyed_store_sink")
    rows = iops.key_and_ttl(iops.time_range_filter(read_table(spark, root, INSTALLS), start, end), as_of)
    requests = rows.select(F.xxhash64("postback_id", F.monotonically_increasing_id()).alias("request_id"),
                           "key", F.array("member").alias("members"), "ttl_seconds")
    calls = publish_requests(spark, requests, client_factory,
                             f"{work}/calls", rate_per_second)
    return request_results(calls)


def membership_store_publish_job(spark: SparkSession, root: str, client_factory=None, start=DECEMBER[0],
                                 end=DECEMBER[1], as_of=AS_OF, work: str | None = None,
                                 rate_per_second: float | None = 20000.0) -> DataFrame:
    """Publish one combined request per key (members and longest lifetime); per-key outcomes.

    Output: the request's key, members and TTL, and the store's reply (``reserve``, ``inserted``,
    ``ttl_set``).  With ``client_factory`` also the number of attempts, whether the request succeeded,
    its duration and last error.  Without one, nothing is sent, and the replies are those of an empty
    store, summed over the key's rows.
    """
    requests = _per_key_requests(iops.store_write_requests(read_table(spark, root, INSTALLS), start, end, as_of))
    if client_factory is None:
        replies = _outcomes(_load_rows(spark, root, start, end), as_of).groupBy("key").agg(
            F.max("reserve").alias("reserve"), F.sum("inserted").alias("inserted"), F.max("ttl_set").alias("ttl_set"))
        return requests.join(replies, "key").select(
            "request_id", "key", "members", "ttl_seconds", "reserve", "inserted", "ttl_set")
    work = work or new_run_dir(spark, "membership_store_publish_job")
    calls = publish_requests(spark, requests, client_factory,
                             f"{work}/calls", rate_per_second)
    results = request_results(calls)
    last = with_reply_status(calls).groupBy("request_id").agg(
        F.max(F.struct("attempt", "call_id", "members", "_r")).alias("_l"))
    return results.join(last, "request_id").select(
        "request_id", "key", F.col("_l.members").alias("members"), "ttl_seconds", "attempts", "ok",
        F.when(F.col("ok"), F.col("_l._r.s1")).alias("reserve"),
        F.when(F.col("ok"), F.col("_l._r.i2")).alias("inserted"),
        F.when(F.col("ok"), F.col("_l._r.i3")).alias("ttl_set"),
        "elapsed_ms", "last_error")


def install_membership_reload_job(spark: SparkSession, root: str, first=NOVEMBER, second=DECEMBER,
                                  as_of=AS_OF, error_rate: float = 0.01,
                                  store_dir: str | None = None) -> DataFrame:
    """Load ``first`` and then ``second`` into one store, never recreating a set.

    ``n_members`` counts distinct members over both loads exactly (from the loaded rows);
    ``expires_at`` and ``created_in`` come from the store.
    """
    store = FilterStore(spark, store_dir or new_run_dir(spark, "membership_store"))
    rows1 = _load_rows(spark, root, *first)
    rows2 = _load_rows(spark, root, *second)
    store.load(rows1, as_of, error_rate)
    store.load(rows2, as_of, error_rate)
    members = rows1.select("key", "member").unionByName(rows2.select("key", "member")).distinct() \
        .groupBy("key").agg(F.count(F.lit(1)).alias("n_members"))
    current = mops.store_keys(store.read())
    return members.join(current, "key").select("key", "n_members", "expires_at", "created_in")


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return iops.keyed_rows(read_table(spark, root, INSTALLS)).select("key", "member").distinct()


def probe_memberships(spark: SparkSession, root: str, start=DECEMBER[0], end=DECEMBER[1],
                      error_rate: float = 0.01, as_of=AS_OF) -> DataFrame:
    """Every distinct ``(key, member)`` of the table probed against one slice's filters."""
    rows = _load_rows(spark, root, start, end)
    store = mops.build_store(rows, error_rate)
    truth = rows.select("key", "member").distinct().withColumn("in_slice", F.lit(True))
    probed = mops.probe_candidates(_candidates(spark, root), store, as_of)
    out = probed.join(truth, ["key", "member"], "left")
    return out.select("key", "member", F.coalesce("in_slice", F.lit(False)).alias("in_slice"),
                      "maybe_present")


def merge_membership_slices(spark: SparkSession, root: str, first=NOVEMBER, second=DECEMBER,
                            as_of=AS_OF, error_rate: float = 0.01, store_dir: str | None = None) -> DataFrame:
    """Probe every candidate pair after loading ``first`` then merging ``second``."""
    store = FilterStore(spark, store_dir or new_run_dir(spark, "membership_store"))
    rows1 = _load_rows(spark, root, *first)
    rows2 = _load_rows(spark, root, *second)
    store.load(rows1, as_of, error_rate)
    store.load(rows2, as_of, error_rate)
    truth = rows1.select("key", "member").unionByName(rows2.select("key", "member")).distinct() \
        .withColumn("in_loads", F.lit(True))
    probed = mops.probe_candidates(_candidates(spark, root), store.read(), as_of)
    out = probed.join(truth, ["key", "member"], "left")
    return out.select("key", "member", F.coalesce("in_loads", F.lit(False)).alias("in_loads"),
                      "maybe_present")


def _outcomes(rows: DataFrame, as_of) -> DataFrame:
    rows = rows.withColumn("ttl_seconds", ttl_seconds(F.col("timestamp"), as_of))
    order = [F.col(c) for c in APPLY_ORDER]
    return mops.load_outcomes(rows, order, F.date_trunc("minute", F.col("received_at")))


def insert_outcomes(spark: SparkSession, root: str, start=DECEMBER[0], end=DECEMBER[1],
                    as_of=AS_OF) -> DataFrame:
    """Per loaded row: set created, member added, expiry extended (into an empty store)."""
    out = _outcomes(_load_rows(spark, root, start, end), as_of)
    return out.select("postback_id", "key", "member", "ttl_seconds", "reserve", "inserted", "ttl_set")


def insert_outcome_totals(spark: SparkSession, root: str, start=DECEMBER[0], end=DECEMBER[1],
                          as_of=AS_OF) -> DataFrame:
    """Totals of the per-row outcomes of one load."""
    return mops.outcome_totals(_outcomes(_load_rows(spark, root, start, end), as_of))


def membership_daily_loads(spark: SparkSession, root: str, start=DECEMBER[0], end=DECEMBER[1],
                           retention: int = RETENTION_SECONDS) -> DataFrame:
    """Load a month day by day into one store; per day the created, added and extended counts.

    Loading day after day is the same as one ordered pass over the month with the day as the
    leading ordering column, so the whole month is computed in one distributed job.
    """
    rows = _load_rows(spark, root, start, end)
    rows = rows.withColumn("load_date", F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")))
    rows = rows.withColumn("candidate", F.unix_seconds(expiry_of(F.col("timestamp"), retention)))
    order = [F.col("load_date")] + [F.col(c) for c in APPLY_ORDER]
    chunk = F.struct(F.col("load_date"), F.date_trunc("minute", F.col("received_at")))
    out = mops.load_outcomes(rows, order, chunk, value="candidate")
    return mops.outcome_totals(out, ["load_date"])


def membership_filter_sizes(spark: SparkSession, root: str, start=DECEMBER[0], end=DECEMBER[1],
                            error_rate: float = 0.01) -> DataFrame:
    """Per key and filter layer of a slice: members, shards, bits, hashes, expected false-positive rate."""
    return filter_sizes(mops.build_store(_load_rows(spark, root, start, end), error_rate))


def app_audience_overlap(spark: SparkSession, root: str, as_of=AS_OF, top: int = 10) -> DataFrame:
    """Per app: the other apps found on most of the same live device keys."""
    return audience_overlap(iops.exact_memberships(read_table(spark, root, INSTALLS), as_of), top)


def app_reach_estimate(spark: SparkSession, root: str, as_of=AS_OF, error_rate: float = 0.01) -> DataFrame:
    """Per advertised app: how many live device keys probably hold it, by their filters alone."""
    work_dir(spark)
    rows = iops.keyed_rows(read_table(spark, root, INSTALLS)).where(F.col("timestamp") <= instant(as_of))
    live = mops.build_store(rows, error_rate).where(F.col("expires_at") > instant(as_of))
    apps = read_table(spark, root, "advertiser_apps")
    reach = member_reach(live, apps.select(F.col("app_store_id").alias("member")))
    return apps.join(reach, F.col("app_store_id") == F.col("member")).select(
        "app_store_id", "app_name", "n_keys", "expected_false_share")
