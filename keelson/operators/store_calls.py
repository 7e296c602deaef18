"""Reports over the client's log of key-value store calls (one row per attempt).

Columns: ``call_id, request_id, key, member, ttl_seconds, attempt, sent_at, elapsed_ms, reply,
error``.  Attempts of one request share ``request_id``.  All reports are single passes of
partial aggregations over the attempt log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.installs import instant
from keelson.functions.replies import is_integer, is_string, parse_reply

#: The job's named outcome counters, in report order.
OUTCOME_COUNTERS = [
    "tx.attempt", "tx.succeeded", "tx.failed",
    "result_array.succeeded", "result_array.failed",
    "bf_reserve.succeeded", "bf_reserve.not_call", "bf_reserve.other", "bf_reserve.failed",
    "bf_insert.succeeded", "bf_insert.dup", "bf_insert.other", "bf_insert.failed",
    "ttl.succeeded", "ttl.bigger_value_set", "ttl.other", "ttl.failed",
]


def with_reply_status(calls: DataFrame) -> DataFrame:
    """Add ``_r`` (the parsed reply) and ``ok``: the attempt succeeded.

    An attempt succeeds when it raised no error and its reply is a JSON array whose first
    element is a string and whose second and third elements are integer literals.
    """
    r = parse_reply(F.col("reply"))
    parsed = calls.withColumn("_r", r)
    ok = (F.col("error").isNull() & F.col("_r.is_array") & is_string(F.col("_r.t1"))
          & is_integer(F.col("_r.t2")) & is_integer(F.col("_r.t3")))
    return parsed.withColumn("ok", ok)


def request_results(calls: DataFrame) -> DataFrame:
    """Per request: values of its last attempt, attempt count, success and total time."""
    rows = with_reply_status(calls)
    last = F.struct("attempt", "call_id", "key", "member", "ttl_seconds", "ok", "error")
    per = rows.groupBy("request_id").agg(
        F.max(last).alias("_last"), F.count(F.lit(1)).alias("attempts"),
        F.sum("elapsed_ms").alias("elapsed_ms"))
    return per.select(
        "request_id", "_last.key", "_last.member", "_last.ttl_seconds", "attempts",
        F.col("_last.ok").alias("ok"), "elapsed_ms", F.col("_last.error").alias("last_error"))


def write_summary(results: DataFrame) -> DataFrame:
    """Succeeded and failed requests of a run."""
    return results.agg(F.count_if(F.col("ok")).alias("succeeded"),
                       F.count_if(~F.col("ok")).alias("failed"))


def outcome_metrics(calls: DataFrame) -> DataFrame:
    """All 17 outcome counters as ``(metric, value)`` rows, zeros included.

    ``tx.*`` count requests; the others count attempts, and a failed step skips the steps
    after it: array check, then element 1 (reserve status), 2 (insert), 3 (expire).
    """
    rows = with_reply_status(calls)
    arr = F.col("error").isNull() & F.col("_r.is_array")
    res_ok = arr & is_string(F.col("_r.t1"))
    status = F.regexp_replace(F.col("_r.s1"), r"^\s+|\s+$", "")
    ins_ok = res_ok & is_integer(F.col("_r.t2"))
    ttl_ok = ins_ok & is_integer(F.col("_r.t3"))
    i2, i3 = F.col("_r.i2"), F.col("_r.i3")
    attempts = rows.agg(
        F.count_if(arr).alias("result_array.succeeded"),
        F.count_if(~arr).alias("result_array.failed"),
        F.count_if(res_ok & (status == "OK")).alias("bf_reserve.succeeded"),
        F.count_if(res_ok & (status == "NOT_CALLED")).alias("bf_reserve.not_call"),
        F.count_if(res_ok & ~status.isin("OK", "NOT_CALLED")).alias("bf_reserve.other"),
        F.count_if(arr & ~res_ok).alias("bf_reserve.failed"),
        F.count_if(ins_ok & (i2 == 1)).alias("bf_insert.succeeded"),
        F.count_if(ins_ok & (i2 == 0)).alias("bf_insert.dup"),
        F.count_if(ins_ok & ~i2.isin(0, 1)).alias("bf_insert.other"),
        F.count_if(res_ok & ~ins_ok).alias("bf_insert.failed"),
        F.count_if(ttl_ok & (i3 == 1)).alias("ttl.succeeded"),
        F.count_if(ttl_ok & (i3 == 0)).alias("ttl.bigger_value_set"),
        F.count_if(ttl_ok & ~i3.isin(0, 1)).alias("ttl.other"),
        F.count_if(ins_ok & ~ttl_ok).alias("ttl.failed"),
    )
    requests = request_results(calls).agg(
        F.count(F.lit(1)).alias("tx.attempt"),
        F.count_if(F.col("ok")).alias("tx.succeeded"),
        F.count_if(~F.col("ok")).alias("tx.failed"),
    )
    both = _side_by_side(requests, attempts)
    stack = ", ".join(f"'{m}', `{m}`" for m in OUTCOME_COUNTERS)
    return both.selectExpr(f"stack({len(OUTCOME_COUNTERS)}, {stack}) as (metric, value)").select(
        "metric", F.col("value").cast("bigint").alias("value"))


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row aggregates next to each other (an equi-join on a constant key)."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def call_latency(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count, median and tail (p95, p99) of ``elapsed_ms``, approximately.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, and it returns
    values that occur in the data; its rank error is at most ``n / accuracy``.
    """
    timed = calls.where(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    out = timed.agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("n", *[F.col("_q")[i].cast("bigint").alias(name)
                             for i, name in enumerate(["p50", "p95", "p99"])])


def error_breakdown(calls: DataFrame) -> DataFrame:
    """Per error class and attempt number: calls, requests, and requests that finally succeeded.

    The class is the error text before its first ``:`` (for example ``StoreTimeoutError``);
    calls without an error but with a malformed reply form the class ``bad_reply``.  Calls that
    succeeded are not listed.
    """
    results = request_results(calls).select("request_id", F.col("ok").alias("_final_ok"))
    rows = with_reply_status(calls).where(~F.col("ok"))
    cls = F.when(F.col("error").isNotNull(), F.split(F.col("error"), ":").getItem(0)).otherwise("bad_reply")
    joined = rows.select(cls.alias("error_class"), "attempt", "request_id").join(results, "request_id")
    return joined.groupBy("error_class", "attempt").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct(F.when(F.col("_final_ok"), F.col("request_id"))).alias("recovered"))


def retry_report(calls: DataFrame) -> DataFrame:
    """Per store key: requests, requests that needed retries, requests that failed in the end,
    and the sorted error classes its failed calls hit (see :func:`error_breakdown`)."""
    results = request_results(calls)
    per_key = results.groupBy("key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(~F.col("ok")).alias("failed"))
    failed_calls = with_reply_status(calls).where(~F.col("ok"))
    cls = F.when(F.col("error").isNotNull(), F.split(F.col("error"), ":").getItem(0)).otherwise("bad_reply")
    classes = failed_calls.select("key", cls.alias("_c")).distinct().groupBy("key").agg(
        F.array_sort(F.collect_list("_c")).alias("error_classes"))
    empty = F.array().cast("array<string>")
    return per_key.join(classes, "key", "left").select(
        "key", "requests", "retried", "failed", F.coalesce("error_classes", empty).alias("error_classes"))


def requested_members(calls: DataFrame) -> DataFrame:
    """What a store run asked for, per ``(key, member)``, and what of it succeeded.

    ``stored_s`` and ``failed_s`` are the latest expiries, in seconds since the epoch, that the successful
    and the failed requests asked for; null if there are none.  A request's expiry is the time of its
    last attempt plus its lifetime.
    """
    last = F.max(F.struct("attempt", "call_id", "key", "member", "ttl_seconds", "ok", "sent_at"))
    requests = with_reply_status(calls).groupBy("request_id").agg(last.alias("r")).select("r.*")
    expiry = F.unix_seconds("sent_at") + F.col("ttl_seconds")
    return requests.groupBy("key", "member").agg(
        F.max(F.when(F.col("ok"), expiry)).alias("stored_s"), F.max(F.when(~F.col("ok"), expiry)).alias("failed_s"))


def repair_writes(calls: DataFrame, as_of) -> DataFrame:
    """One write per key that brings the store to what its failed requests asked for.

    The store holds, per key, the members of the successful requests and the latest expiry among them.
    A failed request is owed if the store lacks its member, or if it asked for a later expiry.  Returns
    ``key``, the owed ``members`` in order, and ``ttl_seconds`` from ``as_of`` to the latest expiry of all
    requests of the key.  Keys that would have expired by then are left out.
    """
    now = F.unix_seconds(instant(as_of))
    asked = F.collect_list(F.when(F.col("failed_s").isNotNull(), F.struct("member", "stored_s", "failed_s")))
    keys = requested_members(calls).groupBy("key").agg(
        asked.alias("failed"), F.max("stored_s").alias("kept_s"),
        F.max(F.greatest("stored_s", "failed_s")).alias("last_s"))
    owed = F.filter("failed", lambda r: r["stored_s"].isNull() | (r["failed_s"] > F.col("kept_s")))
    return keys.select("key", F.array_sort(F.transform(owed, lambda r: r["member"])).alias("members"),
                       (F.col("last_s") - now).alias("ttl_seconds")).where("size(members) > 0 and ttl_seconds > 0")


def audit_store(expected: DataFrame, expiries: DataFrame, calls: DataFrame, as_of) -> DataFrame:
    """Per key, compare the members that it should have with those that the store accepted.

    ``expected`` has distinct ``(key, member)`` pairs and ``expiries`` their keys' ``expires_at``.  A key
    whose accepted expiry is not after ``as_of`` is gone with all its members.  Returns ``key``,
    ``n_expected``, the ``missing`` members in order, ``n_unexpected``, ``expires_at`` and
    ``stored_expires_at``; an expiry is null if the key is not expected or not stored.
    """
    held = requested_members(calls).where("stored_s is not null")
    stored = held.groupBy("key").agg(F.max("stored_s").alias("stored_s")).where(
        F.col("stored_s") > F.unix_seconds(instant(as_of)))
    pairs = expected.select("key", "member", F.lit(True).alias("expected")).join(
        held.join(stored.select("key"), "key", "left_semi").select("key", "member", F.lit(True).alias("held")),
        ["key", "member"], "full")
    missing = F.col("expected") & F.col("held").isNull()
    per_key = pairs.groupBy("key").agg(
        F.count("expected").alias("n_expected"),
        F.array_sort(F.collect_list(F.when(missing, F.col("member")))).alias("missing"),
        F.count_if(F.col("expected").isNull()).alias("n_unexpected"))
    wanted = expiries.select("key", "expires_at").join(expected.select("key").distinct(), "key", "left_semi")
    return per_key.join(wanted, "key", "left").join(stored, "key", "left").select(
        *per_key.columns, "expires_at", F.timestamp_seconds("stored_s").alias("stored_expires_at"))
