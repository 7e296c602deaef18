"""Ready-made reports over the client log of key-value store calls (``store_replies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import installs
from keelson.operators import store_calls as ops
from keelson.sources.tables import read_table

CALLS = "store_replies"


def store_request_results(spark: SparkSession, root: str) -> DataFrame:
    """Per write request: values of its last attempt, attempts, success and total time."""
    return ops.request_results(read_table(spark, root, CALLS))


def write_summary(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded and failed write requests."""
    return ops.write_summary(ops.request_results(read_table(spark, root, CALLS)))


def outcome_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The 17 outcome counters of the store run."""
    return ops.outcome_metrics(read_table(spark, root, CALLS))


def store_call_latency(spark: SparkSession, root: str) -> DataFrame:
    """Count and approximate median and tail of call durations."""
    return ops.call_latency(read_table(spark, root, CALLS))


def store_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failed store calls per error class and attempt, and how many of their requests recovered."""
    return ops.error_breakdown(read_table(spark, root, CALLS))


def store_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Per store key: requests, retried requests, failed requests and the error classes hit."""
    return ops.retry_report(read_table(spark, root, CALLS))


def failed_write_recovery_job(spark: SparkSession, root: str, as_of="2026-01-02 00:00:00") -> DataFrame:
    """Per store key: the members and the lifetime that failed writes still owe the store."""
    return ops.repair_writes(read_table(spark, root, CALLS), as_of)


def membership_store_audit_job(spark: SparkSession, root: str, as_of="2026-01-02 00:00:00") -> DataFrame:
    """Per store key: apps that the store lacks or has too many, and when the key should and will expire."""
    rows = read_table(spark, root, "install_postbacks")
    return ops.audit_store(installs.exact_memberships(rows, as_of), installs.key_expiry(rows, as_of),
                           read_table(spark, root, CALLS), as_of)
