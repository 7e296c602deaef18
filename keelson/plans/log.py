"""Ready-made reports over the partitioned log and its offset ledger.

``root`` is a folder holding ``log_records.parquet``, ``offset_commits.parquet`` and
``follower_counts.parquet``.  Functions that write take an optional output folder; by
default they use a fresh folder under the session's shared work folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.installs import in_range
from keelson.functions.jsonfmt import struct_json
from keelson.operators import log as logops
from keelson.operators import offsets as offs
from keelson.operators import upsert as ups
from keelson.session import new_run_dir, work_dir
from keelson.sinks.dbapi import UpsertTable, create_table, read_table_parallel, upsert
from keelson.sinks.ledger import OffsetLedger
from keelson.sinks.versioned import VersionedTable
from keelson.streaming.jobs import archive_rows, archive_sink, follower_table, read_archive, repair_archive
from keelson.sources.tables import join_small, read_table

LOG, LEDGER, TARGET = "log_records", "offset_commits", "follower_counts"
#: The one-hour batch the per-batch verification reports look at.
CHECK_BATCH = ("2025-12-01 12:00:00", "2025-12-01 13:00:00")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEDGER)


def _batch(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    return _log(spark, root).where(in_range(F.col("timestamp"), start, end))


# -- payloads -------------------------------------------------------------------------------

def decode_payload(spark: SparkSession, root: str) -> DataFrame:
    """Per record: topic and payload decoded as UTF-8."""
    return logops.decode_payload(_log(spark, root))


def json_extract_users(spark: SparkSession, root: str) -> DataFrame:
    """Per record: the typed user struct, null for bad records."""
    return logops.extract_users(_log(spark, root))


def project_user_fields(spark: SparkSession, root: str) -> DataFrame:
    """Good records with a user id, lifted to ``id`` and ``followers_count``."""
    return logops.project_user_fields(_log(spark, root))


def distinct_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(id, followers_count)`` pairs of the log."""
    return logops.distinct_user_counts(_log(spark, root))


def json_parse_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Split payloads into typed accepted rows and a quarantine folder of rejected text.

    Accepted rows go to the table ``<output>/accepted`` (typed id and count), rejected rows with
    their decoded text to ``<output>/quarantine``; each write is a new version that replaces the
    earlier one for readers.  The result is both tables read back, one row per record.
    """
    output = output or new_run_dir(spark, "json_parse_quarantine")
    classified = logops.classify_payloads(_log(spark, root)).cache()
    ids = ["topic", "partition", "offset"]
    accepted_table = VersionedTable(spark, f"{output}/accepted")
    quarantine_table = VersionedTable(spark, f"{output}/quarantine")
    accepted_table.write(classified.where("accepted").select(*ids, "id", "followers_count"))
    quarantine_table.write(classified.where(~F.col("accepted")).select(*ids, "rejected_text"))
    classified.unpersist()
    accepted = accepted_table.read().select(
        *ids, F.lit(True).alias("accepted"), "id", "followers_count",
        F.lit(None).cast("string").alias("rejected_text"))
    rejected = quarantine_table.read().select(
        *ids, F.lit(False).alias("accepted"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("int").alias("followers_count"), "rejected_text")
    return accepted.unionByName(rejected)


def payload_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per topic and payload kind."""
    return logops.payload_kind_counts(_log(spark, root))


def redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition: rows, distinct offsets, redelivered copies and holes."""
    return logops.redelivered_records(_log(spark, root))


def log_key_skew(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per topic: the ``top`` message keys by records, with their share."""
    return logops.log_key_skew(_log(spark, root), top)


def json_serialize(spark: SparkSession, root: str) -> DataFrame:
    """Each target row as compact JSON, null properties left out."""
    target = read_table(spark, root, TARGET)
    return target.select("id", struct_json("id", "follower_cnt").alias("json"))


# -- offsets --------------------------------------------------------------------------------

def batch_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest offset per log partition."""
    return offs.batch_offset_ranges(_log(spark, root))


def current_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Saved positions of every group, topic and partition in the ledger."""
    return offs.current_offsets(_ledger(spark, root))


def resume_from_offsets(spark: SparkSession, root: str, group: str = "archiver",
                        topics=("tweets", "tweet_events")) -> DataFrame:
    """Log records at or after ``group``'s saved positions."""
    log = _log(spark, root).where(F.col("topic").isin(*topics))
    return offs.resume_from_positions(log, offs.group_positions(_ledger(spark, root), group))


def missing_partitions(spark: SparkSession, root: str, group: str = "follower-upsert",
                       start: str = CHECK_BATCH[0], end: str = CHECK_BATCH[1]) -> DataFrame:
    """Saved partitions with no record in the batch ``[start, end)``."""
    ranges = offs.batch_offset_ranges(_batch(spark, root, start, end))
    return offs.missing_partitions(ranges, offs.group_positions(_ledger(spark, root), group))


def offset_gaps(spark: SparkSession, root: str, group: str = "follower-upsert",
                start: str = CHECK_BATCH[0], end: str = CHECK_BATCH[1]) -> DataFrame:
    """Partitions of the batch ``[start, end)`` whose first offset misses the saved position."""
    ranges = offs.batch_offset_ranges(_batch(spark, root, start, end))
    return offs.offset_gaps(ranges, offs.group_positions(_ledger(spark, root), group))


def starting_offsets_spec(spark: SparkSession, root: str) -> DataFrame:
    """Per group and topic: starting offset per log partition (-1 for the log's end)."""
    return offs.starting_offsets_spec(_ledger(spark, root), _log(spark, root))


def consumer_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Per group and log partition: position, log end, lag and unread records."""
    return offs.consumer_lag(_ledger(spark, root), _log(spark, root))


def offset_ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, overlaps and missing partitions in every group's commit history."""
    return offs.ledger_audit(_ledger(spark, root))


def _working_ledger(spark: SparkSession, root: str, folder: str | None, name: str) -> OffsetLedger:
    ledger = OffsetLedger(spark, folder or new_run_dir(spark, name))
    ledger.seed(_ledger(spark, root))
    return ledger


def commit_offsets(spark: SparkSession, root: str, group: str = "follower-upsert",
                   start: str = CHECK_BATCH[0], end: str = CHECK_BATCH[1],
                   ledger_dir: str | None = None) -> DataFrame:
    """Commit one batch's ranges to a copy of the ledger and return the appended rows."""
    ledger = _working_ledger(spark, root, ledger_dir, "commit_offsets")
    ranges = offs.batch_offset_ranges(_batch(spark, root, start, end))
    ledger.commit(ranges, group)
    seq = ledger.last_commit_seq(group)
    return ledger.read().where((F.col("group_id") == group) & (F.col("commit_seq") == seq)).select(
        "group_id", "topic", "partition", "commit_seq", "from_offset", "next_offset")


def reset_offsets(spark: SparkSession, root: str, group: str = "archiver", topic: str = "tweets",
                  ledger_dir: str | None = None) -> DataFrame:
    """Forget ``(group, topic)`` in a copy of the ledger and return the remaining positions."""
    ledger = _working_ledger(spark, root, ledger_dir, "reset_offsets")
    ledger.reset(group, topic)
    return ledger.current_offsets()


def rewind_offsets_to_time(spark: SparkSession, root: str, group: str = "follower-upsert",
                           to: str = "2025-11-25 00:00:00", ledger_dir: str | None = None) -> DataFrame:
    """Move a group back to a past instant in a copy of the ledger, so that its job reads again from there.

    The new positions are one commit without a ``from_offset``; the earlier history stays.
    """
    work_dir(spark)
    ledger = _working_ledger(spark, root, ledger_dir, "rewind_offsets_to_time")
    topics = ledger.read().where(F.col("group_id") == group).select("topic").distinct()
    log = join_small(_log(spark, root).select("topic", "partition", "offset", "timestamp"), topics, "topic", "left_semi")
    # The saved positions are read before they move.
    moved = offs.rewound_positions(log, ledger.positions(group), to).withColumn(
        "commit_seq", F.lit(ledger.last_commit_seq(group) + 1).cast("long")).checkpoint()
    ledger.append(moved.select(
        F.lit(group).alias("group_id"), "topic", "partition", "commit_seq",
        F.lit(None).cast("long").alias("from_offset"), "next_offset",
        F.lit(datetime.now(timezone.utc)).cast("timestamp").alias("committed_at")))
    return moved.select("topic", "partition", "commit_seq", "previous_offset", "next_offset", "n_replayed")


def ledger_compaction(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Compact a copy of the ledger into a new generation and return what readers now see."""
    ledger = _working_ledger(spark, root, ledger_dir, "ledger_compaction")
    ledger.compact()
    return ledger.read()


# -- upserts --------------------------------------------------------------------------------

def follower_counts_as_of(spark: SparkSession, root: str, as_of="2025-12-15 00:00:00") -> DataFrame:
    """Each user's newest follower count in the log up to ``as_of``."""
    return ups.latest_from_log(_log(spark, root), as_of).select("id", "follower_cnt", "updated_at")


def follower_count_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write each user's follower counts over time as a table of validity intervals, and read it back.

    Look up past counts with :func:`keelson.operators.upsert.counts_at`.
    """
    table = VersionedTable(spark, output or new_run_dir(spark, "follower_count_history"))
    table.write(ups.count_history(logops.project_user_fields(_log(spark, root))))
    return table.read()


def follower_growth_ranking(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Per week: the users who gained the most followers."""
    return ups.weekly_growth(logops.project_user_fields(_log(spark, root)), top)


def upsert_latest(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge the whole log into the target table and read the table back.

    The table keeps each row's ordering columns, so merging the same records again, or
    older ones, never replaces a newer value.
    """
    table = follower_table(spark, table_dir or new_run_dir(spark, "follower_table"))
    rows = ups.latest_from_log(_log(spark, root)).select("id", "follower_cnt", "ord")
    if table.version() is None:
        rows = rows.unionByName(ups.with_order(read_table(spark, root, TARGET)))
    table.merge(rows)
    return table.read().select("id", "follower_cnt")


def keyed_table_rebucketing(spark: SparkSession, root: str, table_dir: str | None = None,
                            buckets: int = 64) -> DataFrame:
    """Merge the whole log into the target table, move the table to more buckets, and read it back."""
    table_dir = table_dir or new_run_dir(spark, "keyed_table_rebucketing")
    upsert_latest(spark, root, table_dir)
    table = follower_table(spark, table_dir)
    table.rebucket(buckets)
    return table.read().select("id", "follower_cnt")


def upsert_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per user in the log: old and new count and whether the upsert inserted, updated or kept it."""
    return ups.upsert_change_report(read_table(spark, root, TARGET), ups.latest_from_log(_log(spark, root)))


# -- archive backfill -----------------------------------------------------------------------

def log_archive_backfill(spark: SparkSession, root: str, group: str = "archive-backfill",
                         start: str = "2025-12-01 00:00:00", end: str = "2025-12-08 00:00:00",
                         topics=("tweets", "tweet_events"), work: str | None = None) -> DataFrame:
    """Archive every record of ``[start, end)`` for a new group and write its first commit.

    Redelivered copies are archived once.  Later backfills into the same archive add only records
    that it lacks, as a batch and a commit of their own; if there are none, nothing is written.
    """
    work_dir(spark)
    work = work or new_run_dir(spark, "log_archive_backfill")
    ledger = _working_ledger(spark, root, f"{work}/ledger", "log_archive_backfill")
    # A row's place in its file tells copies apart, however often the files are read.
    log = (_batch(spark, root, start, end).where(F.col("topic").isin(*topics))
           .withColumn("_row", F.struct("_metadata.file_path", "_metadata.row_index")))
    if last := ledger.last_commit_seq(group):
        archived = read_archive(spark, f"{work}/archive", ledger, group).select(*logops.RECORD_ID)
        log = log.join(archived, logops.RECORD_ID, "left_anti")
    records = logops.without_copies(log)
    ranges = offs.batch_offset_ranges(log).checkpoint()
    if not ranges.isEmpty():
        archive_sink(spark, f"{work}/archive").write(archive_rows(records), last + 1)
        ledger.commit(ranges, group, last + 1)
    return read_archive(spark, f"{work}/archive", ledger, group).select("topic", "value")


def archive_gap_repair_job(spark: SparkSession, root: str, group: str = "archiver",
                           work: str | None = None) -> DataFrame:
    """Archive, late, every record that a group's commits skipped, so that its archive has no holes."""
    work_dir(spark)
    work = work or new_run_dir(spark, "archive_gap_repair_job")
    ledger = _working_ledger(spark, root, f"{work}/ledger", "archive_gap_repair_job")
    return repair_archive(_log(spark, root), f"{work}/archive", ledger, group).select(
        "topic", "partition", "offset", "value")


# -- relational upsert ------------------------------------------------------------------------

FOLLOWER_TABLE = UpsertTable(
    table="follower_counts", keys=("id",), values=("follower_cnt",),
    order=("ord_ts_us", "ord_topic", "ord_partition", "ord_offset"))
FOLLOWER_TYPES = {"id": "BIGINT", "follower_cnt": "INTEGER", "ord_ts_us": "BIGINT",
                  "ord_topic": "TEXT", "ord_partition": "INTEGER", "ord_offset": "BIGINT"}


def _flat_order(df: DataFrame) -> DataFrame:
    ord_ = F.col("ord")
    return df.select("id", "follower_cnt",
                     F.unix_micros(ord_["timestamp"]).alias("ord_ts_us"), ord_["topic"].alias("ord_topic"),
                     ord_["partition"].alias("ord_partition"), ord_["offset"].alias("ord_offset"))


def jdbc_upsert_sink(spark: SparkSession, root: str, connect=None, spec: UpsertTable = FOLLOWER_TABLE,
                     batch_size: int = 100) -> DataFrame:
    """Upsert the newest count per user from the whole log into a database table, and read it back.

    The table starts as a copy of the target.  ``connect`` opens the database.  Without one, the
    result is that of the same merge in Spark (see ``upsert_latest``).
    """
    if connect is None:
        return upsert_latest(spark, root)
    create_table(connect, spec, FOLLOWER_TYPES)
    initial = ups.with_order(read_table(spark, root, TARGET))
    upsert(_flat_order(initial), connect, spec, batch_size).collect()
    upsert(_flat_order(ups.latest_from_log(_log(spark, root))), connect, spec, batch_size).collect()
    return read_table_parallel(spark, connect, spec.table, "id bigint, follower_cnt int", "id")


def ledger_commit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer group and day: commits, partitions touched, offsets committed, resets."""
    return offs.commit_activity(_ledger(spark, root))
