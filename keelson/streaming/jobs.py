"""Streaming jobs over the partitioned log, each a thin composition of the runner and a writer.

All jobs

* read the log as a stream with its declared schema (:func:`keelson.sources.log.read_log_stream`),
* resume each partition from the group's saved position in the ledger,
* keep a stream checkpoint, so a restart continues where it stopped, while the ledger alone
  is enough to restart after the checkpoint is lost,
* and run with ``availableNow`` by default: every record present at start is processed in
  capped micro-batches, then the query stops.  Pass ``trigger={"processingTime": "60 seconds"}``
  to run continuously.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.payload import decode_utf8
from keelson.operators.log import RECORD_ID, classify_payloads
from keelson.operators.offsets import in_ranges, skipped_ranges, with_ranges
from keelson.operators.statuses import STATUS_SCHEMA, status_changes
from keelson.operators.upsert import ORDER_TYPE, latest_from_log, with_order
from keelson.sinks.batch_folder import BatchFolderSink
from keelson.sinks.dbapi import UpsertTable, upsert
from keelson.sinks.keyed_table import KeyedTable
from keelson.sinks.ledger import OffsetLedger
from keelson.sources.log import (
    LogSource,
    kafka_starting_offsets,
    log_starts,
    lost_positions,
    low_water_marks,
    read_log,
    read_log_stream,
)
from keelson.streaming.reliable import ReliableBatch

ARCHIVE_SCHEMA = "partition int, offset bigint, timestamp timestamp, value string"
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, rejected_text string"


@dataclass
class StreamSettings:
    """Where the log is read from, which topics, the checkpoint, trigger and verification policy."""
    source: LogSource
    topics: list[str]
    checkpoint: str
    trigger: dict | None = None       # default: availableNow
    start_policy: str = "latest"
    fail_on: tuple[str, ...] = ()
    #: Every partition of the subscribed topics; the Kafka source needs a starting offset for
    #: each of them.  Partitions without a saved position start by ``start_policy``.
    partitions: list[tuple[str, int]] | None = None
    #: Stop before reading when a saved position points below the first offset still in the
    #: log (records the group needs are gone).  The Kafka source checks this itself.
    fail_on_data_loss: bool = True


class DataLossError(RuntimeError):
    """Saved positions point at records that are no longer in the log; ``partitions`` lists them."""

    def __init__(self, group: str, partitions: list[tuple[str, int, int, int]]):
        super().__init__(f"group {group}: records are deleted: " + ", ".join(
            f"{topic}/{partition} from {position} to {mark - 1}"
            for topic, partition, position, mark in partitions))
        self.partitions = partitions


def _check_data_loss(spark: SparkSession, settings: StreamSettings, ledger: OffsetLedger, group: str) -> None:
    marks = low_water_marks(spark, settings.source)
    if marks is None:
        marks = log_starts(read_log(spark, settings.source, settings.topics))
    positions = ledger.positions(group).where(F.col("topic").isin(*settings.topics))
    lost = lost_positions(positions, marks).select("topic", "partition", "next_offset", "low_water").collect()
    if lost:
        raise DataLossError(group, sorted(map(tuple, lost)))


def group_starts(spark: SparkSession, settings: StreamSettings, ledger: OffsetLedger,
                 group: str) -> dict[tuple[str, int], int]:
    """Where the group starts partitions that it has not committed, fixed at its first run.

    With the policy ``latest`` that is the log's end at that time, which is saved beside the
    ledger: a restart reads everything that arrived since, also when nothing was committed yet.
    """
    if settings.start_policy != "latest":
        return {}
    saved = ledger.starts(group)
    if saved is None:
        ends = (read_log(spark, settings.source, settings.topics).groupBy("topic", "partition")
                .agg((F.max("offset") + 1).alias("start")).collect())
        saved = {(r.topic, r.partition): r.start for r in ends}
        ledger.save_starts(group, saved)
    return saved


def run_reliable_stream(spark: SparkSession, settings: StreamSettings, ledger: OffsetLedger,
                        group: str, writer) -> ReliableBatch:
    """Run the log through :class:`ReliableBatch` with ``writer`` until the trigger ends."""
    starting = None
    if settings.source.kind == "files" and settings.fail_on_data_loss:
        _check_data_loss(spark, settings, ledger, group)
    starts = {}
    if settings.source.kind == "files":
        starts = group_starts(spark, settings, ledger, group)
    positions = [tuple(r) for r in ledger.positions(group).collect()]
    if settings.source.kind == "kafka" and not positions:
        # The source starts a group without positions itself and keeps its start in the checkpoint.
        starting = settings.start_policy
    elif settings.source.kind == "kafka":
        partitions = settings.partitions or [(t, p) for t, p, _ in positions]
        starting = kafka_starting_offsets(
            positions, settings.topics, partitions, -1 if settings.start_policy == "latest" else -2)
    stream = read_log_stream(spark, settings.source, settings.topics, starting)
    # The Kafka source finds skipped records itself.
    log = partial(read_log, spark, settings.source, settings.topics) if settings.source.kind == "files" else None
    runner = ReliableBatch(ledger, group, writer, starts, settings.fail_on, log)
    trigger = settings.trigger or {"availableNow": True}
    query = (stream.writeStream.foreachBatch(runner)
             .option("checkpointLocation", settings.checkpoint)
             .trigger(**trigger).start())
    query.awaitTermination()
    return runner


# -- archive --------------------------------------------------------------------------------

def archive_rows(records: DataFrame) -> DataFrame:
    """Archive rows: topic, partition, offset, timestamp and the payload decoded as UTF-8."""
    return records.select("topic", "partition", "offset", "timestamp",
                          decode_utf8(F.col("value")).alias("value"))


def archive_writer(sink: BatchFolderSink):
    """A batch writer that archives decoded records under the batch's commit number."""
    def write(batch: DataFrame, commit_seq: int) -> None:
        sink.write(archive_rows(batch), commit_seq)
    return write


def archive_sink(spark: SparkSession, root: str) -> BatchFolderSink:
    """The archive: one folder per batch, then one folder per topic value."""
    return BatchFolderSink(spark, root, partition_by=["topic"])


def read_archive(spark: SparkSession, root: str, ledger: OffsetLedger, group: str) -> DataFrame:
    """Archived rows of every batch the group has committed: ``topic, partition, offset, ...``."""
    return archive_sink(spark, root).read(ARCHIVE_SCHEMA, up_to=ledger.last_commit_seq(group))


def archive_audit(spark: SparkSession, root: str, ledger: OffsetLedger, group: str, log: DataFrame,
                  after_seq: int = 0) -> DataFrame:
    """Check every committed archive batch against its ledger commit and the log.

    One row per commit (``commit_seq > after_seq``) and partition: the committed range, the
    records the archive holds for it (``archived``), their distinct offsets, copies beyond one
    (``duplicates``), and the distinct log offsets inside the range (``expected``).  An
    exactly-once archive has ``archived == expected`` and no duplicates in every row.
    """
    commits = ledger.read().where((F.col("group_id") == group) & (F.col("commit_seq") > after_seq)
                                  & F.col("next_offset").isNotNull())
    archived = archive_sink(spark, root).read(ARCHIVE_SCHEMA, ledger.last_commit_seq(group), with_batch=True)
    held = archived.groupBy("commit_seq", "topic", "partition").agg(
        F.count(F.lit(1)).alias("archived"), F.count_distinct("offset").alias("distinct_offsets"))
    ranges = commits.select("commit_seq", "topic", "partition", "from_offset", "next_offset")
    in_log = (with_ranges(log.select("topic", "partition", "offset").distinct(), ranges)
              .groupBy("commit_seq", "topic", "partition").agg(F.count(F.lit(1)).alias("expected")))
    out = ranges.join(held, ["commit_seq", "topic", "partition"], "left").join(
        in_log, ["commit_seq", "topic", "partition"], "left")
    return out.select(
        "commit_seq", "topic", "partition", "from_offset", "next_offset",
        F.coalesce("archived", F.lit(0)).alias("archived"),
        F.coalesce("distinct_offsets", F.lit(0)).alias("distinct_offsets"),
        (F.coalesce("archived", F.lit(0)) - F.coalesce("distinct_offsets", F.lit(0))).alias("duplicates"),
        F.coalesce("expected", F.lit(0)).alias("expected"))


def log_archive_job(spark: SparkSession, settings: StreamSettings, ledger: OffsetLedger,
                    archive_root: str, group: str = "archiver") -> DataFrame:
    """Stream the log into the Parquet archive, verifying and committing every batch."""
    run_reliable_stream(spark, settings, ledger, group, archive_writer(archive_sink(spark, archive_root)))
    return read_archive(spark, archive_root, ledger, group)


def compact_archive(spark: SparkSession, archive_root: str, ledger: OffsetLedger, group: str) -> DataFrame:
    """Merge the small files of a group's archive; the archive job may go on writing meanwhile.

    One row per topic: ``n_records`` and ``n_chars`` (code points of all values) as read back from the
    archive, and ``files_before`` and ``files_after``.
    """
    sink, last = archive_sink(spark, archive_root), ledger.last_commit_seq(group)
    # Counted now: in one plan, Spark takes two listings of a folder for the same and reads only one.
    before = sink.file_counts(ARCHIVE_SCHEMA, last).withColumnRenamed("n_files", "files_before").checkpoint()
    sink.merge(ARCHIVE_SCHEMA, last)
    after = sink.file_counts(ARCHIVE_SCHEMA, last).withColumnRenamed("n_files", "files_after")
    held = sink.read(ARCHIVE_SCHEMA, last).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"), F.coalesce(F.sum(F.length("value")), F.lit(0)).alias("n_chars"))
    return held.join(before, "topic").join(after, "topic")


def repair_archive(log: DataFrame, archive_root: str, ledger: OffsetLedger, group: str) -> DataFrame:
    """Archive the records of ``log`` that the group's commits skipped, and read them back.

    Records that the archive already holds are not added again, and saved positions stay as they are.
    """
    spark = log.sparkSession
    ranges = skipped_ranges(ledger.read(), group).checkpoint()
    late = archive_rows(in_ranges(log, ranges).dropDuplicates(RECORD_ID))
    held = in_ranges(read_archive(spark, archive_root, ledger, group).select(*RECORD_ID), ranges)
    late = late.join(held, RECORD_ID, "left_anti").persist()
    if not late.isEmpty():
        archive_sink(spark, archive_root).add(late)
    late.unpersist()
    return in_ranges(read_archive(spark, archive_root, ledger, group), ranges)


def archive_every_group(spark: SparkSession, settings: StreamSettings, ledger: OffsetLedger,
                        archive_root: str) -> DataFrame:
    """Resume every group of the ledger and archive its unread records into a folder per group.

    Each group follows the topics that it has committed.  A group whose next records are deleted is
    stopped before it writes or commits anything; the others go on.  One row per group: ``status``
    (``archived`` or ``stopped``), ``lost_partitions``, and ``archived_records`` in its folder.
    """
    topics: dict[str, list[str]] = {}
    for row in ledger.read().select("group_id", "topic").distinct().orderBy("group_id", "topic").collect():
        topics.setdefault(row.group_id, []).append(row.topic)
    report = []
    for group, own in topics.items():
        followed = replace(settings, topics=own, checkpoint=f"{settings.checkpoint}/{group}")
        try:
            archive = log_archive_job(spark, followed, ledger, f"{archive_root}/{group}", group)
            report.append((group, "archived", 0, archive.count()))
        except DataLossError as loss:
            report.append((group, "stopped", len(loss.partitions), 0))
    return spark.createDataFrame(
        report, "group_id string, status string, lost_partitions bigint, archived_records bigint")


# -- upsert ---------------------------------------------------------------------------------

def follower_table(spark: SparkSession, root: str) -> KeyedTable:
    """The table of follower counts: one row per user id."""
    return KeyedTable(spark, root, "id", "follower_cnt int", ORDER_TYPE)


def upsert_writer(table: KeyedTable):
    """Merge each batch's newest count per user into ``table``."""
    def write(batch: DataFrame, commit_seq: int) -> None:
        table.merge(latest_from_log(batch))
    return write


def dbapi_upsert_writer(connect, spec: UpsertTable, batch_size: int = 100):
    """Upsert each batch's newest count per user into a database table over DB-API.

    The table stores the winning record's ordering columns (``spec.order``: timestamp in
    microseconds, topic, partition, offset), so a replayed or older batch never overwrites a
    newer row and the database holds the same result as the versioned table would.
    """
    def write(batch: DataFrame, commit_seq: int) -> None:
        latest = latest_from_log(batch)
        o = F.col("ord")
        rows = latest.select("id", "follower_cnt", F.unix_micros(o["timestamp"]).alias(spec.order[0]),
                             o["topic"].alias(spec.order[1]), o["partition"].alias(spec.order[2]),
                             o["offset"].alias(spec.order[3]))
        upsert(rows, connect, spec, batch_size).collect()
    return write


def follower_upsert_job(spark: SparkSession, settings: StreamSettings, ledger: OffsetLedger,
                        table_root: str, initial: DataFrame | None = None,
                        group: str = "follower-upsert") -> DataFrame:
    """Stream user payloads and upsert the newest follower count per id into the table.

    ``initial`` seeds an empty table (for example the current contents of the target); a
    table that already has a version is used as it is.
    """
    table = follower_table(spark, table_root)
    if table.version() is None:
        if initial is None:
            raise ValueError("the target table is empty and no initial contents were given")
        table.merge(with_order(initial))
    run_reliable_stream(spark, settings, ledger, group, upsert_writer(table))
    return table.read()


# -- statuses -------------------------------------------------------------------------------

def status_table(spark: SparkSession, root: str) -> KeyedTable:
    """The table of statuses: one row per status id that no delete notice has named."""
    return KeyedTable(spark, root, "id", STATUS_SCHEMA, ORDER_TYPE)


def status_table_job(spark: SparkSession, settings: StreamSettings, ledger: OffsetLedger,
                     table_root: str, group: str = "status-table") -> DataFrame:
    """Stream statuses into a typed table, and delete each one that a delete notice names.

    A notice is kept as a marker by status id, so it also removes a status that arrives after it.
    """
    table = status_table(spark, table_root)

    def write(batch: DataFrame, commit_seq: int) -> None:
        table.merge(status_changes(batch))

    run_reliable_stream(spark, settings, ledger, group, write)
    return table.read().drop("ord")


def upsert_lag(table: DataFrame, ledger: OffsetLedger, group: str) -> DataFrame:
    """Per upserted user: the winning record's time, the commit that applied it, and the delay.

    The commit is found by the record's offset inside a committed range of its partition; ranges of
    one group never overlap.
    Rows that still hold their initial value (no winning record) are left out.
    """
    rows = table.where(F.col("ord").isNotNull()).select(
        "id", F.col("ord.timestamp").alias("record_ts"), F.col("ord.topic").alias("topic"),
        F.col("ord.partition").alias("partition"), F.col("ord.offset").alias("offset"))
    commits = ledger.read().where((F.col("group_id") == group) & F.col("next_offset").isNotNull()).select(
        "topic", "partition", "from_offset", "next_offset", "commit_seq", "committed_at")
    joined = with_ranges(rows, commits)
    return joined.select("id", "record_ts", "commit_seq", "committed_at",
                         (F.unix_seconds("committed_at") - F.unix_seconds("record_ts")).alias("lag_seconds"))


# -- quarantine -----------------------------------------------------------------------------

def quarantine_writer(accepted: BatchFolderSink, rejected: BatchFolderSink):
    """A batch writer: typed accepted records to one folder, rejected text to the quarantine."""
    def write(batch: DataFrame, commit_seq: int) -> None:
        classified = classify_payloads(batch).cache()
        accepted.write(classified.where("accepted").select(
            "topic", "partition", "offset", "id", "followers_count"), commit_seq)
        rejected.write(classified.where(~F.col("accepted")).select(
            "topic", "partition", "offset", "rejected_text"), commit_seq)
        classified.unpersist()
    return write


def stream_payload_quarantine(spark: SparkSession, settings: StreamSettings, ledger: OffsetLedger,
                              accepted_root: str, quarantine_root: str,
                              group: str = "payload-quarantine") -> DataFrame:
    """Stream all payloads: typed user records to one table, rejected text to quarantine."""
    accepted = BatchFolderSink(spark, accepted_root)
    rejected = BatchFolderSink(spark, quarantine_root)
    run_reliable_stream(spark, settings, ledger, group, quarantine_writer(accepted, rejected))
    return rejected.read(QUARANTINE_SCHEMA, up_to=ledger.last_commit_seq(group))


# -- raw delivery ---------------------------------------------------------------------------

def read_log_stream_to_folder(spark: SparkSession, settings: StreamSettings, output: str,
                              ledger: OffsetLedger, group: str) -> DataFrame:
    """Deliver every record as read into a Parquet folder with Spark's exactly-once file sink.

    Fails before reading if records that ``group`` still needs are no longer in the log.
    """
    if settings.fail_on_data_loss:
        _check_data_loss(spark, settings, ledger, group)
    stream = read_log_stream(spark, settings.source, settings.topics, "earliest")
    trigger = settings.trigger or {"availableNow": True}
    query = (stream.writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", settings.checkpoint).trigger(**trigger).start())
    query.awaitTermination()
    return spark.read.parquet(output)
