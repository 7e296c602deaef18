"""Consumer offsets: batch ranges, saved positions, verification and ledger maintenance.

The ledger is a table with one row per partition per commit:
``group_id, topic, partition, commit_seq, from_offset, next_offset, committed_at``.
``next_offset`` is the next offset to read; a row with null offsets is a tombstone that
forgets the partition's position.  Every function here is a DataFrame transformation; the
ledger is small (it grows with partitions and commits, not with records), so joins against it
broadcast after a size check.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.installs import instant
from keelson.sources.tables import join_small

LEDGER_COLUMNS = ["group_id", "topic", "partition", "commit_seq", "from_offset", "next_offset",
                  "committed_at"]
LEDGER_SCHEMA = ("group_id string, topic string, partition int, commit_seq bigint, "
                 "from_offset bigint, next_offset bigint, committed_at timestamp")
PARTITION = ["topic", "partition"]
#: Topics up to this number get a plain offset filter each when a group resumes.
FILTERED_TOPICS = 500


def batch_offset_ranges(records: DataFrame) -> DataFrame:
    """Least and greatest offset per ``(topic, partition)`` of a batch (both inclusive)."""
    return records.groupBy(*PARTITION).agg(
        F.min("offset").alias("from_offset"), F.max("offset").alias("to_offset"))


def latest_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Per ``(group, topic, partition)`` the deciding row: greatest commit, then greatest offset.

    Exact repeats count once; the earliest ``committed_at`` breaks any remaining tie.  The row
    may be a tombstone.  This is a partial ``max`` over a struct, not a window, so the
    ledger's history is reduced map-side.
    """
    order = F.struct(
        F.col("commit_seq"),
        F.col("next_offset"),
        (-F.unix_micros(F.col("committed_at"))).alias("_earliest"),
        F.col("from_offset"),
        F.col("committed_at"),
    )
    best = ledger.groupBy("group_id", *PARTITION).agg(F.max(order).alias("_r"))
    return best.select("group_id", *PARTITION, "_r.commit_seq", "_r.from_offset",
                       "_r.next_offset", "_r.committed_at")


def current_offsets(ledger: DataFrame) -> DataFrame:
    """Saved positions: ``group_id, topic, partition, next_offset, commit_seq``.

    A partition whose deciding row is a tombstone has no position; a partition missing
    from later commits keeps its older position.
    """
    latest = latest_ledger_rows(ledger)
    return latest.where(F.col("next_offset").isNotNull()).select(
        "group_id", *PARTITION, "next_offset", "commit_seq")


def group_positions(ledger: DataFrame, group: str) -> DataFrame:
    """Saved positions of one consumer group: ``topic, partition, next_offset``."""
    return current_offsets(ledger.where(F.col("group_id") == group)).select(*PARTITION, "next_offset")


def resume_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's saved position; unsaved partitions yield nothing.

    This is the table form of starting each partition at the group's position: a semi-join
    on ``(topic, partition)`` with the offset condition, broadcasting the positions.  Each topic's
    least position is also a plain filter, with which the scan skips files that were read before.
    """
    least = positions.groupBy("topic").agg(F.min("next_offset").alias("least")).limit(FILTERED_TOPICS + 1).collect()
    if len(least) <= FILTERED_TOPICS:
        unread = [(F.col("topic") == r.topic) & (F.col("offset") >= r.least) for r in least]
        records = records.where(reduce(or_, unread, F.lit(False)))
    pos = positions.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"),
                           F.col("next_offset").alias("_next"))
    cond = ((F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
            & (F.col("offset") >= F.col("_next")))
    return join_small(records, pos, cond, "left_semi")


def missing_partitions(ranges: DataFrame, positions: DataFrame) -> DataFrame:
    """Saved partitions with no record in the batch, for each topic the batch contains."""
    topics = ranges.select("topic").distinct()
    checked = positions.join(topics, "topic", "left_semi")
    missing = checked.join(ranges.select(*PARTITION), PARTITION, "left_anti")
    return missing.select(*PARTITION, F.col("next_offset").alias("saved_offset"))


def offset_gaps(ranges: DataFrame, positions: DataFrame) -> DataFrame:
    """Partitions whose first offset does not continue from the saved position.

    ``kind`` is ``gap`` when records were skipped and ``overlap`` when the batch re-reads
    records below the saved position.  Partitions never saved pass.
    """
    joined = ranges.join(positions.withColumnRenamed("next_offset", "saved_offset"), PARTITION)
    diff = joined.where(F.col("from_offset") != F.col("saved_offset"))
    return diff.select(
        *PARTITION, "saved_offset", F.col("from_offset").alias("first_offset"),
        F.when(F.col("from_offset") > F.col("saved_offset"), "gap").otherwise("overlap").alias("kind"),
        F.abs(F.col("from_offset") - F.col("saved_offset")).alias("distance"))


def rewound_positions(log: DataFrame, positions: DataFrame, to) -> DataFrame:
    """Positions from which a group reads the log again from an instant on, per partition of ``log``.

    ``next_offset`` is the partition's first offset with a timestamp at or after ``to``, or its end if
    there is none.  It never exceeds the saved position (``previous_offset``, null if none), so no
    unread record is skipped.  ``n_replayed`` counts the records between the two.
    """
    late = F.col("timestamp") >= instant(to)
    starts = log.groupBy(*PARTITION).agg(F.min(F.when(late, F.col("offset"))).alias("first"),
                                         (F.max("offset") + 1).alias("end"))
    moved = starts.join(positions.withColumnRenamed("next_offset", "previous_offset"), PARTITION, "left").select(
        *PARTITION, "previous_offset",
        F.least(F.coalesce("first", "end"), "previous_offset").alias("next_offset"))
    bounds = moved.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), "previous_offset", "next_offset")
    between = ((F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
               & (F.col("offset") >= F.col("next_offset")) & (F.col("offset") < F.col("previous_offset")))
    replayed = (join_small(log.select(*PARTITION, "offset"), bounds, between, "left_semi").distinct()
                .groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("_n")))
    return moved.join(replayed, PARTITION, "left").select(
        *PARTITION, "previous_offset", "next_offset",
        F.when(F.col("previous_offset").isNotNull(), F.coalesce("_n", F.lit(0))).alias("n_replayed"))


def commit_rows(ranges: DataFrame, group: str, commit_seq, committed_at=None) -> DataFrame:
    """Ledger rows recording a processed batch: one per partition in it, ``next = to + 1``."""
    at = F.current_timestamp() if committed_at is None else F.lit(committed_at).cast("timestamp")
    seq = commit_seq if not isinstance(commit_seq, int) else F.lit(commit_seq)
    return ranges.select(
        F.lit(group).alias("group_id"), "topic", F.col("partition").cast("int").alias("partition"),
        seq.cast("bigint").alias("commit_seq"), F.col("from_offset").cast("bigint").alias("from_offset"),
        (F.col("to_offset") + 1).cast("bigint").alias("next_offset"), at.alias("committed_at"))


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Only each partition's deciding row; positions read from the result are unchanged."""
    latest = latest_ledger_rows(ledger.dropDuplicates())
    return latest.where(F.col("next_offset").isNotNull()).select(*LEDGER_COLUMNS)


def starting_offsets_spec(ledger: DataFrame, log_partitions: DataFrame) -> DataFrame:
    """Per ``(group, topic)`` in the ledger: a map partition -> starting offset.

    Every partition of the topic present in the log gets an entry: the saved position, or
    ``-1`` (the log's end) when it has none.  A topic without records has an empty map.  This is the
    shape of a log source's ``startingOffsets`` setting.
    """
    pairs = ledger.select("group_id", "topic").distinct()
    grid = pairs.join(log_partitions.select(*PARTITION).distinct(), "topic", "left")
    pos = current_offsets(ledger).select("group_id", *PARTITION, "next_offset")
    filled = grid.join(pos, ["group_id", *PARTITION], "left")
    entry = F.struct(F.col("partition").cast("string").alias("k"),
                     F.coalesce(F.col("next_offset"), F.lit(-1)).cast("bigint").alias("v"))
    return filled.groupBy("group_id", "topic").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("partition").isNotNull(), entry))).alias("offsets"))


def consumer_lag(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Per group, topic and log partition: saved position, log end, lag and unread records.

    ``unread`` counts distinct offsets at or after the position, so holes and redelivered
    copies do not count.  Records already read are dropped by a broadcast join against the
    positions (a few rows per partition, size-checked) before the de-duplication, so only
    unread offsets are shuffled; the log end is a partial ``max``.
    """
    ends = records.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("log_end"))
    pairs = ledger.select("group_id", "topic").distinct()
    grid = pairs.join(ends, "topic")
    pos = current_offsets(ledger).select("group_id", *PARTITION, "next_offset")
    grid = grid.join(pos, ["group_id", *PARTITION], "left")
    probe = pos.select("group_id", F.col("topic").alias("_t"), F.col("partition").alias("_p"), "next_offset")
    cond = ((F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
            & (F.col("offset") >= F.col("next_offset")))
    unread_offsets = join_small(records.select(*PARTITION, "offset"), probe, cond, "inner").select(
        "group_id", *PARTITION, "offset").distinct()
    unread = unread_offsets.groupBy("group_id", *PARTITION).agg(F.count(F.lit(1)).alias("_unread"))
    out = grid.join(unread, ["group_id", *PARTITION], "left")
    has_pos = F.col("next_offset").isNotNull()
    return out.select(
        "group_id", *PARTITION, "next_offset", "log_end",
        F.when(has_pos, F.col("log_end") - F.col("next_offset")).alias("lag"),
        F.when(has_pos, F.coalesce(F.col("_unread"), F.lit(0))).cast("bigint").alias("unread"))


def skipped_ranges(ledger: DataFrame, group: str) -> DataFrame:
    """Offsets that a group passed without committing them: ``topic, partition, from_offset, next_offset``.

    They lie between the least offset that the group ever committed in a partition and its saved
    position, outside every committed range.  Ranges from before a reset count as committed.
    """
    positions = group_positions(ledger, group).withColumnRenamed("next_offset", "position")
    committed = (ledger.where((F.col("group_id") == group) & F.col("from_offset").isNotNull()
                              & F.col("next_offset").isNotNull())
                 .join(positions, PARTITION).where(F.col("from_offset") < F.col("position"))
                 .select(*PARTITION, "from_offset", "next_offset"))
    # The position ends the last skipped range, as the start of a commit ends those before it.
    ends = positions.select(*PARTITION, F.col("position").alias("from_offset"),
                            F.lit(None).cast("bigint").alias("next_offset"))
    earlier = Window.partitionBy(*PARTITION).orderBy("from_offset").rowsBetween(Window.unboundedPreceding, -1)
    return (committed.unionByName(ends)
            .select(*PARTITION, F.max("next_offset").over(earlier).alias("_reached"), "from_offset")
            .where(F.col("_reached") < F.col("from_offset"))
            .select(*PARTITION, F.col("_reached").alias("from_offset"), F.col("from_offset").alias("next_offset")))


def in_ranges(records: DataFrame, ranges: DataFrame, span: int = 10_000) -> DataFrame:
    """Records whose offset lies in one of ``ranges`` (``topic, partition, from_offset, next_offset``)."""
    return _join_ranges(records, ranges.select(*PARTITION, "from_offset", "next_offset"), span, "left_semi")


def with_ranges(records: DataFrame, ranges: DataFrame, span: int = 10_000) -> DataFrame:
    """Each record beside every one of ``ranges`` that its offset lies in, with the range's other columns."""
    return _join_ranges(records, ranges, span, "inner").drop("_t", "_p", "_from", "_next", "_block")


def _join_ranges(records: DataFrame, ranges: DataFrame, span: int, how: str) -> DataFrame:
    """Join records to the ranges that their offsets lie in.

    Ranges are cut at multiples of ``span``, so a record meets only those near it and a large
    partition is spread over many tasks.
    """
    def block(offset):
        return F.floor(offset / span)

    pieces = ranges.withColumnsRenamed(
        {"topic": "_t", "partition": "_p", "from_offset": "_from", "next_offset": "_next"}).select(
        "*", F.explode(F.sequence(block(F.col("_from")), block(F.col("_next") - 1))).alias("_block"))
    inside = ((F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
              & (block(F.col("offset")) == F.col("_block"))
              & (F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_next")))
    return join_small(records, pieces, inside, how)


def ledger_audit(ledger: DataFrame) -> DataFrame:
    """Replay every group's commit history and report gaps, overlaps and missing partitions.

    Per ``(group, topic)``, commits are taken in ``commit_seq`` order.  A partition's live
    position is the ``next_offset`` of its latest row so far (a tombstone clears it).
    ``gap``/``overlap``: a non-tombstone row whose ``from_offset`` differs from the live
    position before its commit.  ``missing``: a commit with at least one non-tombstone row
    for the topic that lacks a partition which had a live position.

    Missing findings are generated per partition from the commits that fall strictly between
    two of its rows: checked commits are numbered densely per ``(group, topic)`` and each such
    interval explodes into exactly the commit numbers it skips, so only equi-joins are needed
    and the work is proportional to the number of findings.
    """
    gt = ["group_id", "topic"]
    gtp = gt + ["partition"]
    # Of a partition's rows in one commit, the one that gets furthest counts.
    rows = ledger.groupBy(*gtp, "commit_seq").agg(F.max(F.struct("next_offset", "from_offset")).alias("_s")).select(
        *gtp, "commit_seq", "_s.next_offset", "_s.from_offset")
    after = rows.select(*gtp, "commit_seq", F.col("next_offset").alias("pos_after"))
    w = Window.partitionBy(*gtp).orderBy("commit_seq")
    after = after.withColumn("pos_before", F.lag("pos_after").over(w)).withColumn(
        "next_row_seq", F.lead("commit_seq").over(w))

    live_rows = rows.where(F.col("next_offset").isNotNull())
    checked = live_rows.join(after.select(*gtp, "commit_seq", "pos_before"), gtp + ["commit_seq"])
    moved = checked.where(F.col("pos_before").isNotNull() & (F.col("from_offset") != F.col("pos_before")))
    gaps = moved.select(
        *gtp, "commit_seq",
        F.when(F.col("from_offset") > F.col("pos_before"), "gap").otherwise("overlap").alias("kind"),
        F.col("pos_before").alias("expected_offset"), F.col("from_offset").alias("found_offset"))

    # Every commit of a (group, topic), with the running number of checked commits (those
    # holding at least one non-tombstone row for the topic) up to and including it.
    all_commits = rows.groupBy(*gt, "commit_seq").agg(
        F.max(F.col("next_offset").isNotNull().cast("int")).alias("_checked"))
    all_commits = all_commits.withColumn(
        "_cum", F.sum("_checked").over(Window.partitionBy(*gt).orderBy("commit_seq")))
    totals = all_commits.groupBy(*gt).agg(F.max("_cum").alias("_n"))
    here = all_commits.select(*gt, "commit_seq", F.col("_cum").alias("_cum_here"))
    nxt = all_commits.select(*gt, F.col("commit_seq").alias("next_row_seq"),
                             F.col("_cum").alias("_cum_next"), F.col("_checked").alias("_chk_next"))
    spans = (after.where(F.col("pos_after").isNotNull())
             .join(here, gt + ["commit_seq"])
             .join(nxt, gt + ["next_row_seq"], "left")
             .join(totals, gt))
    first = F.col("_cum_here") + 1
    last = F.when(F.col("next_row_seq").isNull(), F.col("_n")).otherwise(
        F.col("_cum_next") - F.col("_chk_next"))
    spans = spans.select(*gtp, F.col("pos_after").alias("expected_offset"),
                         first.alias("_first"), last.alias("_last")).where(F.col("_last") >= F.col("_first"))
    holes = spans.select(*gtp, "expected_offset",
                         F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("_cum"))
    checked = all_commits.where(F.col("_checked") == 1).select(*gt, "commit_seq", "_cum")
    missing = holes.join(checked, gt + ["_cum"]).select(
        *gtp, "commit_seq", F.lit("missing").alias("kind"), "expected_offset",
        F.lit(None).cast("bigint").alias("found_offset"))
    return gaps.unionByName(missing)


def commit_activity(ledger: DataFrame) -> DataFrame:
    """Per group and UTC day of commit: commits, partitions touched, offsets committed, resets.

    ``offsets_committed`` sums ``next_offset - from_offset`` over non-tombstone rows (exact
    repeats once), so it counts the offset span each commit covered.
    """
    rows = ledger.dropDuplicates()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("committed_at") / 86400).cast("int"))
    live = F.col("next_offset").isNotNull()
    return rows.groupBy("group_id", day.alias("commit_date")).agg(
        F.count_distinct("commit_seq").alias("commits"),
        F.count_distinct(F.when(live, F.struct("topic", "partition"))).alias("partitions"),
        F.sum(F.when(live, F.col("next_offset") - F.col("from_offset"))).cast("bigint").alias("offsets_committed"),
        F.count_if(~live).alias("tombstones"))
