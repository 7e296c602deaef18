"""Operators over log records (``key, value, topic, partition, offset, timestamp, timestampType``).

A record is identified by ``(topic, partition, offset)``; rows equal in those columns are
redelivered copies.  Operators that count records first reduce each row to a few small
columns and only then de-duplicate, so the payload bytes never travel through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.payload import decode_utf8, parse_user, payload_kind, unknown_fields
from keelson.sources.tables import BROADCAST_ROW_LIMIT, join_small

RECORD_ID = ["topic", "partition", "offset"]


def decode_payload(log: DataFrame) -> DataFrame:
    """Keep ``topic`` and the payload decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return log.select("topic", decode_utf8(F.col("value")).alias("value"))


def without_copies(records: DataFrame, n_repeated: int | None = None) -> DataFrame:
    """One row per record: the copy with the smallest ``_row``, a column that tells all rows apart.

    Only offsets are shuffled to find the copies, which are few, not payloads.  ``_row`` must be the same
    whenever the rows are read again.  ``n_repeated`` is the number of records with copies, if it is known.
    """
    if n_repeated == 0:
        return records
    repeated = (records.groupBy(F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("offset").alias("_o"))
                .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    later_copy = ((F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
                  & (F.col("offset") == F.col("_o")) & (F.col("_row") > F.col("_first")))
    if n_repeated is None:
        return join_small(records, repeated, later_copy, "left_anti")
    if n_repeated <= BROADCAST_ROW_LIMIT:
        repeated = F.broadcast(repeated)
    return records.join(repeated, later_copy, "left_anti")


def extract_users(log: DataFrame) -> DataFrame:
    """Per record: the parsed ``user`` struct, null for bad records and records without one."""
    good, user = parse_user(decode_utf8(F.col("value")))
    return log.select(*RECORD_ID, user.alias("user"))


def project_user_fields(log: DataFrame) -> DataFrame:
    """Good records with a user id, lifted to ``id`` and ``followers_count``.

    ``topic, partition, offset, timestamp`` are carried so later steps can order records.
    """
    good, user = parse_user(decode_utf8(F.col("value")))
    parsed = log.select("topic", "partition", "offset", "timestamp", good.alias("_good"),
                        user.alias("_user"))
    return parsed.where(F.col("_good") & F.col("_user.id").isNotNull()).select(
        "topic", "partition", "offset", "timestamp",
        F.col("_user.id").alias("id"), F.col("_user.followers_count").alias("followers_count"))


def distinct_user_counts(log: DataFrame) -> DataFrame:
    """Distinct ``(id, followers_count)`` pairs; a null count is a value of its own."""
    return project_user_fields(log).select("id", "followers_count").distinct()


def classify_payloads(log: DataFrame, known_fields: list[str] | None = None) -> DataFrame:
    """Split records into accepted (typed id and count) and rejected (with their text).

    Unknown fields are ignored unless ``known_fields`` is given: then a record with any other
    top-level property is rejected too (strict mode).
    """
    text = decode_utf8(F.col("value"))
    good, user = parse_user(text)
    if known_fields is not None:
        good = good & (F.size(unknown_fields(text, known_fields)) == 0)
    return log.select(
        *RECORD_ID,
        good.alias("accepted"),
        F.when(good, user["id"]).alias("id"),
        F.when(good, user["followers_count"]).alias("followers_count"),
        F.when(~good, text).alias("rejected_text"),
    )


def payload_kind_counts(log: DataFrame) -> DataFrame:
    """Distinct records per ``(topic, kind)``; see :func:`keelson.functions.payload_kind`."""
    kinds = log.select(*RECORD_ID, payload_kind(decode_utf8(F.col("value"))).alias("kind"))
    return kinds.distinct().groupBy("topic", "kind").agg(F.count(F.lit(1)).alias("n_records"))


def redelivered_records(log: DataFrame) -> DataFrame:
    """Per log partition: rows, distinct offsets, redelivered repeats and holes in the range."""
    per_offset = log.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("_copies"))
    stats = per_offset.groupBy("topic", "partition").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_offsets"),
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    return stats.select(
        "topic", "partition", "n_rows", "n_offsets",
        (F.col("n_rows") - F.col("n_offsets")).alias("n_redelivered"),
        (F.col("_hi") - F.col("_lo") + 1 - F.col("n_offsets")).alias("n_holes"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    salt_buckets: int = 64, salt_key: str | None = None) -> DataFrame:
    """The ``k`` best rows of each group by ``order``, ranked 1..k without gaps.

    A group is first cut into ``salt_buckets`` pieces by a hash of ``salt_key``; each piece
    keeps its own best ``k`` rows, and only those candidates are ranked per group.  A group
    with millions of rows therefore never has to be sorted by a single task.
    """
    salted = df
    if salt_key is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets)))
        local = Window.partitionBy(*group, "_salt").orderBy(*order)
        salted = salted.withColumn("_local", F.row_number().over(local)).where(
            F.col("_local") <= k).drop("_salt", "_local")
    ranked = salted.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def log_key_skew(log: DataFrame, top: int = 10) -> DataFrame:
    """Per topic: the ``top`` message keys by distinct records, with their share of the topic.

    Records without a key form one group whose key is null.  Ties go to the key that is
    smaller as bytes, with null first.
    """
    records = log.select(*RECORD_ID, "key").distinct()
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_records"))
    totals = per_key.groupBy("topic").agg(F.sum("n_records").alias("_total"))
    best = top_k_per_group(per_key, ["topic"],
                           [F.col("n_records").desc(), F.col("key").asc_nulls_first()],
                           top, salt_key="key")
    # Both sides hold a few rows per topic; adaptive execution broadcasts them at run time.
    with_total = best.join(totals, "topic")
    return with_total.select(
        "topic", F.col("rank").cast("int").alias("rank"), "key", "n_records",
        (F.col("n_records") / F.col("_total")).cast("double").alias("share"))
