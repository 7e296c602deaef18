"""Exact deduplication of texts with a Bloom filter of repeated hashes.

Most documents of a corpus are unique, so shuffling all of them to find the copies is wasted
work.  The first pass sends every text's digest to ``PROBES`` slots of a Bloom filter and keeps
the slots that two or more rows hit.  The second pass tests every row against those slots: a row
with a slot of its own is unique and passes straight through, and only the others are shuffled
and grouped by their digest.  The filter has no false negatives, so the result is exact at any
filter size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A run of ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Slots of the filter that each digest is sent to.
PROBES = 2

#: Bits of the filter per row, and the largest filter (32 MB).  The filter is broadcast, so its
#: size is bounded; with many more rows than bits, more unique rows are shuffled.
BITS_PER_ROW = 16
MAX_BITS = 1 << 28

#: Bits that ``bitmap_construct_agg`` packs into one bitmap.
BITMAP_BITS = 32768


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text as 64 hex digits; equal texts have equal digests."""
    return F.sha2(normalised(text), 256)


def filter_bits(rows: int) -> int:
    """Bits of the filter for a table of ``rows`` rows: a power of two within the bounds."""
    return min(MAX_BITS, max(BITMAP_BITS, 1 << (rows * BITS_PER_ROW).bit_length()))


def _slots(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits)) for seed in range(PROBES)]


def repeated_slots(digests: DataFrame, bits: int) -> DataFrame:
    """First pass: the filter's slots hit at least twice, as bitmaps (``bucket``, ``bitmap``).

    ``digests`` has one column, ``digest``.
    """
    # Bitmap functions count positions from 1.
    slot = F.col("slot") + 1
    return (digests.select(F.explode(F.array(*_slots(F.col("digest"), bits))).alias("slot"))
            .groupBy("slot").count().where("count > 1")
            .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")))


def mark_possibly_repeated(rows: DataFrame, slots: DataFrame, bits: int) -> DataFrame:
    """Second pass: add ``maybe_repeated``, true when all slots of ``digest`` were hit twice."""
    hits = []
    for n, slot in enumerate(_slots(F.col("digest"), bits)):
        position = F.bitmap_bit_position(slot + 1).cast("int")
        byte = F.conv(F.hex(F.substring(F.col(f"bitmap{n}"), F.floor(position / 8).cast("int") + 1,
                                        F.lit(1))), 16, 10).cast("int")
        side = slots.select(F.col("bucket").alias(f"bucket{n}"), F.col("bitmap").alias(f"bitmap{n}"))
        rows = rows.join(F.broadcast(side), F.bitmap_bucket_number(slot + 1) == F.col(f"bucket{n}"),
                         "left")
        hits.append(F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False)))
    return (rows.withColumn("maybe_repeated", reduce(Column.__and__, hits))
            .drop(*[f"{name}{n}" for n in range(PROBES) for name in ("bucket", "bitmap")]))


def find_copies(rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """For every row of (``id``, ``digest``, ...): which row of its equal texts stays.

    Adds ``keep_id`` (the smallest id among rows with the same digest), ``group_size`` (rows with
    that digest) and ``kept``.  Exactly one row of a group is kept, also when the same id occurs
    more than once in it.  Null ids count only in groups that have no other id.  All other columns
    pass through, and an empty table gives an empty result.

    ``keys`` holds the ``id`` and ``digest`` of the same rows in a checkpoint, for rows that are
    costly to read again.
    """
    keys = rows.select("id", "digest") if keys is None else keys
    bits = filter_bits(keys.count())
    slots = repeated_slots(keys.select("digest"), bits)
    # Partial aggregation leaves one row per task of even the largest group of copies, and
    # adaptive execution splits such a group in the join.
    groups = (mark_possibly_repeated(keys, slots, bits).where("maybe_repeated")
              .groupBy(F.col("digest").alias("group_digest"))
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    marked = mark_possibly_repeated(rows, slots, bits)
    single = (marked.where(~F.col("maybe_repeated")).drop("maybe_repeated")
              .withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long"),
                            "kept": F.lit(True)}))
    shared = (marked.where("maybe_repeated").drop("maybe_repeated")
              .join(groups, F.col("digest") == F.col("group_digest")).drop("group_digest"))
    has_kept_id = F.col("id").eqNullSafe(F.col("keep_id"))
    dropped = shared.where(~has_kept_id).withColumn("kept", F.lit(False))
    # One row per group, unless rows repeat the id that stays.
    one_each = F.row_number().over(Window.partitionBy("digest").orderBy("id")) == 1
    kept = shared.where(has_kept_id).withColumn("kept", one_each)
    return single.unionByName(dropped).unionByName(kept)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without the copies of a text that a smaller id also has.

    All columns of ``docs`` come back unchanged, whatever their names.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
                       F.struct("*").alias("doc"))
    keys = rows.select("id", "digest").checkpoint()
    return find_copies(rows, keys).where("kept").select("doc.*")
