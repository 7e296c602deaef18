"""Expiring per-key membership sets: store builds, merges, probes and per-row load outcomes.

The store itself is a DataFrame (see :mod:`keelson.operators.bloom` for its layout) written as
a new Parquet version per load, so a load never rewrites the version that readers use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.installs import RETENTION_SECONDS, instant
from keelson.operators.bloom import FILTER_COLUMNS, SHARD_SIZE, build_layers, probe

STORE_COLUMNS = [*FILTER_COLUMNS, "expires_at", "created_in"]


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct ``(key, member)`` with the newest install second of each pair (one scan)."""
    return rows.groupBy("key", "member").agg(F.max(F.unix_seconds("timestamp")).alias("last_s"))


def build_store(rows: DataFrame, error_rate: float = 0.01, load_no: int = 1,
                retention: int = RETENTION_SECONDS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """A new filter store from ``(key, member, timestamp)`` rows: one layer per key.

    The rows are read once: the pair aggregation carries each pair's newest install, and
    the key's expiry comes out of the same per-key size aggregation as the filter size.
    """
    layers = build_layers(_pairs(rows).withColumn("layer", F.lit(0)), error_rate, shard_size)
    return layers.select(*FILTER_COLUMNS,
                         F.timestamp_seconds(F.col("last_s") + F.lit(retention)).alias("expires_at"),
                         F.lit(load_no).cast("int").alias("created_in"))


def merge_layers(store: DataFrame, rows: DataFrame, as_of, error_rate: float = 0.01, load_no: int = 2,
                 retention: int = RETENTION_SECONDS) -> tuple[DataFrame, DataFrame]:
    """What a later load adds to a store: new filter layers, and the ``expires_at`` and ``created_in`` of all
    live keys.

    Keys expired at ``as_of`` are dropped first.  Members that a key's filters already
    (probably) hold are skipped; the rest form one new layer per key.  Expiry only ever
    lengthens, and a key keeps the load it was created in.  Merging the same load twice adds
    nothing, because every member of the second pass is already present.
    """
    live = store.where(F.col("expires_at") > instant(as_of))
    pairs = _pairs(rows)
    old_keys = live.groupBy("key").agg(F.max("layer").alias("_top"), F.max("expires_at").alias("_old_exp"),
                                       F.max("created_in").alias("_created"))
    probed = probe(pairs.select("key", "member"), live)
    fresh = probed.where(~F.col("maybe_present")).join(old_keys, "key", "left").select(
        "key", "member", (F.coalesce(F.col("_top"), F.lit(-1)) + 1).cast("int").alias("layer"))
    new_exp = pairs.groupBy("key").agg(
        F.timestamp_seconds(F.max("last_s") + F.lit(retention)).alias("_new_exp"))
    info = old_keys.join(new_exp, "key", "full").select(
        "key", F.greatest("_old_exp", "_new_exp").alias("expires_at"),
        F.coalesce(F.col("_created"), F.lit(load_no)).cast("int").alias("created_in"))
    return build_layers(fresh, error_rate).select(*FILTER_COLUMNS), info


def merge_store(store: DataFrame, rows: DataFrame, as_of, error_rate: float = 0.01,
                load_no: int = 2, retention: int = RETENTION_SECONDS) -> DataFrame:
    """The whole store after a later load; see :func:`merge_layers`."""
    added, info = merge_layers(store, rows, as_of, error_rate, load_no, retention)
    live = store.where(F.col("expires_at") > instant(as_of))
    filters = live.select(*FILTER_COLUMNS).unionByName(added)
    return filters.join(info, "key").select(*FILTER_COLUMNS, "expires_at", "created_in")


def store_summary(store: DataFrame) -> DataFrame:
    """Per key: members counted over its layers, expiry and creating load."""
    per_layer = store.groupBy("key", "layer").agg(
        F.max("n").alias("_n"), F.max("expires_at").alias("_exp"), F.max("created_in").alias("_c"))
    return per_layer.groupBy("key").agg(
        F.sum("_n").alias("n_members"), F.max("_exp").alias("expires_at"), F.max("_c").alias("created_in"))


def store_keys(store: DataFrame) -> DataFrame:
    """One row per key: ``key, expires_at, created_in``."""
    return store.groupBy("key").agg(F.max("expires_at").alias("expires_at"),
                                    F.max("created_in").alias("created_in"))


def probe_candidates(candidates: DataFrame, store: DataFrame, as_of=None) -> DataFrame:
    """``(key, member)`` candidates with ``maybe_present`` answered from the store's live keys."""
    return probe(candidates, store, as_of)


def load_outcomes(rows: DataFrame, order: list[Column], chunk: Column, value: str = "ttl_seconds") -> DataFrame:
    """Per loaded row: did it create its key's set, add a new member, extend the expiry?

    ``rows`` has ``key, member`` and ``value`` (a lifetime or candidate expiry, compared as
    numbers).  Rows apply in ``order`` into an empty store.  ``chunk`` must be non-decreasing
    along ``order`` (for example the minute of the first ordering column); it cuts every key
    into pieces so that a key holding a large share of the load is never sorted by one task.

    * ``reserve``: ``OK`` for a key's first row, else ``NOT_CALLED``.
    * ``inserted``: 1 for the first row of its ``(key, member)``, else 0.
    * ``ttl_set``: 1 when ``value`` exceeds every earlier value of the key (always for the
      first row), else 0.

    Within a piece a window gives the running maximum; the maximum of all earlier pieces of
    the key comes from a small per-piece table.  A member's first piece comes from a partial
    aggregation per ``(key, member)``.
    """
    # Exact duplicate rows tie on every ordering column; a per-row id settles the tie the same
    # way in every window, so each copy gets one consistent set of flags.
    ordered = rows.withColumn("_ord", F.struct(*order, F.monotonically_increasing_id().alias("_tie")))
    ordered = ordered.withColumn("_chunk", chunk)
    w = Window.partitionBy("key", "_chunk").orderBy("_ord")
    w_pair = Window.partitionBy("key", "_chunk", "member").orderBy("_ord")
    ordered = (ordered
               .withColumn("_rn", F.row_number().over(w))
               .withColumn("_pair_rn", F.row_number().over(w_pair))
               .withColumn("_prev_max", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1))))
    pieces = ordered.groupBy("key", "_chunk").agg(F.max(value).alias("_piece_max"))
    pieces = pieces.withColumn(
        "_carry", F.max("_piece_max").over(
            Window.partitionBy("key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_first_piece", F.row_number().over(Window.partitionBy("key").orderBy("_chunk")) == 1)
    pair_first = ordered.groupBy("key", "member").agg(F.min("_chunk").alias("_pair_chunk"))
    out = (ordered.join(pieces.select("key", "_chunk", "_carry", "_first_piece"), ["key", "_chunk"])
           .join(pair_first, ["key", "member"]))
    prior = F.greatest(F.col("_carry"), F.col("_prev_max"))
    return out.select(
        *[c for c in rows.columns],
        F.when(F.col("_first_piece") & (F.col("_rn") == 1), "OK").otherwise("NOT_CALLED").alias("reserve"),
        F.when((F.col("_chunk") == F.col("_pair_chunk")) & (F.col("_pair_rn") == 1), 1).otherwise(0)
        .cast("bigint").alias("inserted"),
        F.when(prior.isNull() | (F.col(value) > prior), 1).otherwise(0).cast("bigint").alias("ttl_set"),
    )


def outcome_totals(outcomes: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Sets created, members added, duplicates and expiry extensions (optionally per group)."""
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reserve") == "OK").alias("sets_created"),
        F.count_if(F.col("inserted") == 1).alias("members_added"),
        F.count_if(F.col("inserted") == 0).alias("duplicates"),
        F.count_if(F.col("ttl_set") == 1).alias("ttl_extensions"),
    ]
    return outcomes.groupBy(*(group or [])).agg(*aggs)
