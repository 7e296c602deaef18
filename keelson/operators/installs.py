"""Operators over install facts (the warehouse table of app install attributions).

All of them are plain ``DataFrame -> DataFrame`` functions.  Filters are written against the
raw columns so that Spark pushes them into the Parquet scan, and per-device aggregates are
partial aggregations, so a shared device id that holds a large share of all rows is combined
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.installs import (
    KEY_PREFIX,
    RETENTION_SECONDS,
    age_seconds,
    has_keys,
    in_range,
    instant,
    store_key,
    ttl_seconds,
)
from keelson.functions.timestamps import parse_iso_timestamp, parse_local_timestamp
from keelson.sources.tables import join_small

DEV, APP, TS = "dev_id", "advertiser_app_store_id", "timestamp"


def require_keys(installs: DataFrame, keys=(DEV, APP)) -> DataFrame:
    """Drop rows where any key column is null; empty strings and spaces pass."""
    return installs.where(has_keys(*[F.col(k) for k in keys]))


def time_range_filter(installs: DataFrame, start, end, ts: str = TS) -> DataFrame:
    """Keep ``start <= ts < end``; a row exactly at ``end`` belongs to the next range."""
    return installs.where(in_range(F.col(ts), start, end))


def warehouse_slice(installs: DataFrame, start, end, as_of) -> DataFrame:
    """The install facts of a time slice with each row's age in seconds at ``as_of``.

    The time and null filters are applied directly to the scanned columns, so they appear
    as ``PushedFilters`` of the Parquet scan and row groups outside the slice are skipped.
    """
    rows = require_keys(time_range_filter(installs, start, end))
    return rows.select(DEV, APP, age_seconds(F.col(TS), as_of).alias("seconds_till_now"))


def event_ages(installs: DataFrame, as_of) -> DataFrame:
    """Per install: its time and whole-second age at ``as_of``."""
    return installs.select("postback_id", TS, age_seconds(F.col(TS), as_of).alias("age_seconds"))


def key_and_ttl(installs: DataFrame, as_of, prefix: str = KEY_PREFIX,
                retention: int = RETENTION_SECONDS) -> DataFrame:
    """Per install: store key, member and remaining lifetime (may be zero or negative)."""
    rows = require_keys(installs, (DEV, APP, TS))
    return rows.select(
        "postback_id",
        store_key(F.col(DEV), prefix).alias("key"),
        F.col(APP).alias("member"),
        ttl_seconds(F.col(TS), as_of, retention).alias("ttl_seconds"),
    )


def keyed_rows(installs: DataFrame, start=None, end=None, prefix: str = KEY_PREFIX) -> DataFrame:
    """Rows with both ids, optionally inside ``[start, end)``, with ``key`` and ``member``."""
    rows = installs if start is None else time_range_filter(installs, start, end)
    rows = require_keys(rows)
    return rows.withColumn("key", store_key(F.col(DEV), prefix)).withColumn("member", F.col(APP))


def device_app_summary(installs: DataFrame, start, end, as_of, prefix: str = KEY_PREFIX,
                       retention: int = RETENTION_SECONDS) -> DataFrame:
    """Per key: installs (duplicates included), distinct apps and the longest remaining life.

    Rows are first reduced to ``(key, member)`` pairs (a partial aggregation, so a shared
    device id is combined map-side), then rolled up per key; no distinct-expansion is needed.
    """
    rows = keyed_rows(installs, start, end, prefix)
    pairs = rows.groupBy("key", "member").agg(
        F.count(F.lit(1)).alias("_n"), F.max(ttl_seconds(F.col(TS), as_of, retention)).alias("_ttl"))
    return pairs.groupBy("key").agg(
        F.sum("_n").alias("n_installs"),
        F.count(F.lit(1)).alias("n_apps"),
        F.max("_ttl").alias("ttl_seconds"),
    )


def store_write_requests(installs: DataFrame, start, end, as_of, prefix: str = KEY_PREFIX,
                         retention: int = RETENTION_SECONDS) -> DataFrame:
    """One store write per key: its distinct members (sorted by code point) and longest TTL.

    Rows are first reduced to distinct ``(key, member)`` pairs with their longest TTL, which
    spreads a hot key over many tasks; only the pairs of one key meet in the final step.
    """
    rows = keyed_rows(installs, start, end, prefix)
    pairs = rows.groupBy("key", "member").agg(
        F.max(ttl_seconds(F.col(TS), as_of, retention)).alias("ttl_seconds"))
    return pairs.groupBy("key").agg(
        F.array_sort(F.collect_list("member")).alias("members"),
        F.max("ttl_seconds").alias("ttl_seconds"),
    )


def late_installs(installs: DataFrame, start, end, load_time, prefix: str = KEY_PREFIX) -> DataFrame:
    """Rows of an already loaded slice that reached the warehouse at or after the load."""
    rows = keyed_rows(installs, start, end, prefix).where(F.col("received_at") >= instant(load_time))
    return rows.select("postback_id", "key", "member", TS, "received_at")


def key_expiry(installs: DataFrame, as_of, prefix: str = KEY_PREFIX,
               retention: int = RETENTION_SECONDS) -> DataFrame:
    """Per key: newest install (fraction dropped) plus the retention, and whether it is alive.

    An expiry only ever lengthens, so it is the maximum over the key's installs up to
    ``as_of``.  A key whose installs are all older than the retention is not alive.
    """
    rows = require_keys(installs, (DEV, APP, TS)).where(F.col(TS) <= instant(as_of))
    per_key = rows.groupBy(store_key(F.col(DEV), prefix).alias("key")).agg(
        F.max(F.unix_seconds(F.col(TS))).alias("_last_s"))
    expires = F.timestamp_seconds(F.col("_last_s") + F.lit(retention))
    return per_key.select("key", expires.alias("expires_at"),
                          (expires > instant(as_of)).alias("alive"))


def exact_memberships(installs: DataFrame, as_of, prefix: str = KEY_PREFIX,
                      retention: int = RETENTION_SECONDS) -> DataFrame:
    """Distinct ``(key, member)`` pairs of every key alive at ``as_of``, with first/last seen."""
    rows = require_keys(installs, (DEV, APP, TS)).where(F.col(TS) <= instant(as_of))
    pairs = rows.groupBy(store_key(F.col(DEV), prefix).alias("key"), F.col(APP).alias("member")).agg(
        F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"))
    live_keys = (
        pairs.groupBy("key").agg(F.max(F.unix_seconds("last_seen")).alias("_last_s"))
        .where(F.timestamp_seconds(F.col("_last_s") + F.lit(retention)) > instant(as_of))
        .select("key")
    )
    return pairs.join(live_keys, "key", "left_semi")


def hot_device_keys(installs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` device ids by install rows, ties by id in code-point order, ranked 1..top.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its best ``top``), so
    only ``top`` rows per task reach the final merge.
    """
    pairs = installs.where(F.col(DEV).isNotNull()).groupBy(DEV, APP).agg(F.count(F.lit(1)).alias("_n"))
    per_dev = pairs.groupBy(DEV).agg(F.sum("_n").alias("n_installs"), F.count(APP).alias("n_apps"))
    best = per_dev.orderBy(F.col("n_installs").desc(), F.col(DEV).asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("n_installs").desc(), F.col(DEV).asc()))
    return best.select(rank.alias("rank"), DEV, "n_installs", "n_apps")


def normalize_country_codes(installs: DataFrame, codes: DataFrame, country: str = "country") -> DataFrame:
    """Add ``country_code``: the alpha-2 code when the upper-cased value is a known alpha-3.

    Other values (alpha-2 codes, junk, values with spaces) come back exactly as given and null
    stays null.  The code table is a fixed catalog; it is broadcast after its size is checked.
    """
    catalog = codes.select(F.col("alpha3").alias("_alpha3"), F.col("alpha2").alias("_alpha2"))
    joined = join_small(installs.withColumn("_alpha3", F.upper(F.col(country))), catalog,
                        "_alpha3", "left")
    return joined.withColumn("country_code", F.coalesce(F.col("_alpha2"), F.col(country))).drop(
        "_alpha3", "_alpha2")


def first_postbacks(installs: DataFrame) -> DataFrame:
    """One row per postback id.

    Re-sent and repeated rows collapse to the earliest ``received_at``; remaining ties go to
    the least row by its other columns, nulls first.  The choice is a partial ``min`` over a
    struct, so a postback sent many times is reduced before the shuffle.
    """
    order = ["received_at", TS, DEV, APP, "install_time_text", "click_time_local", "country",
             "platform", "publisher_id"]
    return installs.groupBy("postback_id").agg(F.min(F.struct(*order)).alias("_r")).select(
        "postback_id", "_r.*")


def publisher_credit(installs: DataFrame) -> DataFrame:
    """Per UTC day, app and publisher: installs, devices, and installs that were a device's first of the app.

    Organic installs have a null publisher.  Rows are counted per device, app, day and publisher before
    the first install of each pair is sought, so a device id that many phones share is spread by
    its apps and brings few rows to each.
    """
    rows = require_keys(first_postbacks(installs), (DEV, APP, TS))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(TS) / 86400).cast("int")).alias("install_date")
    group = ["install_date", APP, "publisher_id"]
    counted = rows.select(DEV, APP, "publisher_id", day, F.struct(TS, "postback_id").alias("_at")).groupBy(
        DEV, *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    is_new = F.col("_first") == F.min("_first").over(Window.partitionBy(DEV, APP))
    return counted.withColumn("_new", is_new).groupBy(*group).agg(
        F.sum("_n").alias("n_installs"), F.count_if("_new").alias("n_new_installs"),
        F.count(F.lit(1)).alias("n_devices"))


def clean_install_postbacks(installs: DataFrame, codes: DataFrame, click_zone: str = "+09:00") -> DataFrame:
    """One clean row per postback id, with parsed times and normalised country and platform.

    See :func:`first_postbacks` for the row that is taken.
    """
    with_codes = normalize_country_codes(first_postbacks(installs), codes)
    platform = F.lower(F.regexp_replace(F.col("platform"), r"^\s+|\s+$", ""))
    return with_codes.select(
        "postback_id", DEV, APP, TS,
        platform.alias("platform"),
        "country_code",
        parse_iso_timestamp(F.col("install_time_text")).alias("install_time"),
        parse_local_timestamp(F.col("click_time_local"), click_zone).alias("click_time"),
        "publisher_id", "received_at",
    )


def arrival_delay(installs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC install day: rows, late rows (over an hour), and arrival delay percentiles.

    The delay is ``received_at - timestamp`` in whole seconds.  Percentiles are approximate
    (a bounded sketch per task, merged), so a day with a huge share of the rows is no burden.
    """
    rows = installs.where(F.col(TS).isNotNull())
    delay = (F.unix_seconds("received_at") - F.unix_seconds(TS)).alias("_delay")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(TS) / 86400).cast("int")).alias("install_date")
    q = F.percentile_approx("_delay", [0.5, 0.95, 0.99], accuracy)
    per_day = rows.select(day, delay).groupBy("install_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_delay") > 3600).alias("late_rows"),
        F.max("_delay").alias("max_delay_s"), q.alias("_q"))
    return per_day.select("install_date", "n_rows", "late_rows",
                          *[F.col("_q")[i].alias(f"p{p}_delay_s") for i, p in enumerate((50, 95, 99))],
                          "max_delay_s")
