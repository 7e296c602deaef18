"""Ready-made install reports over a folder of tables (``<root>/<table>.parquet``).

Each function takes ``(spark, root)`` plus keyword parameters whose defaults are the
production settings of the report, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.timestamps import parse_iso_timestamp, parse_local_timestamp
from keelson.operators import installs as ops
from keelson.session import new_run_dir
from keelson.sinks.versioned import VersionedTable
from keelson.sources.tables import read_table

INSTALLS = "install_postbacks"


def _installs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INSTALLS)


def device_app_summary(spark: SparkSession, root: str, start="2025-12-08 00:00:00",
                       end="2025-12-22 00:00:00", as_of="2026-01-01 00:00:00") -> DataFrame:
    """Per device key in ``[start, end)``: installs, distinct apps and remaining lifetime."""
    return ops.device_app_summary(_installs(spark, root), start, end, as_of)


def parse_iso_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Per install: the install time from its ISO text with a zone, cut to milliseconds; else null."""
    df = _installs(spark, root)
    return df.select("postback_id", "install_time_text",
                     parse_iso_timestamp(F.col("install_time_text")).alias("install_time"))


def parse_local_timestamps(spark: SparkSession, root: str, zone: str = "+09:00") -> DataFrame:
    """Per install: the click time from ``yyyy-MM-dd HH:mm:ss.SSS`` text read in ``zone``; else null."""
    df = _installs(spark, root)
    return df.select("postback_id", "click_time_local",
                     parse_local_timestamp(F.col("click_time_local"), zone).alias("click_time"))


def normalize_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per install: the alpha-2 code of a known alpha-3 country (any case); other values unchanged."""
    df = _installs(spark, root).select("postback_id", "country")
    return ops.normalize_country_codes(df, read_table(spark, root, "country_codes")).select(
        "postback_id", "country", "country_code")


def event_age_seconds(spark: SparkSession, root: str, as_of="2026-01-01 00:00:00") -> DataFrame:
    """Per install: whole-second boundaries crossed from its time to ``as_of``."""
    return ops.event_ages(_installs(spark, root), as_of)


def key_and_ttl(spark: SparkSession, root: str, as_of="2026-01-01 00:00:00") -> DataFrame:
    """Per complete install: store key, member and remaining lifetime at ``as_of``."""
    return ops.key_and_ttl(_installs(spark, root), as_of)


def late_install_reload(spark: SparkSession, root: str, start="2025-12-01 00:00:00",
                        end="2026-01-01 00:00:00", load_time="2026-01-01 06:00:00") -> DataFrame:
    """Installs of a loaded slice that arrived at or after the load, to be loaded again."""
    return ops.late_installs(_installs(spark, root), start, end, load_time)


def hot_device_keys(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` device ids by install rows, with their distinct apps."""
    return ops.hot_device_keys(_installs(spark, root), top)


def store_write_requests(spark: SparkSession, root: str, start="2025-12-01 00:00:00",
                         end="2026-01-01 00:00:00", as_of="2026-01-01 00:00:00") -> DataFrame:
    """One store write per device key of a slice: sorted distinct apps and longest lifetime."""
    return ops.store_write_requests(_installs(spark, root), start, end, as_of)


def require_keys(spark: SparkSession, root: str) -> DataFrame:
    """Install rows with both a device id and an app id (empty strings pass)."""
    return ops.require_keys(_installs(spark, root)).select(
        "postback_id", "dev_id", "advertiser_app_store_id", "timestamp")


def time_range_filter(spark: SparkSession, root: str, start="2025-12-08 00:00:00",
                      end="2025-12-15 00:00:00") -> DataFrame:
    """Install rows with ``start <= timestamp < end``."""
    return ops.time_range_filter(_installs(spark, root), start, end).select(
        "postback_id", "dev_id", "advertiser_app_store_id", "timestamp")


def warehouse_slice_scan(spark: SparkSession, root: str, start="2025-12-01 00:00:00",
                         end="2026-01-01 00:00:00", as_of="2026-01-01 00:00:00") -> DataFrame:
    """The install slice as the membership job reads it; the filters reach the Parquet scan."""
    return ops.warehouse_slice(_installs(spark, root), start, end, as_of)


def key_expiry(spark: SparkSession, root: str, as_of="2026-01-01 00:00:00") -> DataFrame:
    """Per device key: expiry (newest install plus the retention) and whether it is alive."""
    return ops.key_expiry(_installs(spark, root), as_of)


def exact_device_memberships(spark: SparkSession, root: str, as_of="2026-01-01 00:00:00") -> DataFrame:
    """Distinct apps of every live device key, with first and last install."""
    return ops.exact_memberships(_installs(spark, root), as_of)


def clean_install_postbacks(spark: SparkSession, root: str, output: str | None = None,
                            click_zone: str = "+09:00") -> DataFrame:
    """Write the cleaned install table as a new version of ``output`` and read it back.

    A rerun publishes a new version that replaces the earlier one for readers; no earlier
    output is deleted or rewritten in place.
    """
    table = VersionedTable(spark, output or new_run_dir(spark, "clean_install_postbacks"))
    clean = ops.clean_install_postbacks(_installs(spark, root), read_table(spark, root, "country_codes"),
                                        click_zone)
    table.write(clean)
    return table.read()


__all__ = [
    "device_app_summary", "parse_iso_timestamps", "parse_local_timestamps",
    "normalize_country_codes", "event_age_seconds", "key_and_ttl", "late_install_reload",
    "hot_device_keys", "store_write_requests", "require_keys", "time_range_filter",
    "warehouse_slice_scan", "key_expiry", "exact_device_memberships", "clean_install_postbacks",
    "install_arrival_delay", "publisher_credit_report",
]


def install_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per install day: rows, rows arriving over an hour late, and delay percentiles."""
    return ops.arrival_delay(_installs(spark, root))


def publisher_credit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, app and publisher: installs, first installs to pay for, and devices."""
    return ops.publisher_credit(_installs(spark, root))
