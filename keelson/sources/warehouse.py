"""The install slice read from a relational warehouse over JDBC.

The time and null filters go into the remote query (a ``dbtable`` subquery), so only the
slice leaves the warehouse, and the read is split into ``num_partitions`` parallel range
queries on a numeric or time ``partition_column``.  For a table already unloaded to Parquet,
use :func:`keelson.operators.installs.warehouse_slice`, whose filters reach the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from keelson.functions.installs import to_utc

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def read_install_slice_jdbc(spark: SparkSession, url: str, table: str, start, end,
                            num_partitions: int = 16, options: dict[str, str] | None = None,
                            ts: str = "timestamp") -> DataFrame:
    """``dev_id, advertiser_app_store_id, timestamp`` of ``[start, end)`` with both ids present.

    ``options`` carries the driver, user and password; they are passed to Spark and never
    logged.  The bounds of the range split are the slice's own bounds.
    """
    lo = to_utc(start).strftime("%Y-%m-%d %H:%M:%S")
    hi = to_utc(end).strftime("%Y-%m-%d %H:%M:%S")
    query = (f"(SELECT dev_id, advertiser_app_store_id, {_ident(ts)} AS ts FROM {_ident(table)} "
             f"WHERE {_ident(ts)} >= TIMESTAMP '{lo}' AND {_ident(ts)} < TIMESTAMP '{hi}' "
             f"AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL) AS install_slice")
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", query)
              .option("partitionColumn", "ts").option("lowerBound", lo).option("upperBound", hi)
              .option("numPartitions", str(num_partitions)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().withColumnRenamed("ts", "timestamp")
