"""A store of membership filters to which each load only adds files.

Layout::

    <root>/layers/commit_seq=<load>/...   the filter layers that a load added
    <root>/keys/...                       versions of a small table: key, expires_at, created_in

A load writes layers for its new members, then a new version of the keys table, which publishes both.
Filters of earlier loads are never written again.  A key whose life has ended leaves the keys table;
if it returns, its layers from before are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.bloom import FILTER_COLUMNS
from keelson.operators.membership import STORE_COLUMNS, build_store, merge_layers, store_keys
from keelson.sinks.batch_folder import BatchFolderSink
from keelson.sinks.versioned import VersionedTable

LAYER_SCHEMA = ("key string, layer int, shard int, shards int, n bigint, m bigint, k int, "
                "words array<bigint>")


class FilterStore:
    """Expiring membership filters in files; see the module description.  One writer is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.layers = BatchFolderSink(spark, f"{root.rstrip('/')}/layers")
        self.keys = VersionedTable(spark, f"{root.rstrip('/')}/keys")

    def read(self) -> DataFrame:
        """The store as a table (see :mod:`keelson.operators.bloom`)."""
        layers = self.layers.read(LAYER_SCHEMA, up_to=self.keys.version() or 0, with_batch=True)
        keys = self.keys.read("key string, expires_at timestamp, created_in int")
        return layers.join(keys, "key").where(F.col("commit_seq") >= F.col("created_in")).select(*STORE_COLUMNS)

    def load(self, rows: DataFrame, as_of, error_rate: float = 0.01) -> int:
        """Add ``(key, member, timestamp)`` rows as the next load; returns its number.

        Keys that have expired at ``as_of`` are dropped first, from the second load on.
        """
        number = (self.keys.version() or 0) + 1
        if number == 1:
            self.layers.write(build_store(rows, error_rate).select(*FILTER_COLUMNS, "expires_at"), number)
            written = self.layers.read(f"{LAYER_SCHEMA}, expires_at timestamp")
            info = store_keys(written.withColumn("created_in", F.lit(number)))
        else:
            # The filters are probed and also give the keys, so they are read from the files once.
            held = self.read().persist()
            added, info = merge_layers(held, rows, as_of, error_rate, number)
            self.layers.write(added, number)
            self.keys.write(info.select("key", "expires_at", "created_in"), number)
            held.unpersist()
            return number
        return self.keys.write(info.select("key", "expires_at", "created_in"), number)
