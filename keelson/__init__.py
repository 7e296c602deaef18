"""keelson: reliable log ingestion, keyed upserts and expiring per-key membership sets on Spark.

The package is organised by role:

* ``keelson.sources``   – table readers, the log stream source and the warehouse slice scan.
* ``keelson.functions`` – column expressions (payload decoding, JSON rules, timestamps, keys).
* ``keelson.operators`` – DataFrame -> DataFrame operators (offsets, upserts, Bloom filters,
  membership outcomes, store-call reports, log statistics).
* ``keelson.sinks``     – writers with replace-on-rewrite semantics (Parquet archive, DB-API
  upsert, key-value store publisher).
* ``keelson.streaming`` – the verified micro-batch runner and the streaming jobs built on it.
* ``keelson.plans``     – ready-made jobs and reports over a folder of tables.
"""

__version__ = "0.1.0"
