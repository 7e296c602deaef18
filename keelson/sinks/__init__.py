"""Writers: the offset ledger, versioned tables, the Parquet archive, the DB-API upsert sink
and the key-value store publisher."""
