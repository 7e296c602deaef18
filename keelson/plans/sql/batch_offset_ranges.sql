-- Least and greatest offset per log partition.
SELECT topic, "partition", min("offset") AS from_offset, max("offset") AS to_offset
FROM log_records GROUP BY 1, 2
