-- Per log partition: rows, distinct offsets, redelivered copies and holes.
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_offsets,
       count(*) - count(DISTINCT "offset") AS n_redelivered,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_holes
FROM log_records GROUP BY 1, 2
