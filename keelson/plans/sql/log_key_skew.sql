-- Per topic, the ten message keys with the most distinct records and their share.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM log_records),
per AS (SELECT topic, "key", count(*) AS n_records FROM recs GROUP BY 1, 2),
ranked AS (
  SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY n_records DESC, "key" ASC NULLS FIRST) AS INTEGER) AS "rank",
         "key", n_records, n_records / sum(n_records) OVER (PARTITION BY topic) AS share
  FROM per)
SELECT * FROM ranked WHERE "rank" <= 10
