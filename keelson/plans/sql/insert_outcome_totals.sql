-- Totals of the December load's per-row outcomes.
WITH r AS (
  SELECT 'sp:1:' || dev_id AS "key", advertiser_app_store_id AS member,
         floor(epoch("timestamp"))::BIGINT AS ts_s, received_at, postback_id, "timestamp", dev_id, advertiser_app_store_id
         , row_number() OVER () AS tie
  FROM install_postbacks
  WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL),
p AS (
  SELECT *,
    max(ts_s) OVER (PARTITION BY "key" ORDER BY received_at, postback_id, "timestamp", dev_id, advertiser_app_store_id, tie
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM r),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY "key" ORDER BY received_at, postback_id, "timestamp", dev_id, advertiser_app_store_id, tie) AS rk,
    row_number() OVER (PARTITION BY "key", member ORDER BY received_at, postback_id, "timestamp", dev_id, advertiser_app_store_id, tie) AS rp
  FROM p)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE rk = 1) AS sets_created,
       count(*) FILTER (WHERE rp = 1) AS members_added, count(*) FILTER (WHERE rp > 1) AS duplicates,
       count(*) FILTER (WHERE prev IS NULL OR ts_s > prev) AS ttl_extensions
FROM o
