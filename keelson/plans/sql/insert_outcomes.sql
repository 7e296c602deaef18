-- Per December row applied in arrival order: set created, member added, expiry extended.
WITH r AS (
  SELECT postback_id, 'sp:1:' || dev_id AS "key", advertiser_app_store_id AS member,
         31536000 - (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00')::BIGINT - floor(epoch("timestamp"))::BIGINT) AS ttl_seconds,
         received_at, "timestamp", dev_id, advertiser_app_store_id
         , row_number() OVER () AS tie
  FROM install_postbacks
  WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL),
p AS (
  SELECT *,
    max(ttl_seconds) OVER (PARTITION BY "key" ORDER BY received_at, postback_id, "timestamp", dev_id, advertiser_app_store_id, tie
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM r),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY "key" ORDER BY received_at, postback_id, "timestamp", dev_id, advertiser_app_store_id, tie) AS rk,
    row_number() OVER (PARTITION BY "key", member ORDER BY received_at, postback_id, "timestamp", dev_id, advertiser_app_store_id, tie) AS rp
  FROM p)
SELECT postback_id, "key", member, ttl_seconds,
       CASE WHEN rk = 1 THEN 'OK' ELSE 'NOT_CALLED' END AS reserve,
       CAST(CASE WHEN rp = 1 THEN 1 ELSE 0 END AS BIGINT) AS inserted,
       CAST(CASE WHEN prev IS NULL OR ttl_seconds > prev THEN 1 ELSE 0 END AS BIGINT) AS ttl_set
FROM o
