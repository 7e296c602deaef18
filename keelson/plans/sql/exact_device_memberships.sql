-- Distinct (key, member) pairs of keys alive at 2026-01-01, with first and last install.
WITH rows AS (
  SELECT 'sp:1:' || dev_id AS "key", advertiser_app_store_id AS member, "timestamp"
  FROM install_postbacks
  WHERE dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND "timestamp" <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
live AS (
  SELECT "key" FROM rows GROUP BY 1
  HAVING to_timestamp(max(floor(epoch("timestamp")))::BIGINT + 31536000) > TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT "key", member, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM rows WHERE "key" IN (SELECT "key" FROM live)
GROUP BY 1, 2
