-- November then December into one store: members over both, expiry, and the creating load.
WITH r AS (
  SELECT 'sp:1:' || dev_id AS "key", advertiser_app_store_id AS member, "timestamp",
         CASE WHEN "timestamp" < TIMESTAMPTZ '2025-12-01 00:00:00+00' THEN 1 ELSE 2 END AS load_no
  FROM install_postbacks
  WHERE "timestamp" >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL)
SELECT "key", count(DISTINCT member) AS n_members,
       to_timestamp(max(floor(epoch("timestamp")))::BIGINT + 31536000) AS expires_at,
       CAST(min(load_no) AS INTEGER) AS created_in
FROM r GROUP BY 1
