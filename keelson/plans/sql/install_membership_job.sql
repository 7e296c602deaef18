-- Per December key: distinct members and expiry (newest install plus 365 days).
SELECT 'sp:1:' || dev_id AS "key", count(DISTINCT advertiser_app_store_id) AS n_members,
       to_timestamp(max(floor(epoch("timestamp")))::BIGINT + 31536000) AS expires_at
FROM install_postbacks
WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL
GROUP BY 1
