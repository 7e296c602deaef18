-- December installs that arrived after the load at 2026-01-01 06:00.
SELECT postback_id, 'sp:1:' || dev_id AS "key", advertiser_app_store_id AS member, "timestamp", received_at
FROM install_postbacks
WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL
  AND received_at >= TIMESTAMPTZ '2026-01-01 06:00:00+00'
