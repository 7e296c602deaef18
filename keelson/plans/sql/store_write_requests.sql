-- One store write per December key: sorted distinct members and longest lifetime.
SELECT 'sp:1:' || dev_id AS "key",
       list_sort(list(DISTINCT advertiser_app_store_id)) AS members,
       max(31536000 - (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00')::BIGINT - floor(epoch("timestamp"))::BIGINT)) AS ttl_seconds
FROM install_postbacks
WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL
GROUP BY 1
