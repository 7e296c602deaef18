-- Per device key: installs, distinct apps and longest remaining lifetime, 2025-12-08 to 2025-12-22.
SELECT 'sp:1:' || dev_id AS "key",
       count(*) AS n_installs,
       count(DISTINCT advertiser_app_store_id) AS n_apps,
       max(31536000 - (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00')::BIGINT - floor(epoch("timestamp"))::BIGINT)) AS ttl_seconds
FROM install_postbacks
WHERE "timestamp" >= TIMESTAMPTZ '2025-12-08 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-22 00:00:00+00'
  AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL
GROUP BY 1
