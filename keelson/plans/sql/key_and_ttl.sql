-- Store key, member and remaining lifetime of every complete install row.
SELECT postback_id, 'sp:1:' || dev_id AS "key", advertiser_app_store_id AS member,
       31536000 - (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00')::BIGINT - floor(epoch("timestamp"))::BIGINT) AS ttl_seconds
FROM install_postbacks
WHERE dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL AND "timestamp" IS NOT NULL
