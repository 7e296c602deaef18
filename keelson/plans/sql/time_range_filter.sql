-- Install rows with 2025-12-08 <= timestamp < 2025-12-15.
SELECT postback_id, dev_id, advertiser_app_store_id, "timestamp"
FROM install_postbacks
WHERE "timestamp" >= TIMESTAMPTZ '2025-12-08 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-15 00:00:00+00'
