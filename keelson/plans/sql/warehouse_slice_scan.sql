-- The December slice with each row's age in seconds at 2026-01-01.
SELECT dev_id, advertiser_app_store_id,
       epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00')::BIGINT - floor(epoch("timestamp"))::BIGINT AS seconds_till_now
FROM install_postbacks
WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL
