-- Install rows with both ids present.
SELECT postback_id, dev_id, advertiser_app_store_id, "timestamp"
FROM install_postbacks
WHERE dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL
