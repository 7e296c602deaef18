-- Installs per day, app and publisher, and those that were a device's first install of the app.
WITH sent AS (
  SELECT *, row_number() OVER (PARTITION BY postback_id ORDER BY received_at, "timestamp" NULLS FIRST,
           dev_id NULLS FIRST, advertiser_app_store_id NULLS FIRST, install_time_text NULLS FIRST,
           click_time_local NULLS FIRST, country NULLS FIRST, platform NULLS FIRST, publisher_id NULLS FIRST) AS copy
  FROM install_postbacks),
installs AS (
  SELECT * FROM sent
  WHERE copy = 1 AND dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL AND "timestamp" IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dev_id, advertiser_app_store_id ORDER BY "timestamp", postback_id) AS nth
  FROM installs)
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS install_date, advertiser_app_store_id, publisher_id,
       count(*) AS n_installs, count(*) FILTER (WHERE nth = 1) AS n_new_installs,
       count(DISTINCT dev_id) AS n_devices
FROM ranked GROUP BY ALL
