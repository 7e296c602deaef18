-- Per key: newest install (fraction dropped) plus 365 days, and whether alive at 2026-01-01.
SELECT "key", expires_at, expires_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' AS alive
FROM (SELECT 'sp:1:' || dev_id AS "key",
             to_timestamp(max(floor(epoch("timestamp")))::BIGINT + 31536000) AS expires_at
      FROM install_postbacks
      WHERE dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL AND "timestamp" IS NOT NULL
        AND "timestamp" <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
      GROUP BY 1)
