-- Per app: the ten other apps on most of the same live device keys at 2026-01-01.
WITH rows AS (
  SELECT 'sp:1:' || dev_id AS "key", advertiser_app_store_id AS member, floor(epoch("timestamp"))::BIGINT AS s
  FROM install_postbacks
  WHERE dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
live AS (SELECT "key", max(s) + 31536000 AS expiry FROM rows GROUP BY 1
         HAVING max(s) + 31536000 > epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00')),
held AS (SELECT DISTINCT "key", member FROM rows SEMI JOIN live USING ("key")),
pairs AS (
  SELECT a.member AS app, b.member AS other_app, count(*) AS n_shared
  FROM held a JOIN held b ON a."key" = b."key" AND a.member <> b.member GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app ORDER BY n_shared DESC, other_app)::INTEGER AS rank FROM pairs)
SELECT app, rank, other_app, n_shared, n_shared / (SELECT count(*) FROM held WHERE member = app) AS share
FROM ranked WHERE rank <= 10
