-- Per key: expected apps that the store lacks, apps that it has too many, and both expiries.
WITH a AS (
  SELECT *,
    error IS NULL AND coalesce(json_valid(reply), false) AND json_type(reply) = 'ARRAY'
      AND coalesce(json_type(reply, '$[0]') = 'VARCHAR', false)
      AND coalesce(json_type(reply, '$[1]') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(reply, '$[1]') AS HUGEINT) <= 9223372036854775807, false)
      AND coalesce(json_type(reply, '$[2]') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(reply, '$[2]') AS HUGEINT) <= 9223372036854775807, false) AS ok,
    row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, call_id DESC) AS rn
  FROM store_replies),
asked AS (
  SELECT "key", member, ok, floor(epoch(sent_at))::BIGINT + ttl_seconds AS expiry FROM a WHERE rn = 1),
stored AS (SELECT "key", max(expiry) AS expiry FROM asked WHERE ok GROUP BY 1),
rows AS (
  SELECT 'sp:1:' || dev_id AS "key", advertiser_app_store_id AS member, floor(epoch("timestamp"))::BIGINT AS s
  FROM install_postbacks
  WHERE dev_id IS NOT NULL AND advertiser_app_store_id IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-01-02 00:00:00+00'),
live AS (SELECT "key", max(s) + 31536000 AS expiry FROM rows GROUP BY 1
         HAVING max(s) + 31536000 > epoch(TIMESTAMPTZ '2026-01-02 00:00:00+00')),
pairs AS (
  SELECT coalesce(e."key", s."key") AS "key", e.member AS wanted, s.member AS held
  FROM (SELECT DISTINCT "key", member FROM rows SEMI JOIN live USING ("key")) e
  FULL JOIN (SELECT DISTINCT asked."key", member FROM asked JOIN stored USING ("key")
             WHERE ok AND stored.expiry > epoch(TIMESTAMPTZ '2026-01-02 00:00:00+00')) s
  ON e."key" = s."key" AND e.member = s.member)
SELECT p."key", count(wanted) AS n_expected,
       coalesce(list_sort(list(wanted) FILTER (WHERE held IS NULL)), []) AS missing,
       count(*) FILTER (WHERE wanted IS NULL) AS n_unexpected,
       to_timestamp(any_value(live.expiry)) AS expires_at,
       to_timestamp(any_value(stored.expiry) FILTER (
         WHERE stored.expiry > epoch(TIMESTAMPTZ '2026-01-02 00:00:00+00'))) AS stored_expires_at
FROM pairs p LEFT JOIN live ON live."key" = p."key" LEFT JOIN stored ON stored."key" = p."key"
GROUP BY 1
