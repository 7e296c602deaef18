-- Per store key: members that failed writes still owe, and the lifetime left at 2026-01-02.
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
stored AS (SELECT "key", max(expiry) AS expiry FROM asked WHERE ok GROUP BY 1)
SELECT f."key", list_sort(list(DISTINCT f.member)) AS members,
       any_value(latest.expiry) - epoch(TIMESTAMPTZ '2026-01-02 00:00:00+00')::BIGINT AS ttl_seconds
FROM asked f
JOIN (SELECT "key", max(expiry) AS expiry FROM asked GROUP BY 1) latest USING ("key")
LEFT JOIN stored USING ("key")
WHERE NOT f.ok AND latest.expiry > epoch(TIMESTAMPTZ '2026-01-02 00:00:00+00')
  AND (f.expiry > stored.expiry
       OR NOT EXISTS (SELECT 1 FROM asked o WHERE o.ok AND o."key" = f."key" AND o.member = f.member))
GROUP BY 1
