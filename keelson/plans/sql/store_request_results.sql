-- Per store request: its last attempt's values, attempts, success and total time.
WITH a AS (
  SELECT *,
    error IS NULL AND coalesce(json_valid(reply), false) AND json_type(reply) = 'ARRAY'
      AND coalesce(json_type(reply, '$[0]') = 'VARCHAR', false)
      AND coalesce(json_type(reply, '$[1]') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(reply, '$[1]') AS HUGEINT) <= 9223372036854775807, false)
      AND coalesce(json_type(reply, '$[2]') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(reply, '$[2]') AS HUGEINT) <= 9223372036854775807, false) AS ok,
    row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, call_id DESC) AS rn
  FROM store_replies)
SELECT request_id,
       max("key") FILTER (WHERE rn = 1) AS "key", max(member) FILTER (WHERE rn = 1) AS member,
       max(ttl_seconds) FILTER (WHERE rn = 1) AS ttl_seconds, count(*) AS attempts,
       bool_or(ok) FILTER (WHERE rn = 1) AS ok, sum(elapsed_ms)::BIGINT AS elapsed_ms,
       max(error) FILTER (WHERE rn = 1) AS last_error
FROM a GROUP BY request_id
