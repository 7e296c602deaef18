-- Succeeded and failed store requests (success judged on each request's last attempt).
WITH a AS (
  SELECT request_id,
    error IS NULL AND coalesce(json_valid(reply), false) AND json_type(reply) = 'ARRAY'
      AND coalesce(json_type(reply, '$[0]') = 'VARCHAR', false)
      AND coalesce(json_type(reply, '$[1]') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(reply, '$[2]') IN ('BIGINT', 'UBIGINT'), false) AS ok,
    row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, call_id DESC) AS rn
  FROM store_replies)
SELECT count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed
FROM a WHERE rn = 1
