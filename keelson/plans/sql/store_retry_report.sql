-- Per store key: requests, retried requests, requests failed in the end, error classes hit.
WITH a AS (
  SELECT *,
    error IS NULL AND coalesce(json_valid(reply), false) AND json_type(reply) = 'ARRAY'
      AND coalesce(json_type(reply, '$[0]') = 'VARCHAR', false)
      AND coalesce(json_type(reply, '$[1]') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(reply, '$[1]') AS HUGEINT) <= 9223372036854775807, false)
      AND coalesce(json_type(reply, '$[2]') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(reply, '$[2]') AS HUGEINT) <= 9223372036854775807, false) AS ok
  FROM store_replies),
req AS (
  SELECT request_id, arg_max("key", struct_pack(attempt, call_id)) AS "key", count(*) AS attempts,
         arg_max(ok, struct_pack(attempt, call_id)) AS ok
  FROM a GROUP BY 1),
per_key AS (
  SELECT "key", count(*) AS requests, count(*) FILTER (WHERE attempts > 1) AS retried,
         count(*) FILTER (WHERE NOT ok) AS failed
  FROM req GROUP BY 1),
classes AS (
  SELECT "key", list_sort(list(DISTINCT CASE WHEN error IS NOT NULL THEN split_part(error, ':', 1)
                                             ELSE 'bad_reply' END)) AS error_classes
  FROM a WHERE NOT ok GROUP BY 1)
SELECT p."key", p.requests, p.retried, p.failed, coalesce(c.error_classes, []::VARCHAR[]) AS error_classes
FROM per_key p LEFT JOIN classes c USING ("key")
