-- Failed store calls per error class and attempt, with the requests that finally succeeded.
WITH a AS (
  SELECT *,
    error IS NULL AND coalesce(json_valid(reply), false) AND json_type(reply) = 'ARRAY'
      AND coalesce(json_type(reply, '$[0]') = 'VARCHAR', false)
      AND coalesce(json_type(reply, '$[1]') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(reply, '$[1]') AS HUGEINT) <= 9223372036854775807, false)
      AND coalesce(json_type(reply, '$[2]') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(reply, '$[2]') AS HUGEINT) <= 9223372036854775807, false) AS ok
  FROM store_replies),
final AS (
  SELECT request_id, arg_max(ok, struct_pack(attempt, call_id)) AS final_ok FROM a GROUP BY 1)
SELECT CASE WHEN error IS NOT NULL THEN split_part(error, ':', 1) ELSE 'bad_reply' END AS error_class,
       attempt, count(*) AS calls, count(DISTINCT request_id) AS requests,
       count(DISTINCT CASE WHEN final_ok THEN request_id END) AS recovered
FROM a JOIN final USING (request_id)
WHERE NOT ok
GROUP BY 1, 2
