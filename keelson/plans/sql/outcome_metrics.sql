-- The 17 outcome counters of a store run.
WITH a AS (
  SELECT request_id, attempt, call_id,
    error IS NULL AND coalesce(json_valid(reply), false) AND json_type(reply) = 'ARRAY' AS arr,
    json_type(reply, '$[0]') AS t1, json_type(reply, '$[1]') AS t2, json_type(reply, '$[2]') AS t3,
    trim(json_extract_string(reply, '$[0]')) AS s1
  FROM store_replies),
b AS (
  SELECT *, arr AND coalesce(t1 = 'VARCHAR', false) AS res_ok FROM a),
c AS (
  SELECT *, res_ok AND coalesce(t2 IN ('BIGINT', 'UBIGINT'), false) AS ins_ok FROM b),
d AS (
  SELECT *, ins_ok AND coalesce(t3 IN ('BIGINT', 'UBIGINT'), false) AS ttl_ok FROM c),
e AS (
  SELECT d.*, CASE WHEN ins_ok THEN json_extract_string(s.reply, '$[1]')::HUGEINT END AS i2,
              CASE WHEN ttl_ok THEN json_extract_string(s.reply, '$[2]')::HUGEINT END AS i3
  FROM d JOIN store_replies s USING (call_id)),
req AS (
  SELECT request_id, arg_max(ttl_ok, struct_pack(attempt, call_id)) AS ok FROM e GROUP BY 1)
SELECT 'tx.attempt' AS metric, (SELECT count(*) FROM req)::BIGINT AS value
UNION ALL SELECT 'tx.succeeded', (SELECT count(*) FILTER (WHERE ok) FROM req)
UNION ALL SELECT 'tx.failed', (SELECT count(*) FILTER (WHERE NOT ok) FROM req)
UNION ALL SELECT 'result_array.succeeded', count(*) FILTER (WHERE arr) FROM e
UNION ALL SELECT 'result_array.failed', count(*) FILTER (WHERE NOT arr) FROM e
UNION ALL SELECT 'bf_reserve.succeeded', count(*) FILTER (WHERE res_ok AND s1 = 'OK') FROM e
UNION ALL SELECT 'bf_reserve.not_call', count(*) FILTER (WHERE res_ok AND s1 = 'NOT_CALLED') FROM e
UNION ALL SELECT 'bf_reserve.other', count(*) FILTER (WHERE res_ok AND s1 NOT IN ('OK', 'NOT_CALLED')) FROM e
UNION ALL SELECT 'bf_reserve.failed', count(*) FILTER (WHERE arr AND NOT res_ok) FROM e
UNION ALL SELECT 'bf_insert.succeeded', count(*) FILTER (WHERE ins_ok AND i2 = 1) FROM e
UNION ALL SELECT 'bf_insert.dup', count(*) FILTER (WHERE ins_ok AND i2 = 0) FROM e
UNION ALL SELECT 'bf_insert.other', count(*) FILTER (WHERE ins_ok AND i2 NOT IN (0, 1)) FROM e
UNION ALL SELECT 'bf_insert.failed', count(*) FILTER (WHERE res_ok AND NOT ins_ok) FROM e
UNION ALL SELECT 'ttl.succeeded', count(*) FILTER (WHERE ttl_ok AND i3 = 1) FROM e
UNION ALL SELECT 'ttl.bigger_value_set', count(*) FILTER (WHERE ttl_ok AND i3 = 0) FROM e
UNION ALL SELECT 'ttl.other', count(*) FILTER (WHERE ttl_ok AND i3 NOT IN (0, 1)) FROM e
UNION ALL SELECT 'ttl.failed', count(*) FILTER (WHERE ins_ok AND NOT ttl_ok) FROM e
