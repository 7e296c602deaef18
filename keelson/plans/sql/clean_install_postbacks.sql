-- One clean row per postback: earliest received copy, parsed times, normalised country and platform.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY postback_id ORDER BY received_at, "timestamp" NULLS FIRST,
           dev_id NULLS FIRST, advertiser_app_store_id NULLS FIRST, install_time_text NULLS FIRST,
           click_time_local NULLS FIRST, country NULLS FIRST, platform NULLS FIRST, publisher_id NULLS FIRST) AS rn
  FROM install_postbacks),
c AS (SELECT * FROM ranked WHERE rn = 1),
n AS (
  SELECT c.*,
         regexp_matches(install_time_text,
           '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$') AS ok,
         regexp_extract(install_time_text, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})', 1) AS hm,
         coalesce(nullif(regexp_extract(install_time_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:(\d{2})', 1), ''), '00') AS ss,
         rpad(coalesce(nullif(regexp_extract(install_time_text, '[.,](\d{1,9})(Z|[+-])', 1), ''), '0'), 6, '0') AS frac,
         regexp_extract(install_time_text, '(Z|[+-]\d{2}(:?\d{2})?)$', 1) AS z
  FROM c),
z AS (
  SELECT *, CASE WHEN z = 'Z' THEN '+00:00' WHEN length(z) = 3 THEN z || ':00'
                 WHEN length(z) = 5 THEN substr(z, 1, 3) || ':' || substr(z, 4, 2) ELSE z END AS zz
  FROM n)
SELECT z.postback_id, z.dev_id, z.advertiser_app_store_id, z."timestamp",
       lower(regexp_replace(z.platform, '^\s+|\s+$', '', 'g')) AS platform,
       coalesce(cc.alpha2, z.country) AS country_code,
       CASE WHEN ok THEN date_trunc('millisecond',
         try_strptime(hm || ':' || ss || '.' || substr(frac, 1, 6) || zz, '%Y-%m-%dT%H:%M:%S.%f%z')) END AS install_time,
       CASE WHEN regexp_full_match(z.click_time_local, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN try_strptime(z.click_time_local || ' +0900', '%Y-%m-%d %H:%M:%S.%g %z') END AS click_time,
       z.publisher_id, z.received_at
FROM z LEFT JOIN country_codes cc ON upper(z.country) = cc.alpha3
