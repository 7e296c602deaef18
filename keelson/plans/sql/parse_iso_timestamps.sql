-- ISO-8601 date-time text with a zone read as an instant, fraction cut to milliseconds.
WITH n AS (
  SELECT postback_id, install_time_text AS s,
         regexp_matches(install_time_text,
           '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$') AS ok,
         regexp_extract(install_time_text, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})', 1) AS hm,
         coalesce(nullif(regexp_extract(install_time_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:(\d{2})', 1), ''), '00') AS ss,
         rpad(coalesce(nullif(regexp_extract(install_time_text, '[.,](\d{1,9})(Z|[+-])', 1), ''), '0'), 6, '0') AS frac,
         regexp_extract(install_time_text, '(Z|[+-]\d{2}(:?\d{2})?)$', 1) AS z
  FROM install_postbacks),
z AS (
  SELECT *, CASE WHEN z = 'Z' THEN '+00:00' WHEN length(z) = 3 THEN z || ':00'
                 WHEN length(z) = 5 THEN substr(z, 1, 3) || ':' || substr(z, 4, 2) ELSE z END AS zz
  FROM n)
SELECT postback_id, s AS install_time_text,
       CASE WHEN ok THEN date_trunc('millisecond',
         try_strptime(hm || ':' || ss || '.' || substr(frac, 1, 6) || zz, '%Y-%m-%dT%H:%M:%S.%f%z')) END AS install_time
FROM z
