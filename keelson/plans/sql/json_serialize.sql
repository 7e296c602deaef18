-- Target rows as compact JSON without null properties.
SELECT id, CASE WHEN follower_cnt IS NULL THEN '{"id":' || id || '}'
                ELSE '{"id":' || id || ',"follower_cnt":' || follower_cnt || '}' END AS json
FROM follower_counts
