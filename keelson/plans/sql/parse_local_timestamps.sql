-- yyyy-MM-dd HH:mm:ss.SSS local text read at offset +09:00.
SELECT postback_id, click_time_local,
       CASE WHEN regexp_full_match(click_time_local, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN try_strptime(click_time_local || ' +0900', '%Y-%m-%d %H:%M:%S.%g %z') END AS click_time
FROM install_postbacks
