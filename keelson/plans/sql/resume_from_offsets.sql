-- Log rows at or after group archiver's saved position of their partition.
WITH pos AS (
  SELECT topic, "partition", next_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_seq DESC, next_offset DESC NULLS LAST) AS rn
        FROM offset_commits WHERE group_id = 'archiver')
  WHERE rn = 1 AND next_offset IS NOT NULL)
SELECT l.* FROM log_records l JOIN pos p ON l.topic = p.topic AND l."partition" = p."partition"
WHERE l."offset" >= p.next_offset AND l.topic IN ('tweets', 'tweet_events')
