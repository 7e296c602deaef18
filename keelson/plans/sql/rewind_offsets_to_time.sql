-- Per log partition: where group follower-upsert reads again from 2025-11-25 on.
WITH saved AS (SELECT group_id, topic, "partition", next_offset, commit_seq
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY commit_seq DESC, next_offset DESC NULLS LAST) AS rn
      FROM offset_commits)
WHERE rn = 1 AND next_offset IS NOT NULL
),
log AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records
  WHERE topic IN (SELECT topic FROM offset_commits WHERE group_id = 'follower-upsert')),
moved AS (
  SELECT l.topic, l."partition", any_value(s.next_offset) AS previous_offset,
         coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-11-25 00:00:00+00'),
                  max("offset") + 1) AS first_offset
  FROM log l LEFT JOIN saved s
    ON s.group_id = 'follower-upsert' AND s.topic = l.topic AND s."partition" = l."partition"
  GROUP BY 1, 2)
SELECT topic, "partition",
       (SELECT max(commit_seq) + 1 FROM offset_commits WHERE group_id = 'follower-upsert') AS commit_seq,
       previous_offset, least(first_offset, coalesce(previous_offset, first_offset)) AS next_offset,
       CASE WHEN previous_offset IS NOT NULL THEN
         (SELECT count(DISTINCT "offset") FROM log l
          WHERE l.topic = m.topic AND l."partition" = m."partition"
            AND l."offset" >= least(m.first_offset, m.previous_offset) AND l."offset" < m.previous_offset) END AS n_replayed
FROM moved m
