-- Per consumer group and UTC day: commits, partitions touched, offsets committed, resets.
WITH r AS (SELECT DISTINCT * FROM offset_commits)
SELECT group_id, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS commit_date,
       count(DISTINCT commit_seq) AS commits,
       count(DISTINCT CASE WHEN next_offset IS NOT NULL THEN topic || '/' || "partition" END) AS partitions,
       CAST(sum(CASE WHEN next_offset IS NOT NULL THEN next_offset - from_offset END) AS BIGINT) AS offsets_committed,
       count(*) FILTER (WHERE next_offset IS NULL) AS tombstones
FROM r GROUP BY 1, 2
