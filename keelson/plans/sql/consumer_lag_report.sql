-- Per group and log partition: position, log end, lag and distinct unread offsets.
WITH pos AS (
  SELECT group_id, topic, "partition", next_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_seq DESC, next_offset DESC NULLS LAST) AS rn
        FROM offset_commits)
  WHERE rn = 1),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM offs GROUP BY 1, 2),
grid AS (
  SELECT g.group_id, e.topic, e."partition", e.log_end
  FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g JOIN ends e USING (topic))
SELECT grid.group_id, grid.topic, grid."partition", pos.next_offset, grid.log_end,
       grid.log_end - pos.next_offset AS lag,
       CASE WHEN pos.next_offset IS NOT NULL THEN
         (SELECT count(*) FROM offs o WHERE o.topic = grid.topic AND o."partition" = grid."partition"
                                         AND o."offset" >= pos.next_offset) END AS unread
FROM grid LEFT JOIN pos USING (group_id, topic, "partition")
