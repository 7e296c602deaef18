-- Per (group, topic): partition -> saved position, or -1 for the log's end.
WITH pos AS (
  SELECT group_id, topic, "partition", next_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_seq DESC, next_offset DESC NULLS LAST) AS rn
        FROM offset_commits)
  WHERE rn = 1),
grid AS (
  SELECT g.group_id, g.topic, l."partition"
  FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g
  JOIN (SELECT DISTINCT topic, "partition" FROM log_records) l USING (topic))
SELECT grid.group_id, grid.topic,
       map_from_entries(list({'k': CAST(grid."partition" AS VARCHAR), 'v': coalesce(pos.next_offset, -1)})) AS offsets
FROM grid LEFT JOIN pos USING (group_id, topic, "partition")
GROUP BY 1, 2
