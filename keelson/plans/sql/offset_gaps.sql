-- Partitions of the 2025-12-01 12:00 hour whose first offset misses the saved position.
WITH ranges AS (
  SELECT topic, "partition", min("offset") AS first_offset FROM log_records
  WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 12:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-01 13:00:00+00'
  GROUP BY 1, 2),
pos AS (
  SELECT topic, "partition", next_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_seq DESC, next_offset DESC NULLS LAST) AS rn
        FROM offset_commits WHERE group_id = 'follower-upsert')
  WHERE rn = 1 AND next_offset IS NOT NULL)
SELECT r.topic, r."partition", p.next_offset AS saved_offset, r.first_offset,
       CASE WHEN r.first_offset > p.next_offset THEN 'gap' ELSE 'overlap' END AS kind,
       abs(r.first_offset - p.next_offset) AS distance
FROM ranges r JOIN pos p USING (topic, "partition")
WHERE r.first_offset <> p.next_offset
