-- Saved partitions of group follower-upsert with no record in the 2025-12-01 12:00 hour.
WITH batch AS (
  SELECT DISTINCT topic, "partition" FROM log_records
  WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 12:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-01 13:00:00+00'),
pos AS (
  SELECT topic, "partition", next_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_seq DESC, next_offset DESC NULLS LAST) AS rn
        FROM offset_commits WHERE group_id = 'follower-upsert')
  WHERE rn = 1 AND next_offset IS NOT NULL)
SELECT p.topic, p."partition", p.next_offset AS saved_offset
FROM pos p
WHERE p.topic IN (SELECT topic FROM batch)
  AND NOT EXISTS (SELECT 1 FROM batch b WHERE b.topic = p.topic AND b."partition" = p."partition")
