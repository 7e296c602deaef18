-- Each partition's deciding ledger row (tombstones dropped).
SELECT group_id, topic, "partition", commit_seq, from_offset, next_offset, committed_at
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY commit_seq DESC, next_offset DESC NULLS LAST, committed_at ASC) AS rn
      FROM (SELECT DISTINCT * FROM offset_commits))
WHERE rn = 1 AND next_offset IS NOT NULL
