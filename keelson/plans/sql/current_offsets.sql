-- Saved position per group and partition: the row with the greatest commit, then offset.
SELECT group_id, topic, "partition", next_offset, commit_seq
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY commit_seq DESC, next_offset DESC NULLS LAST) AS rn
      FROM offset_commits)
WHERE rn = 1 AND next_offset IS NOT NULL
