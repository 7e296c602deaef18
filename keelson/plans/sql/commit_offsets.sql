-- Ledger rows that committing the 2025-12-01 12:00 hour appends for group follower-upsert.
SELECT 'follower-upsert' AS group_id, topic, "partition",
       (SELECT max(commit_seq) FROM offset_commits WHERE group_id = 'follower-upsert') + 1 AS commit_seq,
       min("offset") AS from_offset, max("offset") + 1 AS next_offset
FROM log_records
WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 12:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-12-01 13:00:00+00'
GROUP BY 1, 2, 3
