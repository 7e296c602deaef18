-- Whole-second boundaries crossed from each install to 2026-01-01.
SELECT postback_id, "timestamp",
       epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00')::BIGINT - floor(epoch("timestamp"))::BIGINT AS age_seconds
FROM install_postbacks
