-- Decks never fetched or fetched more than 7 days before 2024-07-01.
SELECT id, source_id, source_deck_id, fetched_at,
       CASE WHEN fetched_at IS NULL THEN 'never' ELSE 'stale' END AS reason
FROM decks
WHERE fetched_at IS NULL OR fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 7 DAY
