-- All decks and those first ingested in the 24 hours before 2024-07-01.
SELECT count(*) AS total_decks,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 24 HOUR) AS decks_last_24h
FROM decks
