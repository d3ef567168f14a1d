-- The ten latest runs of the run log.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       source_name, operation, status, decks_processed, cards_processed, errors_count,
       duration_seconds, message, created_at
FROM ingestion_logs ORDER BY rank LIMIT 10
