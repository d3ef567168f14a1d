-- The ten newest Commander decks with their source name.
SELECT CAST(row_number() OVER (ORDER BY d.created_at DESC NULLS LAST, d.id) AS INTEGER) AS rank,
       d.id, d.title, d.author, d.url, d.source_id, s.name AS source_name, d.created_at
FROM decks d JOIN deck_sources s ON s.id = d.source_id
WHERE d.format = 'Commander'
ORDER BY rank LIMIT 10
