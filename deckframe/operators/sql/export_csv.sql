-- Commander decks with their source name, without cards.
SELECT d.id, d.title, d.author, d.url, s.name AS source, d.created_at, d.updated_at
FROM decks d JOIN deck_sources s ON s.id = d.source_id
WHERE d.format = 'Commander'
ORDER BY d.created_at DESC NULLS LAST, d.id
