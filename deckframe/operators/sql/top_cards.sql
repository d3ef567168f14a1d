-- Raw main-zone card names of Commander decks ranked by rows, then copies.
WITH g AS (
  SELECT dc.name, count(*) AS deck_count, CAST(coalesce(sum(dc.qty), 0) AS BIGINT) AS total_copies
  FROM deck_cards dc JOIN decks d ON d.id = dc.deck_id
  WHERE dc.zone = 'main' AND d.format = 'Commander'
  GROUP BY dc.name
)
SELECT CAST(row_number() OVER (ORDER BY deck_count DESC, total_copies DESC, name) AS INTEGER) AS rank,
       name, deck_count, total_copies
FROM g ORDER BY rank LIMIT 20
