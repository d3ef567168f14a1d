-- Resolved main-zone cards of Commander decks ranked by distinct decks.
WITH g AS (
  SELECT dc.oracle_id, count(DISTINCT dc.deck_id) AS distinct_decks, count(*) AS rows,
         CAST(coalesce(sum(dc.qty), 0) AS BIGINT) AS total_copies
  FROM deck_cards dc JOIN decks d ON d.id = dc.deck_id
  WHERE dc.zone = 'main' AND dc.oracle_id IS NOT NULL AND d.format = 'Commander'
  GROUP BY dc.oracle_id
)
SELECT CAST(row_number() OVER (ORDER BY distinct_decks DESC, total_copies DESC, oracle_id) AS INTEGER) AS rank,
       oracle_id, distinct_decks, rows, total_copies
FROM g ORDER BY rank LIMIT 20
