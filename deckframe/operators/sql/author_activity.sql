-- Decks first stored and distinct commanders they lead, per author and UTC month of created_at.
WITH headers AS (
  SELECT id AS deck_id, author, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM decks WHERE created_at IS NOT NULL
),
counts AS (SELECT author, month, count(*) AS decks FROM headers GROUP BY author, month),
led AS (
  SELECT h.author, h.month, count(DISTINCT c.oracle_id) AS commanders
  FROM headers h JOIN deck_commanders c ON c.deck_id = h.deck_id
  WHERE c.oracle_id IS NOT NULL
  GROUP BY h.author, h.month
)
SELECT c.author, c.month, c.decks, coalesce(l.commanders, 0) AS commanders
FROM counts c LEFT JOIN led l ON l.author IS NOT DISTINCT FROM c.author AND l.month = c.month
