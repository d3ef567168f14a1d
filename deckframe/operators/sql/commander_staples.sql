-- Top 10 cards per commander with at least 5 decks, by decks playing them.
WITH cmd AS (SELECT DISTINCT deck_id, oracle_id AS commander_id FROM deck_commanders),
sizes AS (SELECT commander_id, count(*) AS cmd_decks FROM cmd GROUP BY commander_id HAVING count(*) >= 5),
cards AS (SELECT DISTINCT deck_id, oracle_id AS card_id FROM deck_cards WHERE zone = 'main' AND oracle_id IS NOT NULL),
counts AS (
  SELECT c.commander_id, k.card_id, count(*) AS decks
  FROM cmd c JOIN sizes s USING (commander_id) JOIN cards k USING (deck_id)
  WHERE k.card_id <> c.commander_id
  GROUP BY c.commander_id, k.card_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY commander_id ORDER BY decks DESC, card_id) AS rn FROM counts
)
SELECT r.commander_id, CAST(r.rn AS INTEGER) AS rank, r.card_id, r.decks,
       CAST(r.decks AS DOUBLE) / s.cmd_decks AS share
FROM ranked r JOIN sizes s USING (commander_id) WHERE r.rn <= 10
