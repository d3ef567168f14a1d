-- Top 10 cards per commander (at least 5 decks; pairs in at least 3 decks) by lift of the card's
-- play rate in the commander's decks over its rate in all decks with resolved main-zone cards.
WITH cards AS (
  SELECT DISTINCT deck_id, oracle_id AS card_id FROM deck_cards WHERE zone = 'main' AND oracle_id IS NOT NULL
),
population AS (SELECT DISTINCT deck_id FROM cards),
total AS (SELECT count(*) AS n FROM population),
card_decks AS (SELECT card_id, count(*) AS card_decks FROM cards GROUP BY card_id),
cmd AS (
  SELECT DISTINCT c.deck_id, c.oracle_id AS commander_id FROM deck_commanders c
  WHERE c.oracle_id IS NOT NULL AND c.deck_id IN (SELECT deck_id FROM population)
),
sizes AS (SELECT commander_id, count(*) AS cmd_decks FROM cmd GROUP BY commander_id HAVING count(*) >= 5),
counts AS (
  SELECT m.commander_id, k.card_id, count(*) AS decks
  FROM cmd m JOIN sizes s USING (commander_id) JOIN cards k USING (deck_id)
  WHERE k.card_id <> m.commander_id
  GROUP BY m.commander_id, k.card_id HAVING count(*) >= 3
),
scored AS (
  SELECT c.commander_id, c.card_id, c.decks,
         CAST(c.decks AS DOUBLE) / s.cmd_decks AS share,
         CAST(d.card_decks AS DOUBLE) / t.n AS overall
  FROM counts c JOIN sizes s USING (commander_id) JOIN card_decks d USING (card_id) CROSS JOIN total t
),
ranked AS (
  SELECT *, share / overall AS lift,
         row_number() OVER (PARTITION BY commander_id ORDER BY share / overall DESC, decks DESC, card_id) AS rn
  FROM scored
)
SELECT commander_id, CAST(rn AS INTEGER) AS rank, card_id, decks, share, overall, lift
FROM ranked WHERE rn <= 10
