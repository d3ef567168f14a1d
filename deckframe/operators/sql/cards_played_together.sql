-- Pairs of main-zone cards with a lift of 2 or more in at least 5 decks.
WITH plays AS (
  SELECT DISTINCT deck_id, oracle_id AS card FROM deck_cards WHERE zone = 'main' AND oracle_id IS NOT NULL
), played AS (
  SELECT card, count(*) AS n FROM plays GROUP BY card
), pairs AS (
  SELECT a.card AS card_a, b.card AS card_b, count(*) AS decks
  FROM plays a JOIN plays b ON a.deck_id = b.deck_id AND a.card < b.card
  GROUP BY a.card, b.card HAVING count(*) >= 5
)
SELECT card_a, card_b, decks,
       decks * (SELECT count(DISTINCT deck_id) FROM plays) / (x.n * y.n) AS lift
FROM pairs JOIN played x ON x.card = card_a JOIN played y ON y.card = card_b
WHERE decks * (SELECT count(DISTINCT deck_id) FROM plays) / (x.n * y.n) >= 2
