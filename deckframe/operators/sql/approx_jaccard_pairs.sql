-- Brute force: every deck pair whose resolved card sets have Jaccard similarity >= 0.8.
WITH s AS (SELECT DISTINCT deck_id, oracle_id FROM deck_cards WHERE oracle_id IS NOT NULL),
n AS (SELECT deck_id, count(*) AS size FROM s GROUP BY deck_id),
i AS (
  SELECT a.deck_id AS deck_a, b.deck_id AS deck_b, count(*) AS shared
  FROM s a JOIN s b ON a.oracle_id = b.oracle_id AND a.deck_id < b.deck_id
  GROUP BY a.deck_id, b.deck_id
)
SELECT i.deck_a, i.deck_b, i.shared, CAST(i.shared AS DOUBLE) / (na.size + nb.size - i.shared) AS jaccard
FROM i JOIN n na ON na.deck_id = i.deck_a JOIN n nb ON nb.deck_id = i.deck_b
WHERE CAST(i.shared AS DOUBLE) / (na.size + nb.size - i.shared) >= 0.8
