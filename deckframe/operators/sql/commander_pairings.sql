-- Commander pairs of decks with exactly two distinct commander oracle ids, with their share of such decks.
WITH cmd AS (SELECT DISTINCT deck_id, oracle_id FROM deck_commanders WHERE oracle_id IS NOT NULL),
pairs AS (
  SELECT deck_id, min(oracle_id) AS oracle_a, max(oracle_id) AS oracle_b
  FROM cmd GROUP BY deck_id HAVING count(*) = 2
),
names AS (SELECT oracle_id, min(name) AS name FROM deck_commanders WHERE oracle_id IS NOT NULL GROUP BY oracle_id)
SELECT p.oracle_a, na.name AS name_a, p.oracle_b, nb.name AS name_b, count(*) AS decks,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM pairs) AS share
FROM pairs p LEFT JOIN names na ON na.oracle_id = p.oracle_a LEFT JOIN names nb ON nb.oracle_id = p.oracle_b
GROUP BY p.oracle_a, na.name, p.oracle_b, nb.name
