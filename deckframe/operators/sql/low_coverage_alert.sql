-- A warning when under 80 percent of card rows are resolved.
WITH c AS (SELECT count(*) AS t, count(oracle_id) AS n FROM deck_cards),
p AS (SELECT CASE WHEN t = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS normalization_percentage FROM c)
SELECT normalization_percentage, 'warning' AS severity FROM p WHERE normalization_percentage < 80
