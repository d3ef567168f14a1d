-- Resolver health: resolved share above 85 and fewer than 1000 unmapped names.
WITH c AS (SELECT count(*) AS t, count(oracle_id) AS n FROM deck_cards),
p AS (SELECT CASE WHEN t = 0 THEN 0.0 ELSE CAST(n AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS normalization_rate FROM c),
u AS (SELECT count(*) AS unmapped_cards FROM unmapped_cards)
SELECT p.normalization_rate, u.unmapped_cards, (p.normalization_rate > 85 AND u.unmapped_cards < 1000) AS healthy
FROM p, u
