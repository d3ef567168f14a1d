-- Decks whose total quantity is not 100 or that repeat a card identity.
WITH c AS (
  SELECT deck_id, coalesce(oracle_id, 'name:' || replace(replace(replace(replace(replace(replace(trim(regexp_replace(lower(name), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')), 'æ', 'ae'), 'é', 'e'), '‘', ''''), '’', ''''), '“', '"'), '”', '"')) AS identity, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty
  FROM deck_cards GROUP BY deck_id, identity
), g AS (
  SELECT deck_id, CAST(sum(qty) AS BIGINT) AS total_qty,
         coalesce(list_sort(list(identity) FILTER (WHERE qty > 1)), []) AS repeated
  FROM c GROUP BY deck_id
)
SELECT deck_id, total_qty, total_qty <> 100 AS wrong_size, repeated FROM g
WHERE total_qty <> 100 OR len(repeated) > 0
