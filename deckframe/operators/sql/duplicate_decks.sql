-- Decks with identical (identity, total quantity) contents, grouped under the lowest deck id.
WITH c AS (
  SELECT deck_id, coalesce(oracle_id, 'name:' || replace(replace(replace(replace(replace(replace(trim(regexp_replace(lower(name), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')), 'æ', 'ae'), 'é', 'e'), '‘', ''''), '’', ''''), '“', '"'), '”', '"')) AS identity, coalesce(sum(qty), 0) AS qty
  FROM deck_cards GROUP BY deck_id, identity
), f AS (
  SELECT deck_id, string_agg(identity || chr(1) || CAST(qty AS VARCHAR), chr(2) ORDER BY identity, qty) AS content
  FROM c GROUP BY deck_id
), g AS (SELECT content, min(deck_id) AS group_id, count(*) AS group_size FROM f GROUP BY content HAVING count(*) >= 2)
SELECT f.deck_id, g.group_id, g.group_size FROM f JOIN g USING (content)
