-- Name-key dictionary of the catalog; the latest card wins a collision.
WITH cards AS (SELECT * FROM card_catalog WHERE oracle_id IS NOT NULL AND oracle_id <> ''),
aliases AS (
  SELECT oracle_id, catalog_pos, name AS alias FROM cards
  UNION ALL SELECT oracle_id, catalog_pos, unnest(list_transform(card_faces, lambda f: f.name)) FROM cards
  UNION ALL SELECT oracle_id, catalog_pos, unnest(string_split(name, ' // ')) FROM cards
  UNION ALL SELECT oracle_id, catalog_pos, printed_name FROM cards
), k AS (SELECT replace(replace(replace(replace(replace(replace(trim(regexp_replace(lower(alias), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')), 'æ', 'ae'), 'é', 'e'), '‘', ''''), '’', ''''), '“', '"'), '”', '"') AS name_key, oracle_id, catalog_pos FROM aliases WHERE alias IS NOT NULL)
SELECT name_key, arg_max(oracle_id, catalog_pos) AS oracle_id, max(catalog_pos) AS catalog_pos
FROM k WHERE name_key <> '' GROUP BY name_key
