-- Each distinct raw card name resolved by key, then by quote-, apostrophe- and comma-stripped probes.
WITH cards AS (SELECT * FROM card_catalog WHERE oracle_id IS NOT NULL AND oracle_id <> ''),
aliases AS (
  SELECT oracle_id, catalog_pos, name AS alias FROM cards
  UNION ALL SELECT oracle_id, catalog_pos, unnest(list_transform(card_faces, lambda f: f.name)) FROM cards
  UNION ALL SELECT oracle_id, catalog_pos, unnest(string_split(name, ' // ')) FROM cards
  UNION ALL SELECT oracle_id, catalog_pos, printed_name FROM cards
), k AS (SELECT replace(replace(replace(replace(replace(replace(trim(regexp_replace(lower(alias), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')), 'æ', 'ae'), 'é', 'e'), '‘', ''''), '’', ''''), '“', '"'), '”', '"') AS name_key, oracle_id, catalog_pos FROM aliases WHERE alias IS NOT NULL),
dict AS (SELECT name_key, arg_max(oracle_id, catalog_pos) AS oracle_id FROM k WHERE name_key <> '' GROUP BY name_key),
names AS (SELECT DISTINCT name, replace(replace(replace(replace(replace(replace(trim(regexp_replace(lower(name), '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+', ' ', 'g')), 'æ', 'ae'), 'é', 'e'), '‘', ''''), '’', ''''), '“', '"'), '”', '"') AS name_key FROM deck_cards WHERE name IS NOT NULL),
probes AS (
  SELECT name, name_key, 0 AS priority, 'direct' AS match_kind, name_key AS probe FROM names
  UNION ALL SELECT name, name_key, 1, 'no_quotes', replace(name_key, '"', '') FROM names
  UNION ALL SELECT name, name_key, 2, 'no_apostrophes', replace(name_key, '''', '') FROM names
  UNION ALL SELECT name, name_key, 3, 'no_commas', replace(name_key, ',', '') FROM names
), hits AS (
  SELECT p.name, arg_min(d.oracle_id, p.priority) AS oracle_id, arg_min(p.match_kind, p.priority) AS match_kind
  FROM probes p JOIN dict d ON d.name_key = p.probe GROUP BY p.name
)
SELECT n.name, n.name_key, h.oracle_id, coalesce(h.match_kind, 'miss') AS match_kind
FROM names n LEFT JOIN hits h USING (name)
