-- Manifest ids without any saved fetch envelope.
WITH f AS (
  SELECT CAST(json_extract(content, '$.unique_deck_ids') AS VARCHAR[]) AS ids FROM saved_files
  WHERE path = 'manifests/consolidated_deck_ids.json' AND json_valid(content) AND json_type(content) = 'OBJECT'
), m AS (SELECT CAST(generate_subscripts(ids, 1) - 1 AS BIGINT) AS pos, unnest(ids) AS deck_id FROM f WHERE ids IS NOT NULL),
e AS (SELECT regexp_extract(path, 'deck_(.*)\.json$', 1) AS deck_id FROM saved_files WHERE path LIKE 'fetched/%')
SELECT pos, deck_id FROM m WHERE deck_id NOT IN (SELECT deck_id FROM e)
