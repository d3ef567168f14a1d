-- All ids of the consolidated manifest with their positions.
WITH f AS (
  SELECT CAST(json_extract(content, '$.unique_deck_ids') AS VARCHAR[]) AS ids FROM saved_files
  WHERE path = 'manifests/consolidated_deck_ids.json' AND json_valid(content) AND json_type(content) = 'OBJECT'
)
SELECT CAST(generate_subscripts(ids, 1) - 1 AS BIGINT) AS pos, unnest(ids) AS deck_id FROM f WHERE ids IS NOT NULL
