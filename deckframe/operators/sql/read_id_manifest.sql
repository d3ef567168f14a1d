-- Ordered ids of the saved manifests.
WITH f AS (
  SELECT path, CAST(json_extract(content, '$.unique_deck_ids') AS VARCHAR[]) AS ids FROM saved_files
  WHERE path LIKE 'manifests/%' AND json_valid(content) AND json_type(content) = 'OBJECT'
)
SELECT path, CAST(generate_subscripts(ids, 1) - 1 AS BIGINT) AS pos, unnest(ids) AS deck_id FROM f WHERE ids IS NOT NULL
