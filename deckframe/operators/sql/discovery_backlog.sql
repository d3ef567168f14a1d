-- Discovered first-site ids not stored yet, with the commanders whose files list them.
WITH f AS (
  SELECT path, content FROM saved_files
  WHERE path LIKE 'discovery/%' AND path LIKE '%.json' AND json_valid(content) AND json_type(content) = 'OBJECT'
), r AS (
  SELECT path, coalesce(json_extract_string(content, '$.commander'), 'Unknown') AS commander,
         unnest(coalesce(CAST(json_extract(content, '$.deck_ids') AS VARCHAR[]), [])) AS deck_id FROM f
)
SELECT deck_id, list_sort(list(DISTINCT commander)) AS commanders, count(DISTINCT path) AS files FROM r
WHERE deck_id IS NOT NULL AND deck_id NOT IN (SELECT source_deck_id FROM decks WHERE source_id = 1)
GROUP BY deck_id
