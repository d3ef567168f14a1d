-- All discovered ids numbered in numeric order, non-numeric ids last by text.
WITH f AS (
  SELECT content FROM saved_files
  WHERE path LIKE 'discovery/%' AND path LIKE '%.json' AND json_valid(content) AND json_type(content) = 'OBJECT'
), ids AS (
  SELECT DISTINCT unnest(coalesce(CAST(json_extract(content, '$.deck_ids') AS VARCHAR[]), [])) AS deck_id FROM f
), k AS (
  SELECT deck_id, regexp_full_match(deck_id, '[0-9]+') AS digits,
         regexp_replace(deck_id, '^0+(.)', '\1') AS stripped FROM ids WHERE deck_id IS NOT NULL
)
SELECT row_number() OVER (ORDER BY NOT digits, CASE WHEN digits THEN length(stripped) ELSE 0 END,
                                   CASE WHEN digits THEN stripped ELSE '' END, deck_id) - 1 AS pos,
       deck_id
FROM k
