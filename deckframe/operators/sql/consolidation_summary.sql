-- Per-file raw id counts and one total row of distinct ids and files read.
WITH f AS (
  SELECT path, content FROM saved_files
  WHERE path LIKE 'discovery/%' AND path LIKE '%.json' AND json_valid(content) AND json_type(content) = 'OBJECT'
), r AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS source_file,
         coalesce(json_extract_string(content, '$.commander'), 'Unknown') AS commander,
         coalesce(CAST(json_extract(content, '$.deck_ids') AS VARCHAR[]), []) AS deck_ids
  FROM f
)
SELECT 'file' AS level, source_file, commander, CAST(len(deck_ids) AS BIGINT) AS deck_count,
       CAST(NULL AS BIGINT) AS files_read, CAST(NULL AS BIGINT) AS commanders_processed FROM r
UNION ALL
SELECT 'total', NULL, NULL,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(deck_ids) AS x FROM r) WHERE x IS NOT NULL),
       (SELECT count(*) FROM r), (SELECT count(*) FROM r)
