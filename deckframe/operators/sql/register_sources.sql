-- The source dimension with every landed source name added after the current maximum id.
WITH new AS (
  SELECT DISTINCT source_name AS name FROM deck_responses
  WHERE source_name IS NOT NULL AND source_name NOT IN (SELECT name FROM deck_sources)
)
SELECT id, name, created_at FROM deck_sources
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM deck_sources) + row_number() OVER (ORDER BY name), name,
       TIMESTAMPTZ '2024-07-01 00:00:00+00' FROM new
