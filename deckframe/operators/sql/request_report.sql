-- Requests per site and UTC day, with those sent too soon after the site's previous request.
WITH sent AS (
  SELECT DISTINCT seq, source_name, fetched_at, http_status, transport_error IS NOT NULL AS broken FROM deck_responses
), spaced AS (
  SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY source_name ORDER BY fetched_at, seq) AS gap
  FROM sent
)
SELECT source_name, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE broken OR http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (WHERE http_status = 429) AS throttled,
       count(*) FILTER (WHERE broken OR http_status IS DISTINCT FROM 200) / count(*) AS error_rate,
       count(*) FILTER (WHERE gap < CASE source_name WHEN 'moxfield' THEN 2000000 ELSE 1000000 END) AS too_soon,
       count(*) FILTER (WHERE broken OR http_status IS DISTINCT FROM 200) / count(*) < 0.01 AS healthy
FROM spaced GROUP BY source_name, day
