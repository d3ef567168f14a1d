-- Exact histogram summary: percentile P is the sorted sample at index min(floor(n * P), n - 1).
WITH s AS (SELECT CASE WHEN tags IS NULL OR cardinality(tags) = 0 THEN name ELSE name || '[' || array_to_string(list_transform(list_sort(map_entries(tags)), lambda x: x.key || '=' || coalesce(x.value, 'None')), ',') || ']' END AS series, value FROM metric_events WHERE kind = 'histogram' AND NOT isnan(value)),
g AS (
  SELECT series, count(*) AS count, min(value) AS min, max(value) AS max, avg(value) AS mean,
         list_sort(list(value)) AS vs
  FROM s GROUP BY series
)
SELECT series, count, min, max, mean,
       vs[CAST(least(floor(CAST(count AS DOUBLE) * CAST(0.95 AS DOUBLE)), count - 1) AS BIGINT) + 1] AS p95,
       vs[CAST(least(floor(CAST(count AS DOUBLE) * CAST(0.99 AS DOUBLE)), count - 1) AS BIGINT) + 1] AS p99
FROM g
