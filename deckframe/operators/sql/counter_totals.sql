-- Counter sums per series (metric name with tags sorted by key).
WITH e AS (SELECT CASE WHEN tags IS NULL OR cardinality(tags) = 0 THEN name ELSE name || '[' || array_to_string(list_transform(list_sort(map_entries(tags)), lambda x: x.key || '=' || coalesce(x.value, 'None')), ',') || ']' END AS series, value FROM metric_events WHERE kind = 'counter')
SELECT series, sum(value) AS total, count(*) AS events FROM e GROUP BY series
