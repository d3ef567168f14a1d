-- Last value of each gauge series by time, then sequence.
WITH e AS (SELECT CASE WHEN tags IS NULL OR cardinality(tags) = 0 THEN name ELSE name || '[' || array_to_string(list_transform(list_sort(map_entries(tags)), lambda x: x.key || '=' || coalesce(x.value, 'None')), ',') || ']' END AS series, value, ts, seq FROM metric_events WHERE kind = 'gauge'),
r AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts DESC, seq DESC) AS rn FROM e)
SELECT series, value, ts FROM r WHERE rn = 1
