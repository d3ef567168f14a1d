-- Daily 429, deck-drop and miss-spike alerts against each source's previous 7 days.
WITH d AS (
  SELECT source_name, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(coalesce(sum(http_429_count), 0) AS DOUBLE) AS r429,
         CAST(coalesce(sum(decks_processed), 0) AS DOUBLE) AS decks,
         CAST(coalesce(sum(errors_count) FILTER (WHERE operation = 'normalize'), 0) AS DOUBLE) AS misses
  FROM ingestion_logs GROUP BY ALL
), b AS (
  SELECT x.*,
    (SELECT avg(y.decks) FROM d y WHERE y.source_name = x.source_name AND y.day BETWEEN x.day - 7 AND x.day - 1) AS b_decks,
    (SELECT avg(y.misses) FROM d y WHERE y.source_name = x.source_name AND y.day BETWEEN x.day - 7 AND x.day - 1) AS b_misses
  FROM d x
)
SELECT source_name, day, 'rate_limited' AS alert, r429 AS value, CAST(NULL AS DOUBLE) AS baseline FROM b WHERE r429 > 5
UNION ALL
SELECT source_name, day, 'deck_drop', decks, b_decks FROM b WHERE b_decks > 0 AND decks < 0.5 * b_decks
UNION ALL
SELECT source_name, day, 'miss_spike', misses, b_misses FROM b WHERE b_misses > 0 AND misses > 2 * b_misses
