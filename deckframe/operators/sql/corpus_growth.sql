-- New, cumulative and commander-identified decks per UTC month, gaps filled with zeros.
WITH d AS (
  SELECT id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM decks WHERE created_at IS NOT NULL
), m AS (
  SELECT d.month, count(*) AS new_decks,
         count(*) FILTER (WHERE d.id IN (SELECT deck_id FROM deck_commanders)) AS with_commander
  FROM d GROUP BY d.month
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
), f AS (
  SELECT months.month, coalesce(m.new_decks, 0) AS new_decks, coalesce(m.with_commander, 0) AS with_commander
  FROM months LEFT JOIN m USING (month)
)
SELECT month, CAST(new_decks AS BIGINT) AS new_decks,
       CAST(sum(new_decks) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_decks,
       CAST(with_commander AS BIGINT) AS with_commander,
       CAST(new_decks - lag(new_decks) OVER (ORDER BY month) AS BIGINT) AS change
FROM f
