-- Source/operation pairs with more than 20 errors per 100 runs in the 7 days before 2024-07-01.
WITH g AS (
  SELECT source_name, operation, CAST(coalesce(sum(errors_count), 0) AS BIGINT) AS total_errors,
         count(*) AS total_runs
  FROM ingestion_logs
  WHERE created_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 7 DAY
  GROUP BY source_name, operation
), r AS (SELECT *, CAST(total_errors AS DOUBLE) / total_runs * 100 AS error_rate FROM g)
SELECT source_name, operation, total_errors, total_runs, error_rate,
       CASE WHEN error_rate < 50 THEN 'warning' ELSE 'critical' END AS severity
FROM r WHERE total_errors > 0 AND error_rate > 20
