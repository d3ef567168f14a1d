-- Overall status per health-check run with thresholds database 2 s, normalization 3 s, others 5 s.
WITH r AS (SELECT DISTINCT run_id, check_name, duration_seconds, error FROM check_runs),
s AS (
  SELECT run_id,
         CASE WHEN error IS NOT NULL THEN 'error'
              WHEN duration_seconds > CASE check_name WHEN 'database' THEN 2.0 WHEN 'normalization' THEN 3.0 ELSE 5.0 END
              THEN 'warning' ELSE 'healthy' END AS status
  FROM r
), g AS (
  SELECT run_id, count(*) AS checks, count(*) FILTER (WHERE status = 'error') AS errors,
         count(*) FILTER (WHERE status = 'warning') AS warnings
  FROM s GROUP BY run_id
)
SELECT run_id, CASE WHEN errors > 0 THEN 'unhealthy' WHEN warnings > 0 THEN 'warning' ELSE 'healthy' END AS overall,
       checks, errors, warnings
FROM g
