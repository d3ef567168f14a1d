-- Sources whose latest incremental or export run is more than 48 hours before 2024-07-01.
WITH l AS (
  SELECT source_name, max(created_at) AS last_run FROM ingestion_logs
  WHERE operation IN ('incremental', 'export') GROUP BY source_name
), h AS (
  SELECT *, CAST(epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(last_run) AS DOUBLE) / 3600000000.0
            AS hours_since FROM l
)
SELECT source_name, last_run, hours_since, 'warning' AS severity FROM h WHERE hours_since > 48
