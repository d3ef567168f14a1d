-- Bulk page requests from the latest usable page's deck count, 100 per page, at most 10 pages.
WITH u AS (
  SELECT seq, fetched_at, CAST(json_extract(body, '$.count') AS BIGINT) AS cnt FROM deck_responses
  WHERE kind = 'bulk_page' AND http_status = 200 AND transport_error IS NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'error')
), l AS (SELECT arg_max(cnt, (fetched_at, seq)) AS cnt FROM u),
n AS (SELECT CAST(least(ceil(coalesce(cnt, 0) / 100.0), 10) AS INTEGER) AS n FROM l)
SELECT CAST(p AS INTEGER) AS page,
       'page=' || CAST(p AS VARCHAR) || '&pageSize=100&formats=Commander&orderBy=-createdAt&owner__isnull=false&public=true' AS query
FROM n, range(1, n.n + 1) t(p) WHERE n.n > 0
