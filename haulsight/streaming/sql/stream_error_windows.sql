-- uses: timely_attempts
WITH spread AS (
  SELECT caller, status_code,
    time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
  FROM timely_attempts
)
SELECT caller, window_start, count(*) AS attempts,
  count(*) FILTER (status_code = 429) AS rate_limited,
  count(*) FILTER (status_code IN (401, 403)) AS auth_errors,
  count(*) FILTER (status_code >= 500) AS server_errors,
  avg((status_code <> 200)::INTEGER) * 100 AS error_pct
FROM spread
GROUP BY caller, window_start
