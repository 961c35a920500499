WITH hourly AS (
  SELECT source_vendor, date_trunc('hour', polled_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (payload IS NULL) AS failed,
    list(requested_id) FILTER (payload IS NULL) AS affected
  FROM (SELECT DISTINCT * FROM vendor_answers)
  GROUP BY source_vendor, hour_start
), bad AS (
  SELECT *,
    hour_start - to_hours(row_number() OVER (PARTITION BY source_vendor ORDER BY hour_start)) AS run
  FROM hourly
  WHERE calls >= 2 AND failed * 5 >= calls * 4
)
SELECT source_vendor, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
  sum(calls)::BIGINT AS calls, sum(failed)::BIGINT AS failed,
  list_unique(flatten(list(affected)))::BIGINT AS shipments_affected
FROM bad
GROUP BY source_vendor, run
