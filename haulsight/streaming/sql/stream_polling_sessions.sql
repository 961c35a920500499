-- uses: timely_answers
WITH paused AS (
  SELECT *, polled_at > lag(polled_at) OVER (PARTITION BY requested_id ORDER BY polled_at)
    + INTERVAL 30 MINUTE AS after_pause
  FROM timely_answers
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY requested_id ORDER BY polled_at)
    AS session_no
  FROM paused
)
SELECT requested_id, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
  count(*) AS calls, count(*) FILTER (payload IS NULL) AS failed
FROM numbered
GROUP BY requested_id, session_no
