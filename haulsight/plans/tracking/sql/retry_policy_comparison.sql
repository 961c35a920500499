-- uses: response_verdicts
WITH policies AS (
  SELECT n::INTEGER AS max_attempts, b::DOUBLE AS backoff_base
  FROM range(1, 7) AS limits(n), (VALUES (1.5), (2), (3)) AS bases(b)
), reached AS (
  SELECT * FROM response_verdicts WHERE attempt >= 1
  QUALIFY count(*) FILTER (retriable) OVER (PARTITION BY request_id ORDER BY attempt
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = attempt - 1
), judged AS (
  SELECT max_attempts, backoff_base, count(attempt) AS tries,
    CASE WHEN bool_or(response_class = 'ok') THEN 'success' WHEN bool_or(NOT retriable) THEN 'failed'
      WHEN tries = max_attempts THEN 'exhausted' ELSE 'pending' END AS outcome,
    coalesce(sum(coalesce(retry_after, pow(backoff_base, attempt))) FILTER (retriable), 0) AS wait_s
  FROM policies CROSS JOIN (SELECT DISTINCT request_id FROM tracking_attempts) AS c
  LEFT JOIN reached ON reached.request_id = c.request_id AND attempt <= max_attempts
  GROUP BY max_attempts, backoff_base, c.request_id
)
SELECT max_attempts, backoff_base, count(*) AS calls,
  count(*) FILTER (outcome = 'success') AS succeeded, count(*) FILTER (outcome = 'failed') AS failed,
  count(*) FILTER (outcome = 'exhausted') AS exhausted,
  count(*) FILTER (outcome = 'pending') AS pending, sum(tries)::BIGINT AS attempts,
  sum(wait_s) AS total_wait_s, max(wait_s) AS max_wait_s,
  avg(wait_s) FILTER (outcome = 'success') AS avg_success_wait_s
FROM judged GROUP BY ALL
