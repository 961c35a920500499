-- uses: response_verdicts
WITH used AS (
  SELECT * FROM response_verdicts
  WHERE attempt BETWEEN 1 AND 4
  QUALIFY count(*) FILTER (retriable) OVER (PARTITION BY request_id ORDER BY attempt
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = attempt - 1
)
SELECT request_id,
  CASE WHEN bool_or(response_class = 'ok') THEN 'success'
    WHEN bool_or(NOT retriable) THEN 'failed'
    WHEN count(attempt) = 4 THEN 'exhausted' ELSE 'pending' END AS outcome,
  count(attempt) AS attempts, arg_max(status_code, attempt) AS final_status,
  coalesce(sum(wait_due), 0) AS wait_s
FROM (SELECT DISTINCT request_id FROM tracking_attempts) LEFT JOIN used USING (request_id)
GROUP BY request_id
