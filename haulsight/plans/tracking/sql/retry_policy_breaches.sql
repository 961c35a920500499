-- uses: response_verdicts
WITH paired AS (
  SELECT a.request_id, a.attempt, a.caller,
    p.wait_due - date_diff('microsecond', p.sent_at, a.sent_at) / 1e6 AS missing_wait,
    CASE WHEN a.attempt > 4 THEN 'too_many' WHEN NOT p.retriable THEN 'after_final'
      WHEN missing_wait > 0 THEN 'too_soon' END AS breach
  FROM response_verdicts AS a
  LEFT JOIN response_verdicts AS p ON p.request_id = a.request_id AND p.attempt = a.attempt - 1
)
SELECT request_id, attempt, caller, breach,
  CASE WHEN breach = 'too_soon' THEN missing_wait END AS early_s
FROM paired
WHERE breach IS NOT NULL
