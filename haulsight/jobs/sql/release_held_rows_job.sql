-- uses: feed_verdicts
WITH dated AS (
  SELECT *, [DATE '2025-01-31', DATE '2025-02-28', DATE '2025-03-31'] AS runs,
    coalesce([run FOR run IN runs IF run >= feed_date][1], runs[3]) AS entered_on,
    [run FOR run IN runs IF run >= due][1] AS due_run
  FROM feed_verdicts
)
SELECT line_id, shipment_id, est_delivery, entered_on,
  concat_ws(';', id_reason, email_reason, cost_reason,
    if(due > entered_on, 'FUTURE_DELIVERY_DATE', date_reason), delay_reason) AS entry_reasons,
  CASE WHEN entry_reasons = '' THEN 'clean'
    WHEN entry_reasons <> 'FUTURE_DELIVERY_DATE' THEN 'rejected'
    WHEN due_run IS NULL THEN 'held' ELSE 'released' END AS state,
  CASE state WHEN 'clean' THEN entered_on WHEN 'released' THEN due_run END AS cleared_on
FROM dated
