SELECT poll_id, requested_id, min(polled_at) AS polled_at,
  count(DISTINCT source_vendor) AS failed_calls
FROM vendor_answers
GROUP BY poll_id, requested_id
HAVING count(payload) = 0
