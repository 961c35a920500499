-- uses: timely_attempts, timely_answers
SELECT t.request_id, t.attempt, t.shipment_id, v.poll_id, v.source_vendor,
  v.normalised_status AS fallback_status
FROM timely_attempts AS t
LEFT JOIN timely_answers AS v ON v.requested_id = t.shipment_id
  AND v.normalised_status <> 'unknown'
  AND v.polled_at BETWEEN t.sent_at - INTERVAL 24 HOUR AND t.sent_at
WHERE t.status_code >= 500
QUALIFY row_number() OVER (PARTITION BY t.request_id, t.attempt
  ORDER BY v.polled_at DESC, v.poll_id DESC, v.source_vendor) = 1
