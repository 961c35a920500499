-- uses: vendor_verdicts
SELECT source_vendor, polled_at::DATE AS poll_date, count(*) AS calls,
  count(*) FILTER (verdict = 'failed') AS failed,
  count(*) FILTER (verdict = 'malformed') AS malformed,
  count(*) FILTER (verdict = 'usable') AS usable,
  count(*) FILTER (normalised_status = 'unknown') AS unknown_status,
  count(*) FILTER (shipment_id <> requested_id) AS wrong_id,
  avg(latency_ms) FILTER (verdict <> 'failed') AS avg_latency_ms
FROM vendor_verdicts
GROUP BY source_vendor, poll_date
