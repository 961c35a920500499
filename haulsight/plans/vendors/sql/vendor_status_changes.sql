-- uses: vendor_verdicts
SELECT poll_id, source_vendor, requested_id, polled_at,
  lag(normalised_status) OVER (
    PARTITION BY requested_id, source_vendor ORDER BY polled_at, poll_id) AS old_status,
  normalised_status AS new_status, old_status IS NOT DISTINCT FROM 'delivered' AS reopened
FROM vendor_verdicts
WHERE normalised_status <> 'unknown'
QUALIFY old_status IS DISTINCT FROM new_status
