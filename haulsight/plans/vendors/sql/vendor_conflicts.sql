-- uses: vendor_verdicts
SELECT poll_id, requested_id,
  max(normalised_status) FILTER (source_vendor = 'vendor_a') AS status_a,
  max(normalised_status) FILTER (source_vendor = 'vendor_b') AS status_b,
  max(normalised_status) FILTER (source_vendor = 'vendor_c') AS status_c,
  CASE WHEN status_b = status_c THEN 'vendor_a' WHEN status_a = status_c THEN 'vendor_b'
    WHEN status_a = status_b THEN 'vendor_c' END AS odd_vendor
FROM vendor_verdicts
GROUP BY poll_id, requested_id
HAVING count(DISTINCT normalised_status)
  FILTER (normalised_status IN ('in_transit', 'delayed', 'delivered')) > 1
