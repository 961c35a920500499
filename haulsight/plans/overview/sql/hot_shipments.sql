WITH asked AS (
  SELECT requested_id AS shipment_id FROM vendor_answers
  UNION ALL SELECT shipment_id FROM registry_calls
  UNION ALL SELECT shipment_id FROM tracking_attempts
)
SELECT shipment_id, count(*) AS hits, sum(count(*)) OVER ()::BIGINT AS total_hits
FROM asked
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
QUALIFY hits * 500 >= total_hits
