-- uses: request_decisions
WITH followed AS (
  SELECT shipment_id, count(*) FILTER (outcome = 'invalid') AS invalid_requests,
    min(request_id) FILTER (outcome = 'invalid') AS first_invalid_id,
    min(request_id) FILTER (outcome = 'created') AS created_by
  FROM request_decisions
  WHERE shipment_id IS NOT NULL
  GROUP BY shipment_id
)
SELECT shipment_id, invalid_requests, first_invalid_id,
  CASE
    WHEN shipment_id IN (SELECT shipment_id FROM shipment_registry)
      OR created_by < first_invalid_id THEN 'already_registered'
    WHEN created_by > first_invalid_id THEN 'corrected'
    ELSE 'unresolved'
  END AS state,
  CASE WHEN created_by > first_invalid_id THEN created_by END AS corrected_by
FROM followed
WHERE invalid_requests > 0
