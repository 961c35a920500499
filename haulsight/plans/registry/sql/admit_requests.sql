-- uses: request_decisions
SELECT request_id, shipment_id, outcome,
  CASE outcome WHEN 'created' THEN 201 WHEN 'duplicate' THEN 409 ELSE 422 END AS http_status
FROM request_decisions
