-- uses: request_decisions
SELECT * FROM shipment_registry
UNION ALL
SELECT shipment_id, carrier, 'pending', origin, destination, cost_usd, received_at
FROM request_decisions
WHERE outcome = 'created'
