SELECT c.call_id, r.shipment_id IS NOT NULL AS found, c.shipment_id, r.* EXCLUDE (shipment_id)
FROM registry_calls AS c LEFT JOIN shipment_registry AS r ON c.shipment_id = r.shipment_id
WHERE c.kind = 'get'
