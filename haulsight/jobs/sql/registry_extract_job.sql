WITH requests AS (
  SELECT min(call_id) AS first_call_id, kind, if(kind = 'get', shipment_id, NULL) AS asked_id,
    if(kind = 'list', nullif(lower(status), ''), NULL) AS asked_status,
    if(kind = 'list', nullif(upper(carrier), ''), NULL) AS asked_carrier, count(*) AS calls
  FROM registry_calls GROUP BY ALL
)
SELECT requests.*, if(shipment_id IS NULL, 404, 200) AS http_status, shipment_registry.*
FROM requests LEFT JOIN shipment_registry ON shipment_id = asked_id
WHERE kind = 'get'
UNION ALL
SELECT requests.*, 200, shipment_registry.*
FROM requests LEFT JOIN shipment_registry
  ON status = coalesce(asked_status, status) AND carrier = coalesce(asked_carrier, carrier)
WHERE kind = 'list'
