-- uses: register_shipments
WITH folded AS (
  SELECT *, [upper(regexp_replace(cell, '^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$', '', 'g'))
    FOR cell IN [shipment_id, carrier, origin, destination]] AS looks
  FROM register_shipments
)
SELECT shipment_id, first(shipment_id) OVER alike AS original_id, created_at, cost_usd,
  looks = first(looks) OVER alike AS same_details
FROM folded
WINDOW alike AS (PARTITION BY looks[1] ORDER BY created_at, shipment_id)
QUALIFY row_number() OVER alike > 1
