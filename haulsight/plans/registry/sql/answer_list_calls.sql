SELECT c.call_id, (
  SELECT count(*) FROM shipment_registry AS r
  WHERE (coalesce(c.status, '') = '' OR r.status = lower(c.status))
    AND (coalesce(c.carrier, '') = '' OR r.carrier = upper(c.carrier))
) AS match_count
FROM registry_calls AS c
WHERE c.kind = 'list'
