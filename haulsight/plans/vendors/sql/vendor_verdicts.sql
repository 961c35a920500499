WITH documents AS (
  SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM vendor_answers
), members AS (
  SELECT *,
    CASE source_vendor WHEN 'vendor_a' THEN doc -> '$.id'
      WHEN 'vendor_b' THEN doc -> '$.shipmentRef'
      ELSE doc -> '$.shipment.identifier' END AS id,
    CASE source_vendor WHEN 'vendor_a' THEN doc -> '$.current_status'
      WHEN 'vendor_b' THEN doc -> '$.trackingState'
      ELSE doc -> '$.shipment.state.code' END AS said
  FROM documents
)
SELECT * EXCLUDE (id, said),
  CASE
    WHEN payload IS NULL THEN 'failed'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
      OR source_vendor NOT IN ('vendor_a', 'vendor_b', 'vendor_c')
      OR (source_vendor = 'vendor_a' AND id IS NULL)
      OR (source_vendor = 'vendor_c' AND (json_type(doc, '$.shipment') <> 'OBJECT'
        OR json_type(doc, '$.shipment.state') <> 'OBJECT'))
      OR json_type(id) <> 'VARCHAR' OR json_type(said) <> 'VARCHAR' THEN 'malformed'
    ELSE 'usable'
  END AS verdict,
  CASE WHEN verdict = 'usable' THEN coalesce(id ->> '$', 'unknown') END AS shipment_id,
  CASE
    WHEN verdict <> 'usable' THEN NULL
    WHEN source_vendor = 'vendor_a' THEN coalesce(said ->> '$', 'unknown')
    WHEN upper(said ->> '$') IN ('IN_TRANSIT', 'DELAYED', 'DELIVERED') THEN lower(said ->> '$')
    ELSE 'unknown'
  END AS normalised_status
FROM members
