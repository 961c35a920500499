WITH normalised AS (
  SELECT DISTINCT * REPLACE (regexp_replace(upper(carrier),
    '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS carrier)
  FROM create_requests
), judged AS (
  SELECT *, concat_ws(';',
    CASE WHEN (length(shipment_id) BETWEEN 3 AND 20) IS NOT TRUE THEN 'INVALID_SHIPMENT_ID' END,
    CASE WHEN (carrier IN (SELECT code FROM carriers)) IS NOT TRUE THEN 'INVALID_CARRIER' END,
    CASE WHEN (length(origin) >= 2) IS NOT TRUE THEN 'INVALID_ORIGIN' END,
    CASE WHEN (length(destination) >= 2) IS NOT TRUE THEN 'INVALID_DESTINATION' END,
    CASE WHEN (cost_usd > 0 AND NOT isnan(cost_usd)) IS NOT TRUE THEN 'INVALID_COST' END
  ) AS rejection_reasons
  FROM normalised
)
SELECT *,
  CASE
    WHEN rejection_reasons <> '' THEN 'invalid'
    WHEN shipment_id IN (SELECT shipment_id FROM shipment_registry) THEN 'duplicate'
    WHEN request_id > min(request_id) OVER (PARTITION BY shipment_id, rejection_reasons)
      THEN 'duplicate'
    ELSE 'created'
  END AS outcome
FROM judged
