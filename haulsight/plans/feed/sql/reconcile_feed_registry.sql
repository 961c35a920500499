-- uses: current_feed_rows
WITH compared AS (
  SELECT coalesce(f.shipment_id, r.shipment_id) AS shipment_id,
    CASE WHEN r.shipment_id IS NULL THEN 'feed_only'
      WHEN f.shipment_id IS NULL THEN 'registry_only' END AS one_sided,
    concat_ws(';',
      CASE WHEN upper(f.carrier) IS DISTINCT FROM r.carrier THEN 'carrier' END,
      CASE WHEN lower(f.status) IS DISTINCT FROM r.status THEN 'status' END,
      CASE WHEN f.origin IS DISTINCT FROM r.origin THEN 'origin' END,
      CASE WHEN f.destination IS DISTINCT FROM r.destination THEN 'destination' END,
      CASE WHEN (round(abs(f.cost_usd - r.cost_usd), 9) <= 0.005) IS NOT TRUE THEN 'cost_usd' END
    ) AS fields,
    f.cost_usd AS feed_cost, r.cost_usd AS registry_cost
  FROM current_feed_rows AS f FULL JOIN shipment_registry AS r ON f.shipment_id = r.shipment_id
)
SELECT shipment_id, coalesce(one_sided, if(fields = '', 'agrees', 'differs')) AS verdict,
  CASE WHEN one_sided IS NULL THEN fields END AS differing_fields, feed_cost, registry_cost
FROM compared
