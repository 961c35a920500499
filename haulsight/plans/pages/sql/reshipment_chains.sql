-- uses: current_page_records
WITH RECURSIVE replacements AS (
  SELECT * FROM current_page_records
  WHERE reference IN (SELECT shipment_id FROM current_page_records)
), descended AS (
  SELECT shipment_id, shipment_id AS original_id, 0::BIGINT AS depth,
    coalesce(total_charge, 0) AS chain_charge
  FROM current_page_records ANTI JOIN replacements USING (shipment_id)
  UNION ALL
  SELECT r.shipment_id, d.original_id, d.depth + 1, d.chain_charge + coalesce(r.total_charge, 0)
  FROM descended AS d JOIN replacements AS r ON r.reference = d.shipment_id
)
SELECT shipment_id, original_id, depth, chain_charge, original_id IS NULL AS looped
FROM replacements LEFT JOIN descended USING (shipment_id)
