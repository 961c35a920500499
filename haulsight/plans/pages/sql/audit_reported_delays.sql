-- uses: current_page_records, journey_ends
SELECT shipment_id, carrier_code, try_cast(estimated_delivery AS DATE) AS due_date,
  delivered_at::DATE AS delivered_on, delay_days AS reported_delay,
  greatest(delivered_on - due_date, 0) AS scanned_delay,
  CASE WHEN delay_days IS NULL THEN 'unreported' WHEN delay_days < scanned_delay THEN 'understated'
    ELSE 'overstated' END AS finding
FROM current_page_records JOIN journey_ends USING (shipment_id)
WHERE regexp_full_match(estimated_delivery, '\d{4}-\d\d-\d\d') AND due_date >= DATE '0001-01-01'
  AND delivered_at IS NOT NULL AND delay_days IS DISTINCT FROM scanned_delay
