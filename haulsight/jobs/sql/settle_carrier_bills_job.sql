-- uses: current_page_records, journey_ends
SELECT shipment_id, carrier_code, total_charge, cost_usd AS booked_cost, delivered_at,
  CASE WHEN carrier IS NULL THEN 'unbooked'
    WHEN carrier_code IS NULL OR total_charge IS NULL THEN 'incomplete'
    WHEN carrier_code <> carrier THEN 'wrong_carrier'
    WHEN NOT isfinite(cost_usd) OR round(abs(total_charge - cost_usd), 9) > 0.005 THEN 'price_differs'
    WHEN delivered_at IS NULL THEN 'undelivered' ELSE 'payable' END AS verdict
FROM current_page_records
LEFT JOIN shipment_registry USING (shipment_id)
LEFT JOIN journey_ends USING (shipment_id)
