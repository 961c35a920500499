-- uses: typed_clean_rows
SELECT line_id, carrier, cost_usd, delay_days, destination, origin, shipment_id, status
FROM typed_clean_rows
