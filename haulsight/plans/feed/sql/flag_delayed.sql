-- uses: typed_clean_rows
SELECT line_id, shipment_id, carrier, status, trunc(delay_days)::BIGINT AS delay_days, cost_usd
FROM typed_clean_rows AS clean
WHERE clean.delay_days > 3
